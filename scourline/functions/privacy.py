"""Hashing, masking and encryption of personal data (PII). All functions preserve nulls.

Secrets passed to these functions become literals in the query plan, so keep plans and event logs private.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    concat,
    lit,
    regexp_replace,
    replace,
    sha2,
    trunc,
    try_aes_decrypt,
    try_to_binary,
    unhex,
)


def salted_hash(text: Column, salt: str) -> Column:
    """Return the hex SHA-256 digest of ``salt:text``, which any system that knows the salt can reproduce."""
    return sha2(concat(lit(f"{salt}:"), text), 256)


def pseudonym(text: Column, secret: str) -> Column:
    """Pseudonymize a value as a hex HMAC-SHA-256 (RFC 2104): deterministic, but unpredictable without the secret."""
    block_size = hashlib.sha256().block_size
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_pad, text.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_hash), 256)


def mask_digits(text: Column, keep_last: int = 4) -> Column:
    """Mask all but the last ``keep_last`` digits with asterisks."""
    return regexp_replace(text, rf"[0-9](?=(?:[^0-9]*+[0-9]){{{keep_last}}})", "*")


def generalize_to_month(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def encrypt(text: Column, key: str) -> Column:
    """Encrypt with AES-256-GCM and a fresh nonce per value, returning Base64. ``key`` should be long and random."""
    return replace(base64(aes_encrypt(text, _derive_aes_key(key))), lit("\r\n"))


def decrypt(text: Column, key: str) -> Column:
    """Decrypt the output of :func:`encrypt`. Returns null if the key is wrong or the ciphertext was altered."""
    return try_aes_decrypt(
        try_to_binary(text, lit("base64")), _derive_aes_key(key)
    ).cast("string")


def _derive_aes_key(key: str) -> Column:
    return lit(hashlib.sha256(key.encode()).digest())
