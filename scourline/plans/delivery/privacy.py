"""Job for publishing user records with their PII protected."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, raise_error, when

from scourline.functions import privacy
from scourline.operators.frames import with_column_no_inline
from scourline.plans import job
from scourline.sources.tables import read_table
from scourline.sources.warehouse import EXPORTS, Table, Warehouse

PSEUDONYM_SECRET_VARIABLE = "SCOURLINE_PSEUDONYM_SECRET"
ENCRYPTION_KEY_VARIABLE = "SCOURLINE_ENCRYPTION_KEY"


@job
def protect_pii(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    salt: str = "demo-salt",
    secret: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Write users with a pseudonym, hashed email, masked and encrypted phone, and signup date truncated to month.

    ``secret`` and ``key`` default to their environment variables. Both are required except in a trial run (no
    destination), which falls back to random values. The job fails if any phone does not decrypt to its original value.
    """
    secret = _require_secret(
        secret, PSEUDONYM_SECRET_VARIABLE, is_trial=destination is None
    )
    key = _require_secret(key, ENCRYPTION_KEY_VARIABLE, is_trial=destination is None)
    phone = col("phone")
    # Each evaluation uses a new nonce, so prevent inlining to verify the same ciphertext that gets written.
    users = with_column_no_inline(
        read_table(spark, source, "raw_users"),
        "phone_encrypted",
        privacy.encrypt(phone, key),
    )
    round_trip_ok = privacy.decrypt(col("phone_encrypted"), key).eqNullSafe(phone)
    decryption_error = raise_error(
        "An encrypted phone does not decrypt to the original"
    )
    protected_df = users.select(
        "row_id",
        privacy.pseudonym(col("username"), secret).alias("pseudonym"),
        privacy.salted_hash(lower("email"), salt).alias("email_hash"),
        privacy.mask_digits(phone).alias("phone_masked"),
        when(round_trip_ok, col("phone_encrypted"))
        .otherwise(decryption_error)
        .alias("phone_encrypted"),
        privacy.generalize_to_month(col("created_at")).alias("created_month"),
    )
    return Warehouse(spark, destination).store(
        Table(EXPORTS, "users_protected", protected_df)
    )


def _require_secret(value: str | None, env_var: str, is_trial: bool) -> str:
    value = value or os.environ.get(env_var)
    if not value and not is_trial:
        raise ValueError(f"Set {env_var} or pass its value to the job")
    return value or secrets.token_hex(32)
