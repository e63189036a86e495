"""Vectorized word tokenization for batches of texts, with 64-bit word and n-gram hashing."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash


def make_separator_rule(separators: str) -> bytes:
    """Build a byte translation table for ``split_words`` that treats the given ASCII characters as separators."""
    return bytes(chr(code) not in separators for code in range(256))


WHITE_SPACE = make_separator_rule(string.whitespace)
NON_ALPHANUMERIC = make_separator_rule(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)

_LANE_BYTES = 8
_MAX_LANE_WORD_BYTES = 64
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1] - 1``.
    ``data`` holds the UTF-8 encoded texts, each followed by a line feed; text ``t`` starts at ``text_starts[t]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def spell(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the bytes of the selected words."""
        return [
            self.data[a:b]
            for a, b in zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches. Hashing is vectorized over 8-byte lanes."""
        lanes = np.ndarray(
            len(self.data), "<u8", self.data + bytes(_LANE_BYTES), strides=1
        )
        sizes = self.ends - self.starts
        first_lanes = lanes[self.starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
        hashes = mix64(first_lanes + sizes.view(np.uint64) * _GOLDEN)
        pending = np.flatnonzero(sizes > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _MAX_LANE_WORD_BYTES, _LANE_BYTES):
            remaining_bytes = sizes[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE_BYTES]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spell(pending)), np.uint64
        )
        return hashes


def split_words(
    texts: pa.Array, rule: bytes = WHITE_SPACE, fold_case: bool = False
) -> Words:
    """Tokenize a batch of texts. Null texts yield no words; ``fold_case`` lowercases ASCII letters only."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"\n".join([*encoded, b""])
    text_starts = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
    in_word = np.frombuffer(b"\0" + data.translate(rule), bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
    return Words(
        data.lower() if fold_case else data,
        text_starts,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, ignoring text boundaries."""
    hashes = word_hashes.copy()
    for offset in range(1, width):
        hashes *= _GOLDEN
        hashes[:-offset] += word_hashes[offset:]
    return mix64(hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


class HashIndex:
    """A lookup index over sorted, distinct hash ``keys``.

    A table indexed by the low bits resolves nearly all lookups directly; collisions fall back to binary search.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = 2 ** (len(keys).bit_length() + 3) - 1
        self._slots = np.full(self._mask + 1, -1, np.int32)
        self._slots[keys & self._mask] = np.arange(len(keys))

    def __reduce__(self) -> tuple:
        return HashIndex, (self.keys,)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or -1 if it is not found."""
        indices = self._slots.take((hashes & self._mask).astype(np.int64))
        if len(self.keys):
            collisions = np.flatnonzero(
                (indices >= 0) & (self.keys.take(indices) != hashes)
            )
            nearest = np.searchsorted(self.keys, hashes[collisions])
            indices[collisions] = np.where(
                self.keys.take(nearest, mode="clip") == hashes[collisions], nearest, -1
            )
        return indices
