"""Deterministic, hash-based random values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import elt, get, lit, pmod, xxhash64

_RANDOM_RESOLUTION = 2**40


@dataclass(frozen=True)
class DeterministicRandom:
    """Generator of random values that depend only on a seed, a row's key columns and a label.

    Unlike ``rand``, the values are stable across partitioning, row order and task retries. Values with
    different labels are independent; reusing a label gives the same result.
    """

    key: Sequence[str | Column]
    seed: int = 42

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        digest = xxhash64(lit(self.seed).cast("bigint"), *self.key, lit(label))
        return pmod(digest, lit(high - low + 1)) + low

    def chance(self, label: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.integer(label, 0, _RANDOM_RESOLUTION - 1) < round(
            probability * _RANDOM_RESOLUTION
        )

    def choice(self, label: str, values: Sequence[Any]) -> Column:
        """Choose one of the literal values uniformly at random."""
        return get(
            lit(list(values)), self.integer(label, 0, len(values) - 1).cast("int")
        )

    def text_choice(self, label: str, texts: Sequence[Column]) -> Column:
        """Like :meth:`choice`, but for string columns. Only the chosen column is evaluated."""
        return elt(self.integer(label, 1, len(texts)).cast("int"), *texts)

    def at(self, position: Column) -> DeterministicRandom:
        """Return an independent generator for a position within a row, such as a character index."""
        return DeterministicRandom([*self.key, position], self.seed)
