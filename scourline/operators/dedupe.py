"""Row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, struct, unhex

from scourline.functions.columns import ascending, content_hash


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row for each key by ``order_by``, with all its columns. Null is treated as a regular key.

    Spark also applies the rank limit before the shuffle, so at most one row per key is shuffled from each
    input partition, regardless of the number of duplicates.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*ascending(order_by)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def fingerprint(values: Sequence[str | Column]) -> Column:
    """Return a 32-byte hash of the values, so that large content can be compared without shuffling it."""
    return unhex(content_hash(values))


def deduplicate_by_fingerprint(
    df: DataFrame, fingerprints: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by each of several fingerprint columns in a single pass.

    Returns one row per ``strategy`` and fingerprint, with the row count in ``copies`` and the ``order_by``
    columns of the first row.
    """
    return (
        df.unpivot(list(order_by), list(fingerprints), "strategy", "_fingerprint")
        .groupBy("strategy", "_fingerprint")
        .agg(F.min(struct(*order_by)).alias("_first"), count("*").alias("copies"))
        .select("strategy", "_first.*", "copies")
    )
