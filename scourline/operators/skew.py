"""Hot key detection and range partitioning of skewed groups into ordered slices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, spark_partition_id, xxhash64

from scourline.functions.columns import ascending
from scourline.session import get_shuffle_partitions
from scourline.sources.scratch import checkpoint_eagerly

SLICE_COLUMN = "_slice"

# Session config keys: the minimum row count for splitting a key, and the maximum rows a task may hold in memory.
HOT_KEY_ROWS_SETTING = "spark.scourline.hotKeyRows"
TASK_ROWS_SETTING = "spark.scourline.taskRows"

# Enough sampled rows to estimate the size of the smallest hot key to within about 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows one task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "1000000"))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that exceed the average rows per task, and the number of tasks the largest key needs."""

    hashes: tuple[int, ...] = ()
    tasks: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str | Column]) -> Column:
        """Return whether a row has a hot key. The key columns must have the same types as when sampled."""
        return xxhash64(*keys).isin(*self.hashes)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> HotKeys:
    """Sample the key columns to find keys that exceed both ``min_rows`` and the average shuffle partition size.

    There cannot be more hot keys than shuffle partitions, which bounds what is collected to the driver.
    The result only affects partitioning, never the correctness of the output.
    """
    spark = df.sparkSession
    min_rows = min_rows or int(spark.conf.get(HOT_KEY_ROWS_SETTING, "10000"))
    num_partitions = get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sampled_df = df.select(xxhash64(*keys).alias("key_hash")).sample(fraction, seed=0)
    top_counts = (
        sampled_df.rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(num_partitions + 1)
        .collect()
    )
    counts = dict(top_counts)
    total = counts.pop(None, 0)
    hot_counts = {
        key: count
        for key, count in counts.items()
        if count > max(total / num_partitions, min_rows * fraction)
    }
    if not hot_counts:
        return HotKeys()
    return HotKeys(
        tuple(sorted(hot_counts)),
        math.ceil(num_partitions * max(hot_counts.values()) / total),
    )


def assign_range_slices(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition the rows into sorted slices of roughly equal size, numbered in order in ``SLICE_COLUMN``.

    The input partition id breaks ties, so even a large number of identical rows can span several slices.
    Range boundaries are sampled, so the result is checkpointed to give every downstream reader the same slices.
    """
    sort_cols = ascending(order_by)
    partitioned_df = df.withColumn(
        SLICE_COLUMN, spark_partition_id()
    ).repartitionByRange(*sort_cols, SLICE_COLUMN)
    return checkpoint_eagerly(
        partitioned_df.sortWithinPartitions(*sort_cols).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``SLICE_COLUMN``, splitting each hot group into ordered slices and assigning all other rows to slice 0."""
    is_hot = hot_keys.contain(keys)
    sliced_df = assign_range_slices(df.filter(is_hot), [*keys, *order_by])
    return df.filter(~is_hot).withColumn(SLICE_COLUMN, lit(0)).unionByName(sliced_df)
