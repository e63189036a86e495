"""Stateful operators that use partial aggregation before the shuffle to avoid skew from hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, window

from scourline.functions.dates import from_instant, to_instant


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task. In a stream, ``current_timestamp`` is the
    batch timestamp, even on retry, so a key is new when its first and last batch timestamps are equal.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(struct("_batch_time", *value_columns)).alias("_first"),
            F.max("_batch_time").alias("_last_batch_time"),
        )
        .filter("_first._batch_time = _last_batch_time")
        .select(*keys, *(col("_first")[name].alias(name) for name in value_columns))
    )


def window_aggregate(
    df: DataFrame,
    time_column: str,
    duration: str,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    max_delay: str | None = None,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by key and tumbling window, identified by ``window_start``.

    For streams, ``max_delay`` sets the watermark: windows that far behind the latest event time are evicted
    and their late rows are dropped. Without it, all windows stay in state indefinitely.
    """
    # Watermarks require TIMESTAMP, so interpret TIMESTAMP_NTZ values as UTC regardless of the session time zone.
    is_ntz = df.schema[time_column].dataType.typeName() == "timestamp_ntz"
    events_df = (
        df.withColumn(time_column, to_instant(col(time_column))) if is_ntz else df
    )
    if max_delay:
        events_df = events_df.withWatermark(time_column, max_delay)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    window_start = col("window.start")
    aggregated_df = events_df.groupBy(*keys, window(time_column, duration)).agg(
        *agg_exprs
    )
    return aggregated_df.select(
        *keys,
        (from_instant(window_start) if is_ntz else window_start).alias("window_start"),
        *aggregates,
    )
