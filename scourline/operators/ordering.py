"""Row numbering, forward fill and batching that avoid shuffling a whole table or hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from scourline.functions.columns import ascending
from scourline.operators.skew import (
    SLICE_COLUMN,
    HotKeys,
    find_hot_keys,
    assign_range_slices,
)

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1
_GROUP_COLUMN = "_group"


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], into: str
) -> DataFrame:
    """Add consecutive row numbers from 1, offsetting each sorted slice by the row count of the preceding slices."""
    sliced_df = assign_range_slices(df, order_by)
    sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=1
    )
    index = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    return sliced_df.withColumn(
        into, get(lit(list(offsets)), SLICE_COLUMN) + index
    ).drop(SLICE_COLUMN)


def add_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_size``. Null is treated as a regular key.

    Non-hot groups use a window function. Hot groups are numbered globally across many tasks, then rebased
    by subtracting each group's first row number.
    """
    hot_keys = find_hot_keys(df, keys)
    group_window = Window.partitionBy(*keys)
    non_hot_df = df.filter(~hot_keys.contain(keys)) if hot_keys else df
    numbered_df = non_hot_df.withColumns(
        {
            "position": row_number()
            .over(group_window.orderBy(*ascending(order_by)))
            .cast("bigint")
            - 1,
            "group_size": count("*").over(group_window),
        }
    )
    if not hot_keys:
        return numbered_df

    hot_df = add_global_row_number(
        df.filter(hot_keys.contain(keys)), [*keys, *order_by], "position"
    ).withColumn(_GROUP_COLUMN, struct(*keys))
    # Safe to broadcast: one row per hot key, and there are fewer hot keys than shuffle partitions.
    group_stats = hot_df.groupBy(_GROUP_COLUMN).agg(
        F.min("position").alias("_first"), count("*").alias("group_size")
    )
    rebased_df = hot_df.join(broadcast(group_stats), _GROUP_COLUMN).withColumn(
        "position", col("position") - col("_first")
    )
    return numbered_df.unionByName(rebased_df.drop(_GROUP_COLUMN, "_first"))


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    into: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the group's latest non-null ``value`` at or before each row.

    Hot groups are filled per slice, seeding each slice with the last non-null value of the preceding slices.
    Pass ``hot_keys`` to skip hot key detection.
    """
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    values_df = df.withColumn(into, value)

    def last_non_null(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*ascending(order_by))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return last(into, ignorenulls=True).over(window)

    if not hot_keys:
        return values_df.withColumn(into, last_non_null(*keys))

    hot_df = assign_range_slices(
        values_df.filter(hot_keys.contain(keys)), [*keys, *order_by]
    ).withColumn(_GROUP_COLUMN, struct(*keys))
    non_null_index = when(isnotnull(into), col("_index"))
    preceding_slices = (
        Window.partitionBy(_GROUP_COLUMN)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: at most one row per hot key plus one per slice.
    initial_values = (
        hot_df.withColumn("_index", monotonically_increasing_id())
        .groupBy(_GROUP_COLUMN, SLICE_COLUMN)
        .agg(max_by(into, non_null_index).alias("_closing"))
        .select(
            _GROUP_COLUMN,
            SLICE_COLUMN,
            last("_closing", ignorenulls=True).over(preceding_slices).alias("_opening"),
        )
    )
    filled_df = hot_df.join(broadcast(initial_values), [_GROUP_COLUMN, SLICE_COLUMN])
    filled_df = filled_df.withColumn(
        into, coalesce(last_non_null(*keys, SLICE_COLUMN), "_opening")
    ).drop(_GROUP_COLUMN, SLICE_COLUMN, "_opening")
    return (
        values_df.filter(~hot_keys.contain(keys))
        .withColumn(into, last_non_null(*keys))
        .unionByName(filled_df)
    )


def assign_batches(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    batch_size: int,
    num_outputs: int = 1,
) -> DataFrame:
    """Split each group's ordered rows into batches, and assign the rows round-robin to ``num_outputs`` outputs.

    Adds the zero-based ``batch_number``, ``batch_index`` and ``output_slot``, plus ``batch_size`` and ``group_size``.
    """
    position = col("position")
    index = position % batch_size
    return (
        add_group_position(df, keys, order_by)
        .withColumns(
            {
                "batch_number": expr(f"position div {batch_size:d}"),
                "batch_index": index.cast("int"),
                "batch_size": least(
                    lit(batch_size), col("group_size") - (position - index)
                ).cast("int"),
                "output_slot": (position % num_outputs).cast("int"),
            }
        )
        .drop("position")
    )
