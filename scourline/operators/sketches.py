"""Approximate single-pass profiling that shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scourline.operators.frames import create_label_rows, stack_columns

# A large scan can have a million tasks, producing too many sketches for one task to merge. They are
# pre-aggregated into this many shards first.
_NUM_SHARDS = 256


def approx_distinct_profile(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return each column's exact ``total_rows`` and ``null_rows``, and a HyperLogLog ``distinct_estimate``.

    The standard error is ``1.04 / sqrt(2 ** precision)``: 0.8% by default.
    """

    def summarize_column(name: str) -> Column:
        # Hash first to support every data type and to stop the sketch from skipping empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), precision)
        return struct(count(name).alias("filled"), sketch.alias("sketch")).alias(name)

    shards = (
        _add_shard_column(df)
        .groupBy("_shard")
        .agg(count("*").alias("_rows"), *map(summarize_column, df.columns))
    )
    summaries = shards.unpivot("_rows", df.columns, "column_name", "summary")
    return (
        summaries.unionByName(
            create_label_rows(df.sparkSession, "column_name", df.columns),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("_rows")).alias("total_rows"),
            zeroifnull(F.sum("_rows") - F.sum("summary.filled")).alias("null_rows"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.01,
    max_error: float = 0.001,
) -> DataFrame:
    """Return every value that occurs in at least ``min_share`` of a column's non-null rows.

    The error in each ``estimated_count`` is at most ``max_error * filled_rows``. Values with a share
    below ``min_share - 2 * max_error`` are never reported.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    # The frequent-items sketch has an error bound of 3.5 * input rows / num_counters.
    num_counters = math.ceil(3.5 / max_error)
    num_candidates = min(num_counters, math.ceil(1 / (min_share - 2 * max_error)))
    values = stack_columns(
        df,
        {name: col(name).cast("string") for name in columns},
        "column_name",
        "raw_value",
    )
    return (
        _add_shard_column(values.filter(isnotnull("raw_value")))
        .groupBy("column_name", "_shard")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(raw_value, {num_counters}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("filled_rows"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            "filled_rows",
            f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (raw_value, estimated_count)",
        )
        .filter(col("estimated_count") >= col("filled_rows") * (min_share - max_error))
        .select("column_name", "raw_value", "filled_rows", "estimated_count")
    )


def approx_range_profile(
    df: DataFrame,
    columns: Sequence[str],
    populations: Mapping[str, Column],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    max_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of numeric columns within named, possibly overlapping populations of rows.

    Each ``estimate`` is an observed value with a rank error of at most ``max_error * value_count``.
    Every shard is reduced to evenly spaced quantiles, which are weighted by its value count when merged.
    """
    num_quantiles = math.ceil(2 / max_error)
    fractions = lit(np.arange(1, num_quantiles + 1) / num_quantiles)

    def summarize_column(population: str, name: str) -> Column:
        value = when(col(f"_in_{population}"), col(name).cast("double"))
        return struct(
            lit(population).alias("population"),
            lit(name).alias("column_name"),
            count(value).alias("weight"),
            percentile_approx(value, fractions, 5 * num_quantiles).alias("quantiles"),
        )

    flagged_df = df.withColumns(
        {
            f"_in_{population}": is_member
            for population, is_member in populations.items()
        }
    )
    # Add a placeholder row outside every population so that an empty table still reports its columns.
    flagged_df = _add_shard_column(flagged_df).unionByName(
        create_label_rows(df.sparkSession, "_blank", [""]), allowMissingColumns=True
    )
    summaries = array(
        *(
            summarize_column(population, name)
            for population in populations
            for name in columns
        )
    )
    group_cols = ["population", "column_name"]
    # At most num_quantiles * _NUM_SHARDS values per group, regardless of table size.
    values = (
        flagged_df.groupBy("_shard")
        .agg(summaries.alias("summaries"))
        .select(inline("summaries"))
        .withColumn("value", explode_outer("quantiles"))
        .withColumn(
            "below",
            F.sum("weight").over(Window.partitionBy(*group_cols).orderBy("value")),
        )
        .withColumn("total", F.sum("weight").over(Window.partitionBy(*group_cols)))
    )
    estimates = [
        expr(f"min(value) FILTER (WHERE below * 100 >= total * {percentile:d})")
        for percentile in percentiles
    ]
    return (
        values.groupBy(*group_cols)
        .agg(
            expr(f"max(total) div {num_quantiles}").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), array(*estimates)).alias(
                "estimates"
            ),
        )
        .select("*", explode("estimates").alias("percent_point", "estimate"))
        .select(*group_cols, "percent_point", "value_count", "estimate")
    )


def _add_shard_column(df: DataFrame) -> DataFrame:
    return df.withColumn("_shard", spark_partition_id() % _NUM_SHARDS)
