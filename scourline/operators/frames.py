"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing it from being inlined into downstream filters.

    With plain ``withColumn``, the optimizer would inline the expression into every filter that references it
    and re-evaluate it each time. Exploding a single-element array acts as an optimization barrier.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_tag(
    inputs: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Union inputs with different schemas, recording each row's source name in the first column."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in inputs.items()
    )


def stack_columns(
    df: DataFrame,
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and named value. The values must have a common type."""
    return df.unpivot(
        list(keep),
        [column.alias(label) for label, column in values.items()],
        name_col,
        value_col,
    )


def create_label_rows(
    spark: SparkSession, column: str, labels: Iterable[str]
) -> DataFrame:
    """Create one row per label. Union it with an aggregation's input to keep empty groups in the result."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(column)
    )
