"""Exact data profiling. All profiles aggregate before shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    replace,
    row_number,
    struct,
    trim,
)

from scourline.functions.columns import ascending
from scourline.functions.text import strip, value_shape
from scourline.operators.frames import stack_columns, union_all
from scourline.operators.validation import Rules


def top_k(df: DataFrame, measure: str, k: int | None) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, or all rows if ``k`` is ``None``. The other columns break ties."""
    if k is None:
        return df
    return df.orderBy(
        desc(measure), *ascending(name for name in df.columns if name != measure)
    ).limit(k)


def occurrences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each combination of values, including nulls."""
    return df.groupBy(*columns).agg(count("*").alias("occurrences"))


def find_duplicates(
    df: DataFrame, columns: Sequence[str], k: int | None = None
) -> DataFrame:
    """Return the combinations of values that occur more than once."""
    return top_k(occurrences(df, columns).filter("occurrences > 1"), "occurrences", k)


def value_frequencies(
    df: DataFrame, columns: Sequence[str], k: int | None = None
) -> DataFrame:
    """Count the ``occurrences`` of each column's raw values, optionally keeping the top ``k`` by ``frequency_rank``."""
    values = stack_columns(
        df,
        {name: col(name).cast("string") for name in columns},
        "column_name",
        "raw_value",
    )
    counts = occurrences(values, ["column_name", "raw_value"])
    if k is None:
        return counts
    # Each task emits only its local top k, so no task receives all values of a column.
    by_frequency = Window.partitionBy("column_name").orderBy(
        desc("occurrences"), asc_nulls_last("raw_value")
    )
    ranked = counts.withColumn("frequency_rank", row_number().over(by_frequency))
    return ranked.filter(col("frequency_rank") <= k).select(
        "column_name", "frequency_rank", "raw_value", "occurrences"
    )


def profile_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the format patterns of each string column, with their count, ``share`` and an ``example``."""
    values = stack_columns(
        df, {name: col(name) for name in columns}, "column_name", "raw_value"
    )
    # Pre-aggregate by value so that duplicates skip the shape regex and a sort.
    return (
        occurrences(values, ["column_name", "raw_value"])
        .groupBy("column_name", value_shape(col("raw_value")).alias("shape"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("raw_value").alias("example"),
        )
        .withColumn("share", col("occurrences") / df.agg(count("*")).scalar())
        .select("column_name", "shape", "occurrences", "share", "example")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with ``total_rows`` and ``null_rows``, computed in a single pass."""
    counts = df.agg(
        count("*").alias("total_rows"),
        *(count(name).alias(name) for name in df.columns),
    )
    null_counts = {name: col("total_rows") - col(name) for name in df.columns}
    stacked = stack_columns(
        counts, null_counts, "column_name", "null_rows", keep=["total_rows"]
    )
    return stacked.select("column_name", "total_rows", "null_rows")


def rule_violation_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with its number of ``violations``, computed in a single pass."""
    counts = df.agg(
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    return counts.unpivot([], list(rules), "rule_name", "violations")


def case_variants(df: DataFrame, column: str) -> DataFrame:
    """Return the values that have multiple variants differing only in case."""
    return (
        occurrences(df.filter(isnotnull(column)), [column])
        .groupBy(lower(column).alias(f"normalized_{column}"))
        .agg(
            count("*").alias("case_variations"),
            F.sum("occurrences").alias("total_records"),
        )
        .filter("case_variations > 1")
    )


def whitespace_profile(df: DataFrame, column: str) -> DataFrame:
    """Return padded values with the number of characters removed by trimming spaces and by stripping all whitespace."""
    length = F.length(column)
    trimmed_length = F.length(trim(column))
    return df.select(
        column,
        length.alias("length_with_whitespace"),
        trimmed_length.alias("length_trimmed"),
        (length - trimmed_length).alias("whitespace_chars"),
        (length - F.length(strip(col(column)))).alias("all_whitespace_chars"),
    ).filter("all_whitespace_chars > 0")


def malformed_emails(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Return the values that are null or lack an ``@``, with their ``occurrences``."""
    malformed = df.filter(isnull(column) | ~col(column).contains("@"))
    return top_k(occurrences(malformed, [column]), "occurrences", k)


def list_length_histogram(
    df: DataFrame, column: str, separator: str = ","
) -> DataFrame:
    """Count the ``occurrences`` of each ``list_length`` among the non-empty delimited lists."""
    num_separators = (
        F.length(column) - F.length(replace(column, lit(separator)))
    ) / len(separator)
    lengths = df.filter(col(column) != "").select(
        (num_separators.cast("int") + 1).alias("list_length")
    )
    return occurrences(lengths, ["list_length"])


def special_characters(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose value contains a Unicode replacement character, a line feed or a tab."""
    return df.filter(col(column).rlike(r"[\x{FFFD}\n\t]"))


def redundancy_profile(
    df: DataFrame, entity_cols: Sequence[str], child_key: str, k: int | None = None
) -> DataFrame:
    """Return each entity's row count as ``times_repeated`` and its number of ``distinct_children``."""
    entity_counts = df.groupBy(*entity_cols).agg(
        count("*").alias("times_repeated"),
        count_distinct(child_key).alias("distinct_children"),
    )
    return top_k(entity_counts, "times_repeated", k)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each ``table_name``, including empty tables, using one job with one shuffle."""
    spark = next(iter(tables.values())).sparkSession
    zeros = spark.range(len(tables), numPartitions=1).selectExpr(
        "int(id) AS number", "0 AS weight"
    )
    ones = (
        df.selectExpr(f"{index} AS number", "1 AS weight")
        for index, df in enumerate(tables.values())
    )
    counts = (
        union_all([zeros, *ones])
        .groupBy("number")
        .agg(F.sum("weight").alias("row_count"))
    )
    return counts.select(
        get(lit(list(tables)), "number").alias("table_name"), "row_count"
    )


def reconcile_counts(
    tables: Mapping[str, DataFrame], source_by_target: Mapping[str, str]
) -> DataFrame:
    """Return ``source_rows`` and ``target_rows`` for each ``{target_table: source_table}`` pair of table names."""
    counts = count_table_rows(tables).agg(
        map_from_entries(collect_list(struct("*"))).alias("counts")
    )
    pairs = map_from_arrays(
        lit(list(source_by_target)), lit(list(source_by_target.values()))
    )
    return counts.select(
        "counts", explode(pairs).alias("target_table", "source_table")
    ).selectExpr(
        "target_table",
        "source_table",
        "counts[source_table] AS source_rows",
        "counts[target_table] AS target_rows",
    )
