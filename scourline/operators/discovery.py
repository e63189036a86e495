"""Schema discovery: infer column types, functional dependencies and foreign keys from the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from scourline.functions.columns import first_matching_name, lookup_code
from scourline.functions.dates import parse_first_date
from scourline.functions.numbers import parse_flag, parse_integer, parse_money
from scourline.functions.text import strip
from scourline.operators.frames import union_all
from scourline.operators.profiling import occurrences

# Candidate types, narrowest first.
PARSERS = {
    "boolean": parse_flag,
    "date": parse_first_date,
    "integer": parse_integer,
    "decimal": lambda text: parse_money(text, "decimal(38,6)"),
}
_MAX_KEY_COLUMNS = 63


def infer_column_types(
    df: DataFrame, columns: Sequence[str], min_parse_rate: float = 0.9
) -> DataFrame:
    """Count the non-blank values of each string column that parse as each candidate type.

    ``suggested_type`` is the narrowest type that reaches ``min_parse_rate``, or ``string`` if none does.
    """
    values_df = occurrences(
        df.unpivot([], list(columns), "column_name", "raw_value"),
        ["column_name", "raw_value"],
    )
    text = col("text")
    row_count = col("occurrences")
    checks = {
        "filled": text != "",
        **{name: parse(text).isNotNull() for name, parse in PARSERS.items()},
    }
    counts_df = (
        values_df.withColumn("text", strip(col("raw_value")))
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(check, row_count).otherwise(0)).alias(f"{name}_rows")
                for name, check in checks.items()
            )
        )
    )
    meets_threshold = {
        name: try_divide(f"{name}_rows", "filled_rows") >= min_parse_rate
        for name in PARSERS
    }
    return counts_df.withColumn(
        "suggested_type", first_matching_name(meets_threshold, default="string")
    )


def profile_functional_dependencies(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Measure how consistently each key determines each column. The keys must have a common type.

    ``repeated_keys`` counts the key values that occur in multiple rows, and ``consistent_keys`` counts those
    among them with a single distinct column value, null included. Values are hashed to avoid shuffling wide rows.
    """
    hash_cols = {name: f"_hash_of_{name}" for name in columns}
    hashed_df = df.select(
        *keys, *(xxhash64(name).alias(hash_col) for name, hash_col in hash_cols.items())
    )
    per_key_df = (
        hashed_df.unpivot(list(hash_cols.values()), list(keys), "key_column", "_key")
        .filter(isnotnull("_key"))
        .groupBy("key_column", "_key")
        .agg(
            count("*").alias("_rows"),
            *(
                (F.min(hash_col) == F.max(hash_col)).alias(name)
                for name, hash_col in hash_cols.items()
            ),
        )
    )
    return (
        per_key_df.filter("_rows > 1")
        .groupBy("key_column")
        .agg(
            count("*").alias("repeated_keys"),
            *(count_if(name).alias(name) for name in columns),
        )
        .unpivot(
            ["key_column", "repeated_keys"],
            list(columns),
            "column_name",
            "consistent_keys",
        )
        .filter("column_name != key_column")
        .select("key_column", "column_name", "repeated_keys", "consistent_keys")
    )


def profile_inclusion_dependencies(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct values shared by each ``child`` and ``parent`` pair of named single-column DataFrames.

    No joins are needed: one aggregation builds a bitmask of the columns that contain each value, and a second
    counts the values per bitmask. Pairs with no shared values are omitted.
    """
    if len(key_dfs) > _MAX_KEY_COLUMNS:
        raise ValueError(f"At most {_MAX_KEY_COLUMNS} columns can be compared at once")
    tagged_df = union_all(
        key_df.toDF("value").dropna().withColumn("holder", lit(1 << bit).cast("bigint"))
        for bit, key_df in enumerate(key_dfs.values())
    )
    bitmask_counts_df = (
        tagged_df.groupBy("value")
        .agg(bit_or("holder").alias("holders"))
        .groupBy("holders")
        .count()
    )
    names = F.filter(lit(list(key_dfs)), lambda _, bit: getbit("holders", bit) == 1)
    overlaps = array(
        *(
            F.sum(col("count") * getbit("holders", lit(bit)))
            for bit in range(len(key_dfs))
        )
    )
    return (
        bitmask_counts_df.withColumn("child", explode(names))
        .groupBy("child")
        .agg(F.sum("count").alias("child_values"), overlaps.alias("overlaps"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(key_dfs)), "overlaps")).alias(
                "parent", "shared_values"
            ),
        )
        .withColumn(
            "parent_values", F.max("shared_values").over(Window.partitionBy("parent"))
        )
        .filter("child != parent AND shared_values > 0")
        .select("child", "parent", "child_values", "parent_values", "shared_values")
    )


def rank_parent_keys(inclusions: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """Add a ``score`` and a ``rank`` for each child's candidate parent keys.

    Expects the output of :func:`profile_inclusion_dependencies`, with names in ``table.column`` form.
    """

    def get_canonical_name(name: str) -> Column:
        column = substring_index(name, ".", -1)
        return lookup_code(column, synonyms, default=column) if synonyms else column

    metrics = {
        "coverage": col("shared_values") / col("child_values"),
        "reach": col("shared_values") / col("parent_values"),
        "names_agree": get_canonical_name("child") == get_canonical_name("parent"),
    }
    score = col("coverage") * col("reach") * when(col("names_agree"), 2).otherwise(1)
    rank = row_number().over(
        Window.partitionBy("child").orderBy(desc("score"), "parent")
    )
    return (
        inclusions.withColumns(metrics)
        .withColumn("score", score)
        .withColumn("rank", rank)
    )
