"""Skew-resistant joins from child rows to their parents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    trim,
    when,
    zeroifnull,
)

from scourline.functions.numbers import INTEGER_PATTERN, parse_integer
from scourline.operators.skew import find_hot_keys

# Salted keys are hash-partitioned, so an even distribution needs several salts per task.
_SALTS_PER_TASK = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_parent(
    children: DataFrame,
    parents: DataFrame,
    key: str | Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join on a key that has few rows in ``parents`` and any number in ``children``.

    Spark broadcasts ``parents`` if it is small. Otherwise child rows with hot keys, including null, are salted
    across tasks, and only those keys' parent rows are replicated. Pass ``sample_from`` to detect hot keys
    on a DataFrame that is cheaper to compute than ``children``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(parents):
        return children.join(parents, keys, how)
    hot_keys = find_hot_keys(children if sample_from is None else sample_from, keys)
    if not hot_keys:
        return children.join(parents, keys, how)

    num_salts = hot_keys.tasks * _SALTS_PER_TASK
    child_types = dict(children.dtypes)
    # Unlike a random salt, this one is deterministic across task retries. Hashing a non-key column spreads
    # the rows of one input partition, and hashing the partition id spreads identical rows.
    hashable_cols = [
        name
        for name, dtype in child_types.items()
        if name not in keys and dtype in ("bigint", "int", "string")
    ]
    hash_bucket = pmod(F.hash(spark_partition_id(), *hashable_cols[:1]), lit(num_salts))
    child_salt = when(hot_keys.contain(keys), hash_bucket).otherwise(0)
    parent_is_hot = hot_keys.contain(
        [col(name).try_cast(child_types[name]) for name in keys]
    )
    parent_salts = sequence(lit(0), when(parent_is_hot, num_salts - 1).otherwise(0))
    salt_col = "_salt".ljust(
        max(map(len, [*children.columns, *parents.columns])) + 1, "_"
    )
    salted_parents = parents.withColumn(salt_col, explode(parent_salts))
    return (
        children.withColumn(salt_col, child_salt)
        .join(salted_parents, [*keys, salt_col], how)
        .drop(salt_col)
    )


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Return the distinct non-null values of a key column, optionally renamed to ``alias``."""
    return df.select(col(key).alias(alias or key)).dropna().distinct()


def flag_parent_exists(
    children: DataFrame, key: str, parents: DataFrame, parent_key: str, into: str
) -> DataFrame:
    """Flag whether each row's key exists in ``parents``. Nulls never match, and duplicate parents add no rows."""
    parent_keys = distinct_keys(parents, parent_key, key).withColumn(into, lit(True))
    return lookup(children, parent_keys, key, defaults={into: False})


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Left join a lookup table with one row per key, using ``defaults`` for unmatched rows and null values."""
    defaults = defaults or {}
    lookup_cols = [
        coalesce(name, lit(defaults[name])).alias(name) if name in defaults else name
        for name in lookup_df.columns
        if name != key
    ]
    return join_parent(df, lookup_df, key).select(*df.columns, *lookup_cols)


def count_orphans(
    children: DataFrame, key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return a single row with ``child_rows`` and ``orphan_rows``. Rows with a null key count as orphans.

    Child rows are aggregated by key before the join, so hot keys cannot skew it.
    """
    key_counts = children.groupBy(key).count()
    parent_keys = distinct_keys(parents, parent_key, key).withColumn(
        "_known", lit(True)
    )
    return key_counts.join(parent_keys, key, "left").agg(
        zeroifnull(F.sum("count")).alias("child_rows"),
        zeroifnull(F.sum(when(isnull("_known"), col("count")))).alias("orphan_rows"),
    )


def coerced_join(
    children: DataFrame, string_key: str, parents: DataFrame, integer_key: str
) -> DataFrame:
    """Inner join digit-string keys, optionally zero-padded, to integer keys. Other strings never match."""
    parsed_df = children.withColumn(
        integer_key, parse_integer(col(string_key), pattern="[0-9]+")
    )
    return join_parent(parsed_df, parents, integer_key, "inner")


def canonicalize_keys(
    children: DataFrame, string_key: str, parents: DataFrame, parent_key: str, into: str
) -> DataFrame:
    """Add a string key's integer value and an ``outcome`` of matched, unmatched or unparseable."""
    parsed_df = children.withColumn(
        into, parse_integer(trim(string_key), pattern=INTEGER_PATTERN)
    )
    flagged_df = flag_parent_exists(parsed_df, into, parents, parent_key, "_known")
    outcome = (
        when(isnull(into), "unparseable")
        .when(col("_known"), "matched")
        .otherwise("unmatched")
    )
    return flagged_df.withColumn("outcome", outcome).drop("_known")


def nullify_orphan_keys(
    children: DataFrame, key: str, parents: DataFrame, parent_key: str, flag: str
) -> DataFrame:
    """Set keys that have no parent to null, and mark the affected rows in the ``flag`` column."""
    flagged_df = flag_parent_exists(children, key, parents, parent_key, "_known")
    has_parent = col("_known")
    return flagged_df.withColumns(
        {key: when(has_parent, col(key)), flag: isnotnull(key) & ~has_parent}
    ).drop("_known")


def find_missing_parent_keys(
    children: DataFrame, key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the distinct child keys that are missing from ``parents`` and need placeholder rows."""
    return distinct_keys(children, key).join(
        distinct_keys(parents, parent_key, key), key, "left_anti"
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per ``key`` and columns already named for the denormalized output."""

    rows: DataFrame
    key: str


def denormalize(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Left join each dimension to the fact table. Fact rows with null or unmatched keys are kept."""
    wide_df = facts
    for dimension in dimensions:
        wide_df = join_parent(wide_df, dimension.rows, dimension.key, sample_from=facts)
    return wide_df
