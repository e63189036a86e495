"""Diff and merge operators for keyed tables. Table keys are unique and non-null, so the joins are not skewed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from scourline.operators.dedupe import deduplicate_by_key

OnConflict = Literal["update", "ignore"]
_CONFLICT_OUTCOMES = {"update": "updated", "ignore": "ignored"}


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    latest_first: Sequence[Column],
    on_conflict: OnConflict = "update",
) -> DataFrame:
    """Merge the latest change for each key into the target and add an ``outcome`` column.

    New keys are inserted. Existing rows are either fully overwritten, nulls included, or left unchanged,
    depending on ``on_conflict``.
    """
    if on_conflict not in _CONFLICT_OUTCOMES:
        raise ValueError(
            f"on_conflict must be 'update' or 'ignore', not {on_conflict!r}"
        )
    fields = [name for name in target.columns if name != key]
    joined_df = _join_old_and_new(
        target, deduplicate_by_key(changes, [key], latest_first), key, fields
    )
    row = coalesce("new", "old") if on_conflict == "update" else coalesce("old", "new")
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "untouched")
        .otherwise(_CONFLICT_OUTCOMES[on_conflict])
    )
    return joined_df.select(
        key, *(row[name].alias(name) for name in fields), outcome.alias("outcome")
    )


def diff_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return a change log with ``field_name``, ``change_type``, ``old_value`` and ``new_value``.

    Values are cast to strings. Created and deleted rows list every field; updated rows list only changed fields.
    """
    fields = [name for name in old.columns if name != key]
    entries = array(
        *(
            struct(
                lit(name).alias("field_name"),
                col("old")[name].cast("string").alias("old_value"),
                col("new")[name].cast("string").alias("new_value"),
            )
            for name in fields
        )
    )
    change_type = (
        when(isnull("old"), "create").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        _join_old_and_new(old, new, key, fields)
        .filter("old IS DISTINCT FROM new")
        .select(key, change_type.alias("change_type"), inline(entries))
        .filter("change_type != 'update' OR old_value IS DISTINCT FROM new_value")
        .select(key, "field_name", "change_type", "old_value", "new_value")
    )


def apply_change_log(old: DataFrame, change_log: DataFrame, key: str) -> DataFrame:
    """Apply a change log produced by :func:`diff_tables` and return the updated table."""
    patches_df = change_log.groupBy(key).agg(
        bool_or(col("change_type") == "delete").alias("_deleted"),
        map_from_entries(collect_list(struct("field_name", "new_value"))).alias(
            "_patch"
        ),
    )
    patch = col("_patch")
    patched_cols = [
        when(
            map_contains_key(patch, field.name), patch[field.name].cast(field.dataType)
        )
        .otherwise(col(field.name))
        .alias(field.name)
        for field in old.schema
        if field.name != key
    ]
    return (
        old.join(patches_df, key, "full")
        .filter("_deleted IS NOT TRUE")
        .select(key, *patched_cols)
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    row = struct(*fields)
    return old.select(key, row.alias("old")).join(
        new.select(key, row.alias("new")), key, "full"
    )
