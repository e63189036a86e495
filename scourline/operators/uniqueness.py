"""Unique constraint enforcement with the semantics of sequential row-by-row inserts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from scourline.functions.columns import any_of, case_when, first_matching_name
from scourline.operators.frames import union_all
from scourline.operators.graph import connected_components, build_shared_value_edges
from scourline.operators.joins import join_parent
from scourline.operators.ordering import add_group_position
from scourline.operators.skew import get_max_task_rows
from scourline.sources.scratch import Scratch, stage

ACCEPTED = "accepted"


def accept_first_per_key(
    df: DataFrame,
    key: Sequence[str],
    rejection_rules: Mapping[str, Column],
    order_by: Sequence[str],
) -> DataFrame:
    """Add an ``outcome`` column: the name of the first matching rejection rule, ``duplicate_key`` or ``accepted``.

    Among rows that match none of the ``rejection_rules``, only the first per key is accepted, even if
    several rows are identical.
    """
    rejection_reason = first_matching_name(rejection_rules)
    ranked = add_group_position(df.filter(rejection_reason.isNull()), key, order_by)
    outcome = (
        when(col("position") == 0, ACCEPTED).otherwise("duplicate_key").alias("outcome")
    )
    return ranked.select(*df.columns, outcome).union(
        df.filter(rejection_reason.isNotNull()).select("*", rejection_reason)
    )


def insert_in_order(df: DataFrame, order: str, unique: Sequence[str]) -> DataFrame:
    """Add an ``outcome`` column: ``accepted``, or ``duplicate_<column>`` for the first violated unique column.

    ``order`` must be a unique ``bigint`` column and the ``unique`` columns must be non-null. A rejected row
    does not reserve its values, so a row's outcome can depend on an arbitrarily long chain of earlier rows.
    """
    candidates = stage(df.groupBy(*unique).agg(F.min(order).alias(order)))
    accepted = _resolve_conflicts(
        _find_conflicting_rows(candidates, unique), order, unique
    )
    joined = join_parent(df, candidates.withColumnRenamed(order, "_first_copy"), unique)
    for column in unique:
        accepted_values = accepted.select(
            column, col(order).alias(f"_holder_of_{column}")
        )
        joined = join_parent(joined, accepted_values, column, sample_from=df)
    rejection_cases = [
        (col(f"_holder_of_{column}") < col(order), f"duplicate_{column}")
        for column in unique
    ]
    rejection_cases.append((col("_first_copy") < col(order), f"duplicate_{unique[0]}"))
    return joined.select(
        *df.columns, case_when(rejection_cases, default=ACCEPTED).alias("outcome")
    )


def _find_conflicting_rows(candidates: DataFrame, unique: Sequence[str]) -> DataFrame:
    """Return candidates that share a unique-column value with another. The rest, usually nearly all, are accepted."""
    flagged = candidates
    for column in unique:
        duplicates = (
            candidates.groupBy(column)
            .count()
            .filter("count > 1")
            .withColumnRenamed("count", f"_sharing_{column}")
        )
        flagged = join_parent(flagged, duplicates, column, sample_from=candidates)
    return flagged.filter(
        any_of(isnotnull(f"_sharing_{column}") for column in unique)
    ).select(*candidates.columns)


def _resolve_conflicts(
    conflicting_rows: DataFrame, order: str, unique: Sequence[str]
) -> DataFrame:
    """Return the accepted rows. Each iteration accepts some rows and drops all rows that conflict with them.

    Two strategies alternate. The first accepts rows that are the earliest for all of their unique values, which
    is always safe and resolves hot keys by aggregation. The second groups the remaining rows into connected
    components and replays their inserts in order.
    """
    with Scratch(conflicting_rows.sparkSession) as scratch:
        pending = stage(conflicting_rows)
        accepted_dfs = []
        strategies = cycle([_select_first_for_all_keys, _replay_conflict_components])
        while not pending.isEmpty():
            with Scratch(pending.sparkSession) as iteration_scratch:
                accepted, remaining = (
                    iteration_scratch.keep(next(strategies)(pending, order, unique)),
                    pending,
                )
                for column in unique:
                    remaining = join_parent(
                        remaining, accepted.select(column), column, "left_anti", pending
                    )
                previous_pending, pending = pending, iteration_scratch.keep(remaining)
            accepted_dfs.append(accepted)
            scratch.release(previous_pending)
        return scratch.keep(union_all([*accepted_dfs, pending]))


def _select_first_for_all_keys(
    pending: DataFrame, order: str, unique: Sequence[str]
) -> DataFrame:
    accepted = pending
    for column in unique:
        first_per_value = (
            pending.groupBy(column).agg(F.min(order).alias(order)).select(order)
        )
        accepted = accepted.join(first_per_value, order, "left_semi")
    return accepted


def _replay_conflict_components(
    pending: DataFrame, order: str, unique: Sequence[str]
) -> DataFrame:
    """Replay each connected component's earliest rows, up to the task row limit; later iterations handle the rest."""
    edges = union_all(
        build_shared_value_edges(pending.select(order, column), order, column)
        for column in unique
    )
    components = connected_components(edges).toDF(order, "_chain")
    labelled = stage(
        pending.join(components, order, "left").withColumn(
            "_chain", coalesce("_chain", order)
        )
    )
    earliest = add_group_position(labelled, ["_chain"], [order]).filter(
        col("position") < get_max_task_rows(pending.sparkSession)
    )
    return _replay_inserts(earliest.repartition("_chain"), order, unique)


def _replay_inserts(df: DataFrame, order: str, unique: Sequence[str]) -> DataFrame:
    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, inserted_keys = None, set()
        for batch in batches:
            accepted_mask = []
            for component, *values in zip(
                *(batch[name].to_pylist() for name in ["_chain", *unique])
            ):
                if component != current_component:
                    current_component = component
                    inserted_keys = set()
                row_keys = list(enumerate(values))
                accepted_mask.append(inserted_keys.isdisjoint(row_keys))
                if accepted_mask[-1]:
                    inserted_keys.update(row_keys)
            yield batch.filter(pa.array(accepted_mask, pa.bool_()))

    sorted_df = df.select("_chain", order, *unique).sortWithinPartitions(
        "_chain", order
    )
    return sorted_df.mapInArrow(filter_accepted, sorted_df.schema).drop("_chain")
