"""Row-level routing, conditional transformations and error handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
)

from scourline.errors import UnroutedRows
from scourline.functions.columns import any_of, case_when, is_true
from scourline.operators.frames import with_column_no_inline

FAILED_STEP = "failed_step"


@dataclass(frozen=True)
class Route:
    """A rule that sends rows matching ``when`` to ``destination``. With ``keep_going``, later routes also apply."""

    destination: str
    when: Column
    keep_going: bool = False


def route(df: DataFrame, routes: Sequence[Route], strict: bool = False) -> DataFrame:
    """Return one row per input row and matched ``destination``.

    Rows that match no route are dropped. With ``strict``, they raise :class:`UnroutedRows` instead.
    This check runs eagerly, so it fails before anything is written.
    """
    if strict:
        unrouted_count = df.filter(
            ~is_true(any_of(rule.when for rule in routes))
        ).count()
        if unrouted_count:
            raise UnroutedRows(f"{unrouted_count} rows match no route")
    destinations = array().cast("array<string>")
    for rule in reversed(routes):
        matched = F.when(rule.when, lit([rule.destination]))
        destinations = (
            concat(matched.otherwise(array()), destinations)
            if rule.keep_going
            else matched.otherwise(destinations)
        )
    return df.withColumn("destination", explode(array_distinct(destinations)))


@dataclass(frozen=True)
class Case:
    """Column updates for rows matching ``when``. With ``fall_through``, the next case's updates also apply."""

    when: Column
    changes: Mapping[str, Column]
    fall_through: bool = False


def switch_transform(df: DataFrame, cases: Sequence[Case]) -> DataFrame:
    """Transform each row using the first case that matches its original values. Updated columns must already exist."""
    df = df.withColumn(
        "_case", case_when((case.when, index) for index, case in enumerate(cases))
    )
    active_cases: list[int] = []
    for index, case in enumerate(cases):
        active_cases.append(index)
        applies = col("_case").isin(active_cases)
        df = df.withColumns(
            {
                name: F.when(applies, value).otherwise(col(name))
                for name, value in case.changes.items()
            }
        )
        if not case.fall_through:
            active_cases = []
    return df.drop("_case")


def is_within_size(payload: Column, min_bytes: int, max_bytes: int) -> Column:
    """Return whether a payload's size in bytes is within the inclusive bounds, for filtering or routing rows."""
    return octet_length(payload).between(min_bytes, max_bytes)


@dataclass(frozen=True)
class TryStep:
    """A step that writes ``value`` to the column ``into`` and fails for rows where the result is null."""

    name: str
    into: str
    value: Column


def try_steps(df: DataFrame, steps: Sequence[TryStep]) -> DataFrame:
    """Run dependent steps in order, recording each row's first failure in ``failed_step`` and skipping later steps."""
    df = df.withColumn(FAILED_STEP, lit(None).cast("string"))
    for step in steps:
        df = with_column_no_inline(
            df, step.into, F.when(isnull(FAILED_STEP), step.value)
        )
        df = df.withColumn(
            FAILED_STEP, coalesce(FAILED_STEP, F.when(isnull(step.into), step.name))
        )
    return df


def recover_failed_rows(df: DataFrame, fallbacks: Mapping[str, Column]) -> DataFrame:
    """Apply fallback values to rows that failed a step of :func:`try_steps`, leaving other rows unchanged."""
    has_failed = isnotnull(FAILED_STEP)
    return df.withColumns(
        {
            name: F.when(has_failed, value).otherwise(col(name))
            for name, value in fallbacks.items()
        }
    )
