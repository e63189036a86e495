"""Validation of business rules and of table constraints that file storage does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, length, when

from scourline.functions.columns import (
    any_of,
    count_true,
    case_when,
    concat_matching_names,
    row_to_json,
)
from scourline.functions.dates import timestamp_ntz_literal
from scourline.operators.joins import flag_parent_exists, join_parent
from scourline.sources.tables import SOURCE_ROW

# Maps each rule name to its violation condition. A condition that evaluates to null is not a violation.
Rules = Mapping[str, Column]

# Minimum number of rule violations for each severity.
SEVERITY_THRESHOLDS = {"high": 4, "medium": 2, "low": 1}


def apply_rules(
    df: DataFrame, rules: Rules, into: str = "validation_errors"
) -> DataFrame:
    """Add a column listing the rules each row violates, in rule order. An empty string means the row is valid."""
    return df.withColumn(into, concat_matching_names(rules))


def classify_severity(rules: Rules) -> Column:
    """Return ``none``, ``low``, ``medium`` or ``high`` based on the number of rules a row violates."""
    violation_count = count_true(rules.values())
    return case_when(
        (
            (violation_count >= threshold, severity)
            for severity, threshold in SEVERITY_THRESHOLDS.items()
        ),
        "none",
    )


def build_dead_letters(
    rejected: DataFrame,
    original_columns: Sequence[str],
    detail_columns: Sequence[str | Column],
    rejected_at: datetime,
) -> DataFrame:
    """Build dead-letter records for review and replay from rejected rows that have a ``SOURCE_ROW`` column.

    Each record has a unique ``id``, the detail columns, the rejection time and the original row as JSON.
    """
    return rejected.select(
        col(SOURCE_ROW).alias("id"),
        *detail_columns,
        timestamp_ntz_literal(rejected_at).alias("rejected_at"),
        row_to_json(original_columns).alias("original_data"),
    )


def route_nulls(
    df: DataFrame, required: Sequence[str], defaults: Mapping[str, Any]
) -> DataFrame:
    """List null required columns in ``missing_fields``, and fill optional columns with defaults in complete rows."""
    validated = apply_rules(
        df, {name: isnull(name) for name in required}, into="missing_fields"
    )
    is_complete = col("missing_fields") == ""
    return validated.withColumns(
        {
            name: coalesce(name, when(is_complete, value))
            for name, value in defaults.items()
        }
    )


def any_null(*columns: str) -> Column:
    """Return a condition that is true if any column violates a not-null constraint."""
    return any_of(isnull(name) for name in columns)


def any_exceeds_length(**limits: int) -> Column:
    """Return a condition that is true if any column exceeds its length limit, measured in code points."""
    return any_of(length(name) > limit for name, limit in limits.items())


def any_overflow(**types: str) -> Column:
    """Return a condition that is true if any column overflows its target type, such as ``decimal(5,2)``."""
    return any_of(
        isnotnull(name) & col(name).try_cast(data_type).isNull()
        for name, data_type in types.items()
    )


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must exist in the column of the same name in ``parents``."""

    column: str
    parents: DataFrame


@dataclass(frozen=True)
class Constraints:
    """Named check constraints, unique keys (single or composite) and foreign keys, reported in that order."""

    checks: Rules = field(default_factory=dict)
    unique: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    references: Mapping[str, ForeignKey] = field(default_factory=dict)


def check_constraints(
    df: DataFrame, constraints: Constraints, into: str = "violations"
) -> DataFrame:
    """Add a column listing the constraints each row violates.

    Every row with a duplicated key violates that unique constraint; to accept the first occurrence, see
    :func:`scourline.operators.uniqueness.insert_in_order`. As in SQL, nulls never violate unique or foreign keys.
    """
    rules = dict(constraints.checks)
    flagged = df
    for name, key in constraints.unique.items():
        duplicate_flags = (
            df.dropna(subset=key).groupBy(key).agg((count("*") > 1).alias(f"_{name}"))
        )
        flagged = join_parent(flagged, duplicate_flags.filter(f"_{name}"), key)
        rules[name] = col(f"_{name}")
    for name, foreign_key in constraints.references.items():
        flagged = flag_parent_exists(
            flagged,
            foreign_key.column,
            foreign_key.parents,
            foreign_key.column,
            f"_{name}",
        )
        rules[name] = isnotnull(foreign_key.column) & ~col(f"_{name}")
    return apply_rules(flagged, rules, into).select(*df.columns, into)
