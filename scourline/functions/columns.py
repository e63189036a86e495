"""Small expression builders shared by the other modules."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    concat_ws,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

# By default, Spark's JSON writer drops null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are no conditions."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are no conditions."""
    return reduce(operator.and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated safely."""
    return condition.eqNullSafe(True)


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        default
    )


def first_matching_name(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition."""
    return case_when(
        ((condition, name) for name, condition in conditions.items()), default
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add,
        (is_true(condition).cast("int") for condition in conditions),
        lit(0),
    )


def lookup_code(
    code: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a code in a small static mapping, which is inlined in the query plan to avoid a join."""
    return case_when(((code == key, value) for key, value in mapping.items()), default)


def row_to_json(columns: Sequence[str | Column]) -> Column:
    """Serialize the columns as a JSON object, preserving nulls and microsecond precision."""
    return to_json(struct(*columns), LOSSLESS_JSON_OPTIONS)


def content_hash(columns: Sequence[str | Column]) -> Column:
    """Compute a SHA-256 hash of the columns that distinguishes nulls, empty strings and column boundaries."""
    return sha2(row_to_json(columns), 256)


def ascending(columns: Iterable[str | Column]) -> list[Column]:
    """Build sort expressions: column names sort ascending with nulls last, and ``Column`` objects are used as is."""
    return [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in columns
    ]
