"""Rewriting fields, and chaining such rewrites."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    date_diff,
    flatten,
    get,
    isnotnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from scourline.functions.columns import concat_matching_names
from scourline.functions.dates import COMMON_DATE_FORMATS, parse_date_candidates
from scourline.operators.frames import with_column_no_inline

Cleaner = Callable[[Column], Column]


def map_fields(
    df: DataFrame,
    assignments: Mapping[str, Column],
    drop: Sequence[str] = (),
    in_sequence: bool = False,
) -> DataFrame:
    """Set and drop fields. Assignments see the input row, or with ``in_sequence`` the assignments before."""
    steps = (
        [{name: value} for name, value in assignments.items()]
        if in_sequence
        else [dict(assignments)]
    )
    return reduce(lambda result, step: result.withColumns(step), steps, df).drop(*drop)


def with_struct_column(
    df: DataFrame, into: str, fields: Mapping[str, Column], when: Column | None = None
) -> DataFrame:
    """Attach a sub-record to every row; it is null where ``when`` does not hold."""
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return df.withColumn(into, record if when is None else F.when(when, record))


def clean_columns(df: DataFrame, cleaners: Mapping[str, Cleaner]) -> DataFrame:
    """Rewrite each named column with its cleaner, such as those in :mod:`scourline.functions.text`."""
    return map_fields(
        df, {name: cleaner(col(name)) for name, cleaner in cleaners.items()}
    )


def audit_changes(df: DataFrame, cleaners: Mapping[str, Cleaner]) -> DataFrame:
    """Add what the cleaners would do to each row: its ``changed_fields`` and the ``bytes_removed``."""
    cleaned = with_struct_column(
        df, "_cleaned", {name: cleaner(col(name)) for name, cleaner in cleaners.items()}
    )
    pairs = {name: (col(name), col("_cleaned")[name]) for name in cleaners}
    removed = [
        zeroifnull(octet_length(old)) - zeroifnull(octet_length(new))
        for old, new in pairs.values()
    ]
    findings = {
        "changed_fields": concat_matching_names(
            {name: ~old.eqNullSafe(new) for name, (old, new) in pairs.items()}
        ),
        "bytes_removed": sum(removed, lit(0).cast("bigint")),
    }
    return map_fields(cleaned, findings, drop=["_cleaned"])


def normalize_dates(
    df: DataFrame, columns: Sequence[str], layouts: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Turn text columns into dates by the first layout that fits.

    ``ambiguous_fields`` names the columns that another layout reads as a different date, and
    ``unparsed_fields`` those whose text fits no layout.
    """
    df, readings = _with_date_candidates(df, columns, layouts)
    ambiguous = {name: size(reading) > 1 for name, reading in readings.items()}
    dates = {name: get(reading, 0) for name, reading in readings.items()}
    flags = {
        "ambiguous_fields": concat_matching_names(ambiguous),
        "unparsed_fields": _unparsed_fields(readings),
    }
    return map_fields(df, dates | flags, drop=list(readings.values()))


def resolve_dates_by_order(
    df: DataFrame, in_order: Sequence[str], layouts: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Turn text columns into dates, settling day and month by the order in which the dates must follow.

    Of the readings that keep the order, the one that spans the fewest days wins. If none does, the first
    fitting layouts count and ``in_order`` is false. ``swapped_fields`` names the columns whose date is not
    that of their first fitting layout, ``guessed_fields`` the ambiguous ones that the order did not settle,
    and ``unparsed_fields`` those whose text fits no layout.
    """
    df, readings = _with_date_candidates(df, in_order, layouts)
    df = df.withColumn(
        "_defaults", array(*(get(reading, 0) for reading in readings.values()))
    )

    def extend(sequences: Column, reading: str) -> Column:
        options = F.when(size(reading) > 0, col(reading)).otherwise(array(lit(None)))
        return flatten(
            F.transform(
                sequences,
                lambda days: F.transform(options, lambda day: array_append(days, day)),
            )
        )

    def rate(days: Column, preference: Column) -> Column:
        known = array_compact(days)
        span = date_diff(array_max(known), array_min(known))
        return F.when(
            known == sort_array(known), struct(span, preference, days.alias("days"))
        )

    combinations = reduce(extend, readings.values(), array(array().cast("array<date>")))
    df = df.withColumn("_orderly", array_compact(F.transform(combinations, rate)))
    df = df.withColumn("_best", array_min("_orderly")["days"])

    def is_settled(index: int) -> Column:
        return (
            size(array_distinct(F.transform("_orderly.days", lambda days: days[index])))
            == 1
        )

    dates = {
        name: coalesce("_best", "_defaults")[index]
        for index, name in enumerate(in_order)
    }
    swapped = {
        name: dates[name] != col("_defaults")[index]
        for index, name in enumerate(in_order)
    }
    guessed = {
        name: (size(readings[name]) > 1) & ~is_settled(index)
        for index, name in enumerate(in_order)
    }
    flags = {
        "swapped_fields": concat_matching_names(swapped),
        "guessed_fields": concat_matching_names(guessed),
        "unparsed_fields": _unparsed_fields(readings),
        "in_order": isnotnull("_best"),
    }
    return map_fields(
        df, dates | flags, drop=["_defaults", "_orderly", "_best", *readings.values()]
    )


def _unparsed_fields(readings: Mapping[str, str]) -> Column:
    return concat_matching_names(
        {
            name: isnotnull(name) & (size(reading) == 0)
            for name, reading in readings.items()
        }
    )


def _with_date_candidates(
    df: DataFrame, columns: Sequence[str], layouts: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    readings = {name: f"_readings_of_{name}" for name in columns}
    for name, reading in readings.items():
        df = with_column_no_inline(
            df, reading, parse_date_candidates(col(name), layouts)
        )
    return df, readings


@dataclass(frozen=True)
class Step:
    """A named transformation that can be used in any number of chains."""

    name: str
    transform: Callable[[DataFrame], DataFrame]

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.transform(df)


def clean_step(column: str, cleaner: Cleaner) -> Step:
    """A step that passes one column through a cleaner."""
    return Step(
        f"{cleaner.__name__}({column})", lambda df: clean_columns(df, {column: cleaner})
    )


def filter_step(column: str, test: Callable[[Column], Column]) -> Step:
    """A step that keeps the rows whose column passes a test."""

    def keep(df: DataFrame) -> DataFrame:
        return with_column_no_inline(df, column, col(column)).filter(test(col(column)))

    return Step(f"keep if {test.__name__}({column})", keep)


def compose(*steps: Step) -> Step:
    """One step that runs the given steps in order. Spark fuses row-wise steps into a single pass."""
    return Step(
        " > ".join(step.name for step in steps),
        lambda df: reduce(lambda rows, step: step(rows), steps, df),
    )
