"""Validating, flattening and profiling JSON documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    get_json_object,
    inline,
    inline_outer,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    substr,
    when,
)

from scourline.functions import variants
from scourline.functions.columns import all_of, is_true, concat_matching_names
from scourline.functions.json_nodes import extract_json_nodes
from scourline.functions.text import matches
from scourline.operators.frames import with_column_no_inline


@dataclass(frozen=True)
class FieldSpec:
    """Constraints on the value at a JSON path. JSON null counts as missing; strings are never coerced to numbers."""

    kind: Literal["string", "integer", "number", "array", "object"]
    required: bool = False
    minimum: float | None = None
    maximum: float | None = None
    allowed: Sequence[str | int] | None = None
    pattern: str | None = None


def validate_json(
    df: DataFrame, payload: str, spec: Mapping[str, FieldSpec]
) -> DataFrame:
    """Add ``errors``: the dotted paths that violate their spec, ``not_object``, or an empty string if valid."""
    parsed_df = with_column_no_inline(
        df, "_document", variants.parse_object(col(payload))
    )
    value_cols = {path: f"_value_{index}" for index, path in enumerate(spec)}
    extracted_df = parsed_df.withColumns(
        {
            name: variants.field(col("_document"), path)
            for path, name in value_cols.items()
        }
    )
    violations = {
        path: _violates_spec(col(value_cols[path]), col(payload), path, field)
        for path, field in spec.items()
    }
    errors = when(isnull("_document"), "not_object").otherwise(
        concat_matching_names(violations)
    )
    return extracted_df.select(*df.columns, errors.alias("errors"))


def _violates_spec(
    value: Column, raw_json: Column, path: str, spec: FieldSpec
) -> Column:
    def as_any_integer(value: Column) -> Column:
        # Outside the bigint range, only the raw JSON distinguishes an integer from a number with a fractional part.
        is_integer = variants.as_integer(value).isNotNull() | matches(
            get_json_object(raw_json, f"$.{path}"), "-?[0-9]+"
        )
        return when(is_integer, variants.as_number(value))

    converters = {
        "string": variants.as_string,
        "integer": as_any_integer,
        "number": variants.as_number,
        "array": variants.as_array,
        "object": variants.as_map,
    }
    typed_value = converters[spec.kind](value)
    checks = [typed_value.isNotNull()]
    if spec.minimum is not None:
        checks.append(typed_value >= spec.minimum)
    if spec.maximum is not None:
        checks.append(typed_value <= spec.maximum)
    if spec.allowed is not None:
        checks.append(typed_value.isin(*spec.allowed))
    if spec.pattern is not None:
        checks.append(matches(typed_value, spec.pattern))
    return when(variants.is_absent(value), spec.required).otherwise(
        ~is_true(all_of(checks))
    )


def flatten_json(
    df: DataFrame,
    payload: str,
    skip: Sequence[str] = (),
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Flatten each strict JSON object into one row per scalar leaf. Other payloads produce no rows.

    Adds the dotted ``json_path``, the ``value_type``, and ``text_value`` or ``number_value``.
    """
    nodes = extract_json_nodes(
        variants.null_unless_object(col(payload)),
        skip=skip,
        defaults=defaults,
        leaves_only=True,
    )
    leaves_df = df.select("*", inline(nodes))
    return leaves_df.withColumn(
        "json_path", substr("json_path", lit(len("$.") + 1))
    ).drop(payload, "is_repeat")


def profile_json(df: DataFrame, payload: str, group: str, time: str) -> DataFrame:
    """Compute ``value_count``, ``message_count`` and ``first_seen`` for each group, JSON path and value type.

    A payload that is not strict JSON counts as one value of type ``invalid``.
    """
    return (
        df.select(
            group,
            time,
            inline_outer(extract_json_nodes(col(payload), number_elements=False)),
        )
        .fillna({"json_path": "$", "value_type": "invalid", "is_repeat": False})
        .groupBy(group, "json_path", "value_type")
        .agg(
            count("*").alias("value_count"),
            count_if(~col("is_repeat")).alias("message_count"),
            F.min(time).alias("first_seen"),
        )
    )


def merge_schema(profile: DataFrame, group: str) -> DataFrame:
    """Aggregate a profile to one row per group and path, with ``value_types``, ``nullable`` and ``has_drifted``."""
    types = sort_array(collect_set(nullif(col("value_type"), lit("null"))))
    return (
        profile.filter("value_type != 'invalid'")
        .groupBy(group, "json_path")
        .agg(
            types.alias("value_types"),
            bool_or(col("value_type") == "null").alias("nullable"),
        )
        .withColumn("has_drifted", size("value_types") > 1)
    )
