"""Strict JSON parsing and typed accessors for Spark's ``variant`` type.

Spark's built-in accessors coerce types: they read ``"12"`` as a number and ``12`` as a string. The
accessors here return null unless the JSON value has the requested type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get_json_object,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from scourline.functions.columns import is_true

# Capture groups: everything up to the next number that is neither inside a string nor a key, and that number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)


def parse_json(text: Column) -> Column:
    """Parse a string to a variant, returning null unless it is one strict JSON value without duplicate keys.

    ``try_parse_json`` ignores trailing content after the first value. To detect it, the string is parsed as
    the first element of an array whose second element, a checksum of the string, must round-trip intact.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))

    def unwrap(array: Column) -> Column:
        return when(
            try_variant_get(array, "$[1]", "string") == checksum,
            variant_get(array, "$[0]", "variant"),
        )

    # Binding the result to a lambda argument parses the string only once, wherever the optimizer moves this expression.
    return transform(F.array(wrapped), unwrap)[0]


def null_unless_object(text: Column) -> Column:
    """Return the string if it starts with ``{`` after optional whitespace, otherwise null."""
    return when(text.startswith("{") | text.rlike(r"\A[ \t\r\n]++\{"), text)


def parse_object(text: Column) -> Column:
    """Like :func:`parse_json`, but returns null for anything other than an object."""
    return parse_json(null_unless_object(text))


def field(value: Column, path: str) -> Column:
    """Return the value at a dotted path such as ``user.id``, or null if the path does not exist."""
    return try_variant_get(value, f"$.{path}", "variant")


def is_absent(value: Column) -> Column:
    """Check whether a value is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the decoded value of a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON number as a ``bigint`` if it has no fraction or exponent and is in range."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def is_number(value: Column) -> Column:
    """Check whether the value is a JSON number."""
    return is_true(
        substring_index(schema_of_variant(value), "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    )


def as_number(value: Column) -> Column:
    """Return a JSON number as the nearest double."""
    return when(is_number(value), value.cast("double"))


def extract_number_literal(value: Column, text: Column, path: str) -> Column:
    """Return a JSON number as a full-precision string, given its source document ``text`` and dotted ``path``.

    A variant stores numbers with an exponent or more than 38 digits as doubles. These are read instead
    from a copy of the document in which all numbers are quoted.
    """
    raw_literal = get_json_object(quote_numbers(text), f"$.{path}")
    return when(schema_of_variant(value) == "DOUBLE", raw_literal).when(
        is_number(value), value.cast("string")
    )


def quote_numbers(text: Column, marker: str = "") -> Column:
    """Convert each number in a JSON document to a string prefixed with ``marker``. Invalid JSON stays invalid."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')


def unquote_numbers(text: Column, marker: str) -> Column:
    """Reverse :func:`quote_numbers`. ``marker`` must be alphanumeric and must not occur in any original string."""
    return regexp_replace(text, f'"{marker}([^"]*)"', "$1")


def as_array(value: Column) -> Column:
    """Return a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def as_map(value: Column) -> Column:
    """Return a JSON object as a map of keys to variants."""
    return value.try_cast("map<string,variant>")
