"""URL parsing and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    try_url_decode,
    when,
)

from scourline.functions.text import empty_to_null, matches

# Capture groups: scheme, host, port, path, query, fragment.
URL_PATTERN = r"([A-Za-z]+)://([A-Za-z0-9.-]+)(?::([0-9]{1,5}))?(/[^?#]*)?(?:\?([^#]*))?(?:#([^\n]*))?"


def is_valid_url(url: Column) -> Column:
    """Check whether the string is an absolute URL without spaces."""
    return ~url.contains(" ") & matches(url, URL_PATTERN)


def parse_url_components(url: Column) -> dict[str, Column]:
    """Parse a valid URL into named components, null where absent. Path, query and fragment are not decoded."""
    scheme, host, port, path, query, fragment = (
        regexp_extract(url, URL_PATTERN, group) for group in range(1, 7)
    )
    return {
        "scheme": lower(scheme),
        "host": lower(host),
        "port": empty_to_null(port).cast("int"),
        "url_path": empty_to_null(path),
        "query": empty_to_null(query),
        "fragment": when(url.contains("#"), fragment),
    }


def split_query_params(query: Column) -> Column:
    """Split a query string into its non-empty ``name=value`` parameters, keeping duplicates."""
    return array_remove(split(query, "&"), "")


def parameter_name(param: Column) -> Column:
    """Return the decoded text before the first equals sign."""
    return decode_component(substring_index(param, "=", 1))


def parameter_value(param: Column) -> Column:
    """Return the decoded text after the first equals sign, or an empty string if there is none."""
    return decode_component(regexp_replace(param, r"\A[^=]*=?", ""))


def decode_component(text: Column) -> Column:
    """Decode plus signs and percent-encoded UTF-8. Returns null if an escape sequence is incomplete."""
    # An encoded surrogate is three invalid bytes, which the JVM would collapse into one replacement character.
    without_surrogates = regexp_replace(text, "(?i)%ED(?=%[AB])", "%FF")
    return when(~text.rlike("%(?![0-9A-Fa-f]{2})"), try_url_decode(without_surrogates))
