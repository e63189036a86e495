"""Date and timestamp parsing and formatting.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    convert_timezone,
    left,
    length,
    lit,
    make_dt_interval,
    pmod,
    replace,
    substring_index,
    timestamp_seconds,
    try_to_date,
    unix_micros,
    when,
)

from scourline.functions.text import matches

# Date formats found in payment extracts, in order of precedence.
PAYMENT_DATE_FORMATS = (
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "MMMM dd, yyyy",
    "yyyyMMdd",
)

# Date formats common in manually entered data, in order of precedence.
COMMON_DATE_FORMATS = (
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "yyyy/MM/dd",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
    "MMMM dd, yyyy",
    "MMM dd, yyyy",
    "dd MMMM yyyy",
    "yyyyMMdd",
    "dd.MM.yyyy",
)

_MONTHS = "January February March April May June July August September October November December".split()
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": f"(?i:{'|'.join(_MONTHS)})",
    "MMM": f"(?i:{'|'.join(month[:3] for month in _MONTHS)})",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}

# Epoch values at or above this threshold are milliseconds: as seconds they would fall after the year 5000.
_MIN_EPOCH_MILLIS = 10**11
_EPOCH_LIMIT = 10**13


def date_format_to_regex(date_format: str) -> str:
    """Convert a date format such as ``dd/MM/yyyy`` to a regex that matches strings in exactly that format."""
    tokens = re.split(f"({'|'.join(_FIELD_PATTERNS)})", date_format)
    return "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` would interpret the value in the driver's local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a date, returning null unless the entire string is a valid date in the given format.

    The regex filters out almost all malformed values before the parser, where each one costs an exception.
    """
    return when(
        matches(text, date_format_to_regex(date_format)), try_to_date(text, date_format)
    )


def parse_first_date(
    text: Column, layouts: Sequence[str] = COMMON_DATE_FORMATS
) -> Column:
    """Parse a date using the first matching format in ``layouts``."""
    return coalesce(*(parse_date(text, date_format) for date_format in layouts))


def parse_date_candidates(
    text: Column, layouts: Sequence[str] = COMMON_DATE_FORMATS
) -> Column:
    """Return all distinct dates that the string parses to, in the order of the formats in ``layouts``."""
    candidates = array(*(parse_date(text, date_format) for date_format in layouts))
    return array_except(candidates, array(lit(None).cast("date")))


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2025-06-24T08:15:00Z``, returning null if it is invalid."""
    return when(
        matches(text, date_format_to_regex("yyyy-MM-ddTHH:mm:ssZ")),
        text.substr(1, 19).try_cast("timestamp_ntz"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 string to a UTC timestamp. Also accepts ``2025-06-24 08:15:00``, assumed to be UTC."""
    datetime_pattern = (
        rf"{date_format_to_regex('yyyy-MM-ddTHH:mm:ss')}(?:\.[0-9]{{1,6}})?"
    )
    offset_minutes = text.substr(-5, 2).cast("int") * 60 + text.substr(-2, 2).cast(
        "int"
    )
    offset = make_dt_interval(
        mins=when(text.substr(-6, 1) == "-", -offset_minutes).otherwise(offset_minutes)
    )
    local_time = left(text, length(text) - 6).try_cast("timestamp_ntz")
    is_utc = matches(
        text, f"{datetime_pattern}Z|{date_format_to_regex('yyyy-MM-dd HH:mm:ss')}"
    )
    has_offset = matches(text, f"{datetime_pattern}[+-]{date_format_to_regex('HH:mm')}")
    return when(is_utc, text.try_cast("timestamp_ntz")).when(
        has_offset, local_time - offset
    )


def from_epoch(epoch: Column) -> Column:
    """Convert an epoch value to a UTC timestamp, inferring seconds or milliseconds from its magnitude."""
    milliseconds = when(epoch < _MIN_EPOCH_MILLIS, epoch * 1000).otherwise(epoch)
    elapsed = lit(timedelta(milliseconds=1)) * milliseconds
    return when(epoch.between(0, _EPOCH_LIMIT - 1), _epoch() + elapsed)


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return (timestamp - _epoch()).cast("decimal(18,6)")


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``; a cast would interpret it in the session time zone."""
    return timestamp_seconds(epoch_seconds(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``. Inverse of :func:`to_instant`."""
    return _epoch() + lit(timedelta(microseconds=1)) * unix_micros(instant)


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round a timestamp down to the start of its ``step``-sized bucket."""
    return timestamp - make_dt_interval(
        secs=pmod(epoch_seconds(timestamp), lit(Decimal(str(step.total_seconds()))))
    )


def round_time(timestamp: Column, step: timedelta) -> Column:
    """Round a timestamp to the nearest multiple of ``step``, rounding ties up."""
    return floor_time(timestamp + lit(step / 2), step)


def format_utc_time(timestamp: Column) -> Column:
    """Format a timestamp like ``2025-06-24T08:15:00Z``, truncating fractional seconds."""
    return concat(_format_seconds(timestamp), lit("Z"))


def format_in_zone(timestamp: Column, zone: str) -> Column:
    """Format a timestamp as local time in ``zone`` with its UTC offset, like ``2025-06-24T04:15:00-04:00``."""
    local_time = convert_timezone(lit("UTC"), lit(zone), timestamp)
    offset = _format_seconds(_epoch() + F.abs(local_time - timestamp)).substr(12, 5)
    return concat(
        _format_seconds(local_time),
        when(local_time < timestamp, "-").otherwise("+"),
        offset,
    )


def _format_seconds(timestamp: Column) -> Column:
    return replace(
        substring_index(timestamp.cast("string"), ".", 1), lit(" "), lit("T")
    )


def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))
