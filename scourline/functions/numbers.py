"""Parse numbers and booleans from strings. Malformed or out-of-range values yield null, never an error."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    length,
    lit,
    log10,
    lower,
    lpad,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rpad,
    rtrim,
    struct,
    substr,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from scourline.functions.text import matches

# A cast alone is too lenient: it also accepts padding, exponents and 'NaN'.
INTEGER_PATTERN = r"[+-]?[0-9]+"
WHOLE_NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.0+)?"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"

# Accepted boolean strings, case-insensitive.
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no")


def parse_integer(
    text: Column, data_type: str = "bigint", pattern: str = WHOLE_NUMBER_PATTERN
) -> Column:
    """Parse an integer that matches ``pattern``. The default pattern accepts ``42.0`` as 42."""
    return when(
        matches(text, pattern), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_number(
    text: Column, data_type: str = "double", pattern: str = NUMBER_PATTERN
) -> Column:
    """Parse a number in plain decimal notation. Decimal types round ties away from zero."""
    return when(matches(text, pattern), text.try_cast(data_type))


def parse_money(
    text: Column, data_type: str = "decimal(10,2)", ignore: str = "$,"
) -> Column:
    """Parse a monetary amount, ignoring currency symbols and thousands separators."""
    cleaned = translate(text, ignore, "")
    # Decimal parsing takes quadratic time, so truncate long input: max precision is 38, plus one digit for rounding.
    truncated = regexp_extract(
        cleaned, r"\A([+-]?0*+[0-9]{0,38}(?:\.[0-9]{1,39}+|\z))[0-9]*+\z", 1
    )
    return parse_number(
        when(octet_length(cleaned) <= 80, cleaned).otherwise(truncated), data_type
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean from its common string representations."""
    lowercase = lower(text)
    return when(lowercase.isin(*TRUE_WORDS), True).when(
        lowercase.isin(*FALSE_WORDS), False
    )


def parse_exact_number(literal: Column) -> Column:
    """Parse a numeric literal of any size into a struct of ``negative``, ``digits`` and ``point``.

    The absolute value is 0.digits * 10 ** point. Equal numbers give equal structs in any notation; zero has no digits.
    """
    mantissa = regexp_substr(literal, lit("[0-9.]+"))
    exponent = zeroifnull(regexp_substr(literal, lit("(?<=[eE]).+")).cast("double"))
    significant_digits = ltrim(replace(mantissa, lit(".")), lit("0"))
    decimal_places = length(regexp_replace(mantissa, r"\A[0-9]*\.?", ""))
    is_zero = significant_digits == ""
    return struct(
        (literal.startswith("-") & ~is_zero).alias("negative"),
        rtrim(significant_digits, lit("0")).alias("digits"),
        when(is_zero, 0)
        .otherwise(length(significant_digits) - decimal_places + exponent)
        .alias("point"),
    )


def number_equality_key(literal: Column) -> Column:
    """Build a key for exact numeric equality that is cheap to compute whenever double precision is sufficient."""
    exact = parse_exact_number(literal)
    exceeds_double = (length(exact["digits"]) > 15) | (F.abs(exact["point"]) > 300)
    tiebreaker = when(literal.rlike("[eE]|.{16}") & exceeds_double, exact)
    # Adding zero normalizes -0.0 to 0.0.
    return when(literal.isNotNull(), struct(literal.cast("double") + 0.0, tiebreaker))


def to_scaled_integer(
    number: Column,
    rounding: Literal["nearest", "down", "up"],
    scale: int = 0,
    data_type: str = "int",
) -> Column:
    """Multiply a :func:`parse_exact_number` result by ``10 ** scale`` and round to an integer; null on overflow.

    Ties round away from zero. Doubles are too imprecise: 1.005 is stored just below the tie and gives 100 cents.
    """
    digits = number["digits"]
    negative = number["negative"]
    # Clamping is safe: numbers outside these bounds either round to zero or overflow every integer type.
    point = least(greatest(number["point"] + scale, lit(-1)), lit(20)).cast("int")
    has_fraction = (digits != "") & (length(digits) > point)
    rounds_away_from_zero = {
        "nearest": (point >= 0) & (substr(digits, point + 1, lit(1)) >= "5"),
        "down": has_fraction & negative,
        "up": has_fraction & ~negative,
    }[rounding]
    abs_value = concat(lit("0"), rpad(digits, point, "0")).cast(
        "decimal(21,0)"
    ) + rounds_away_from_zero.cast("int")
    return when(negative, -abs_value).otherwise(abs_value).try_cast(data_type)


def magnitude(number: Column) -> Column:
    """Return the base-10 logarithm of the absolute value of a :func:`parse_exact_number` result; null for zero."""
    # A double supports exponents up to about 300, so clamp the exponent and add the excess to the logarithm.
    clamped_exponent = least(greatest(number["point"], lit(-300)), lit(300)).cast("int")
    scaled = concat(lit("0."), number["digits"], lit("0e"), clamped_exponent).cast(
        "double"
    )
    return log10(scaled) + (number["point"] - clamped_exponent)


def zero_pad(number: Column, digits: int) -> Column:
    """Left-pad an integer with zeros to at least ``digits`` digits. Longer numbers are never truncated."""
    unsigned = ltrim(number.cast("string"), lit("-"))
    sign = when(number < 0, "-").otherwise("")
    return concat(sign, lpad(unsigned, greatest(length(unsigned), lit(digits)), "0"))
