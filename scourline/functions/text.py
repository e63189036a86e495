"""String cleaning and profiling. Nulls are preserved unless noted otherwise."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    encode,
    initcap,
    left,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    transform,
    translate,
    try_validate_utf8,
    when,
    xxhash64,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The Unicode replacement character and all control characters except tab, line feed and carriage return.
UNPRINTABLE_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F\x{FFFD}]"

# The ampersand comes last, so that double-escaped text is unescaped only once.
HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_line_breaks(text: Column) -> Column:
    """Replace each run of tabs and line breaks with a single space."""
    return regexp_replace(text, r"[\t\r\n]+", " ")


def normalize_whitespace(text: Column) -> Column:
    """Trim the string and collapse tabs and line breaks. Interior spaces are preserved."""
    return collapse_line_breaks(strip(text))


def remove_unprintable(text: Column) -> Column:
    """Remove control and replacement characters, keeping tabs and line breaks."""
    return regexp_replace(text, UNPRINTABLE_PATTERN, "")


def repair_encoding(text: Column) -> Column:
    """Remove unprintable characters, collapse tabs and line breaks, and convert the string ``null`` to null."""
    printable = collapse_line_breaks(remove_unprintable(text))
    is_null_literal = matches(
        text, f"{UNPRINTABLE_PATTERN}*".join(["(?i)", *"null", ""])
    )
    return when(~is_null_literal, printable)


def repair_mojibake(text: Column) -> Column:
    """Repair UTF-8 that was decoded as Windows-1252 or Latin-1, which turns one accented letter into two.

    A string is repaired only if all of it re-encodes to valid UTF-8 bytes; correctly decoded accents never do.
    """
    char_pairs = [
        (bytes([code]).decode("cp1252", "ignore"), chr(code))
        for code in range(0x80, 0xA0)
    ]
    cp1252_chars, latin1_chars = (
        "".join(chars) for chars in zip(*(pair for pair in char_pairs if pair[0]))
    )
    is_candidate = matches(
        text, rf"[\x00-\x7F]*+[\xC2-\xF4][\x00-\xFF{cp1252_chars}]++"
    )
    raw_bytes = encode(
        translate(when(is_candidate, text), cp1252_chars, latin1_chars), "ISO-8859-1"
    )
    return coalesce(try_validate_utf8(raw_bytes.cast("string")), text)


def title_case(text: Column) -> Column:
    """Capitalise each space-separated word and lowercase the rest: ``Ann-marie O'neil``."""
    return initcap(text)


def title_case_at_letters(text: Column) -> Column:
    """Capitalise each run of letters and lowercase the rest: ``Ann-Marie O'Neil``."""
    return array_join(transform(_split_letter_runs(text), initcap), "")


def capitalize(text: Column) -> Column:
    """Capitalise each run of letters and leave the rest unchanged: ``McCoy-Smith``."""
    words = transform(
        _split_letter_runs(text),
        lambda word: concat(initcap(left(word, lit(1))), substr(word, lit(2))),
    )
    return array_join(words, "")


def _split_letter_runs(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)


def value_shape(text: Column) -> Column:
    """Return a value's format mask: digits become 9 and runs of letters become A, so ``May 04`` gives ``A 99``."""
    return translate(regexp_replace(text, "[A-Za-z]+", "A"), "012345678", "999999999")


def replace_many(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def strip_markup(text: Column) -> Column:
    """Remove HTML tags, keeping the text between them, and decode the common entities."""
    # The second alternative consumes an unclosed tag in one pass, avoiding a rescan from every subsequent '<'.
    tag_start_pattern = "</?[A-Za-z][^>]*+"
    return replace_many(
        regexp_replace(text, f"{tag_start_pattern}>|({tag_start_pattern})", "$1"),
        HTML_ENTITIES,
    )


def strip_affixes(text: Column, prefix: str = "", suffix: str = "") -> Column:
    """Remove one leading ``prefix`` and then one trailing ``suffix``."""
    without_prefix = regexp_replace(text, rf"\A{re.escape(prefix)}", "")
    return regexp_replace(without_prefix, rf"{re.escape(suffix)}\z", "")


def slugify(text: Column) -> Column:
    """Convert a string to a lowercase, hyphen-separated ASCII slug, replacing ``&`` with ``and``."""
    hyphenated = regexp_replace(replace_many(text, {"&": "and"}), "[^A-Za-z0-9]+", "-")
    return lower(btrim(hyphenated, lit("-")))


def split_list(text: Column, separator: str = ",") -> Column:
    """Split a delimited string into trimmed items. Null and empty strings yield an empty array."""
    items = transform(split(text, re.escape(separator)), strip)
    return when(text != "", items).otherwise(array())


def typo_signatures(text: Column) -> Column:
    """Return hashes of the string and of all its single-character deletions.

    Two strings that differ by one edit (an insertion, deletion, substitution or adjacent
    transposition) always share a signature, so typos can be found with an equi-join.
    """
    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(text, lit(""), pos, 1)))
    )
