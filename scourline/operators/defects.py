"""Reproducible injection of data quality defects, for testing cleaning jobs at full scale.

Every operator works row by row without a shuffle, and its random choices depend only on its ``DeterministicRandom``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    concat,
    date_format,
    explode,
    format_string,
    greatest,
    lit,
    lower,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    zeroifnull,
)

from scourline.functions.columns import lookup_code, is_true, concat_matching_names
from scourline.functions.dates import COMMON_DATE_FORMATS, PAYMENT_DATE_FORMATS
from scourline.functions.dice import DeterministicRandom
from scourline.functions.numbers import zero_pad
from scourline.functions.text import matches, title_case_at_letters

# Formatting inconsistencies found in real data extracts.
WHITESPACE_PADDINGS = (" ", "  ", "   ", "\t", " \t", "\n", " \n ")
CASINGS = ("lower", "upper", "title", "mixed", "original")
TRUE_SPELLINGS = ("true", "True", "1", "yes")
FALSE_SPELLINGS = ("false", "False", "0", "no")

# Synthetic strings that tend to break loaders, grouped by category.
EDGE_CASE_TEXTS = {
    "accents": ("Zoë Brontë-Peña", "Åsa Lindström"),
    "cjk": ("林小雨", "佐々木 みどり"),
    "cyrillic": ("Ольга Ветрова", "Тарас Гнатюк"),
    "rtl": ("ليلى حداد", "נועה ברק"),
    "emoji": ("Robin 🦊", "Launch crew 🚀🌙"),
    "breaks": ("Second floor\nBack office", "Stock\troom"),
    "quotes": ("D'Arcy's Deli", 'The "Old" Mill'),
    "null_word": ("NULL", "null"),
    "markup": ("<script>console.log(1)</script>",),
    "nul": ("cut\x00short",),
}

_MAX_BIGINT = 2**63 - 1


def inject_duplicates(
    df: DataFrame, rng: DeterministicRandom, rate: float, max_copies: int = 1
) -> DataFrame:
    """Add one to ``max_copies`` duplicates for a fraction of the rows. Originals have ``copy_number`` 0."""
    copies = when(
        rng.chance("repeated", rate), rng.integer("copies", 1, max_copies)
    ).otherwise(0)
    return df.withColumn("copy_number", explode(sequence(lit(0), copies.cast("int"))))


def inject_orphans(
    df: DataFrame,
    rng: DeterministicRandom,
    column: str,
    parent_df: DataFrame,
    parent_key: str,
    rate: float,
    max_offset: int = 100_000,
) -> DataFrame:
    """Set a fraction of the foreign keys up to ``max_offset`` above the maximum parent key, flagged as ``injected``."""
    max_parent_key = parent_df.agg(zeroifnull(F.max(parent_key))).scalar()
    injected = rng.chance(f"orphaned {column}", rate)
    headroom = _MAX_BIGINT - greatest(max_parent_key, lit(0))
    orphan_key = (
        max_parent_key
        + rng.integer(f"unknown {column}", 0, max_offset - 1) % headroom
        + 1
    )
    key = when(injected, orphan_key).otherwise(col(column))
    return df.withColumns({column: key, "injected": injected})


def inject_nulls(
    df: DataFrame, rng: DeterministicRandom, rates: Mapping[str, float]
) -> DataFrame:
    """Set a fraction of each column's values to null, sampling each column independently."""
    return df.withColumns(
        {
            name: when(~rng.chance(f"null {name}", rate), col(name))
            for name, rate in rates.items()
        }
    )


def inject_text_types(
    df: DataFrame,
    rng: DeterministicRandom,
    amount_cols: Sequence[str] = (),
    date_cols: Sequence[str] = (),
    flag_cols: Sequence[str] = (),
    key_cols: Sequence[str] = (),
    zero_pad_rate: float = 0.4,
) -> DataFrame:
    """Convert typed columns to strings in mixed formats. Null, infinite and NaN values become null."""
    string_cols = {}
    for name in amount_cols:
        string_cols[name] = _amount_as_text(col(name).cast("double"), rng, name)
    for name in date_cols:
        string_cols[name] = rng.text_choice(
            name, [date_format(name, fmt) for fmt in PAYMENT_DATE_FORMATS]
        )
    for name in flag_cols:
        spellings = {
            True: rng.choice(name, TRUE_SPELLINGS),
            False: rng.choice(name, FALSE_SPELLINGS),
        }
        string_cols[name] = lookup_code(col(name), spellings)
    for name in key_cols:
        key = col(name)
        string_cols[name] = when(
            rng.chance(name, zero_pad_rate), zero_pad(key, 10)
        ).otherwise(key.cast("string"))
    return df.withColumns(string_cols)


def _amount_as_text(amount: Column, rng: DeterministicRandom, label: str) -> Column:
    formatted = [
        format_string("%.2f", amount),
        format_string("$%.2f", amount),
        format_string("%.4f", amount),
        format_string("%.0f", amount - amount % 1),
    ]
    return when(F.abs(amount) < float("inf"), rng.text_choice(label, formatted))


def inject_date_formats(
    df: DataFrame,
    rng: DeterministicRandom,
    column: str,
    formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Add a random date format per row as ``date_layout``, and the formatted date as ``date_text``."""
    label = f"layout of {column}"
    formatted = rng.text_choice(label, [date_format(column, fmt) for fmt in formats])
    return df.withColumns(
        {"date_layout": rng.choice(label, formats), "date_text": formatted}
    )


def inject_casing(
    df: DataFrame, rng: DeterministicRandom, column: str, style_column: str
) -> DataFrame:
    """Apply a random style from ``CASINGS`` to each value and record it in ``style_column``."""
    label, text = f"casing of {column}", col(column)
    mixed_case = transform(
        split(text, ""),
        lambda char, index: when(
            rng.at(index).chance(label, 0.5), upper(char)
        ).otherwise(lower(char)),
    )
    styled = [
        lower(text),
        upper(text),
        title_case_at_letters(text),
        array_join(mixed_case, ""),
        text,
    ]
    return df.withColumns(
        {
            style_column: rng.choice(label, CASINGS),
            column: rng.text_choice(label, styled),
        }
    )


def inject_whitespace(
    df: DataFrame, rng: DeterministicRandom, columns: Sequence[str], rate: float = 0.4
) -> DataFrame:
    """Randomly pad values with ``WHITESPACE_PADDINGS``, sampling each side of each column independently."""

    def pad(side: str) -> Column:
        return when(
            rng.chance(f"padded {side}", rate),
            rng.choice(f"pad {side}", WHITESPACE_PADDINGS),
        ).otherwise("")

    return df.withColumns(
        {
            name: concat(pad(f"before {name}"), name, pad(f"after {name}"))
            for name in columns
        }
    )


def inject_bad_emails(
    df: DataFrame, rng: DeterministicRandom, column: str, rate: float = 0.3
) -> DataFrame:
    """Corrupt a fraction of the email addresses. ``defect`` is the 1-based defect type, or 0 if unchanged."""
    email = col(column)
    local = substring_index(email, "@", 1)
    domain = substring_index(email, "@", -1)
    templates = [
        [local],
        [local, "@"],
        ["@", domain],
        [local, "@@", domain],
        [local, " @", domain],
        [local, "@", substring_index(domain, ".", 1)],
        [local, "@.", domain],
        [".", email],
        [email, "."],
        ["N/A"],
        ["none"],
        ["-"],
        [""],
        ["202-555-0", rng.integer("phone", 100, 199).cast("string")],
    ]
    label = f"defect of {column}"
    should_corrupt = is_true(matches(email, "[^@]*@[^@]*")) & rng.chance(
        f"malformed {column}", rate
    )
    malformed = rng.text_choice(
        label, [concat(*map(lit, parts)) for parts in templates]
    )
    return df.withColumns(
        {
            column: when(should_corrupt, malformed).otherwise(email),
            "defect": when(should_corrupt, rng.integer(label, 1, len(templates)))
            .otherwise(0)
            .cast("int"),
        }
    )


def inject_out_of_range(
    df: DataFrame,
    rng: DeterministicRandom,
    defects: Mapping[str, tuple[str, Column]],
    rate: float = 0.2,
    max_defects: int = 1,
) -> DataFrame:
    """Inject one to ``max_defects`` distinct defects into a fraction of the rows.

    ``defects`` has the form ``{defect: (column, bad value)}``. The number of defects is sampled uniformly,
    as is the subset of that size. The ``defect`` column lists the names of the injected defects.
    """
    shuffled = sort_array(
        array(
            *(
                struct(
                    rng.integer(f"turn of {name}", 0, 2**62), lit(name).alias("name")
                )
                for name in defects
            )
        )
    )
    num_defects = when(
        rng.chance("out of range", rate), rng.integer("defects", 1, max_defects)
    ).otherwise(0)
    is_selected = {name: array_contains("defect", name) for name in defects}
    values: dict[str, Column] = {}
    for defect, (name, bad_value) in defects.items():
        replacement = bad_value.cast(df.schema[name].dataType)
        values[name] = when(is_selected[defect], replacement).otherwise(
            values.get(name, col(name))
        )
    tagged_df = df.withColumn(
        "defect", F.slice(shuffled["name"], 1, num_defects.cast("int"))
    )
    return tagged_df.withColumns(
        {**values, "defect": concat_matching_names(is_selected)}
    )


def inject_special_text(
    df: DataFrame, rng: DeterministicRandom, column: str, rate: float = 0.3
) -> DataFrame:
    """Replace a fraction of the values with ``EDGE_CASE_TEXTS``. ``kind`` is the category, or ``none`` if unchanged."""
    kind = when(
        rng.chance(f"awkward {column}", rate),
        rng.choice(f"kind of {column}", list(EDGE_CASE_TEXTS)),
    )
    replacements = {
        name: rng.choice(f"wording of {column}", samples)
        for name, samples in EDGE_CASE_TEXTS.items()
    }
    tagged_df = df.withColumn("kind", kind.otherwise("none"))
    return tagged_df.withColumn(
        column, lookup_code(col("kind"), replacements, default=col(column))
    )
