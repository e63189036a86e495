"""Extracting typed fields from text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    split,
    when,
    zeroifnull,
)

from scourline.functions import urls
from scourline.functions.columns import case_when, is_true
from scourline.functions.layouts import ANY_TEXT, TEXT, Layout
from scourline.functions.text import empty_to_null
from scourline.operators.frames import with_column_no_inline


def extract_layout(
    df: DataFrame, line: Column, layout: Layout, matched_col: str = "matched"
) -> DataFrame:
    """Add one string column per placeholder, and a flag for whether the entire line matches the layout."""
    return extract_layouts(df, line, [(lit(True), layout)], matched_col)


def extract_layouts(
    df: DataFrame,
    line: Column,
    cases: Sequence[tuple[Column, Layout]],
    matched_col: str = "matched",
) -> DataFrame:
    """Like :func:`extract_layout`, but use the layout of the first case whose condition is true.

    Each line is matched once. Placeholders that are empty or belong to another layout are null.
    """
    placeholders = [
        (name, pattern)
        for _, layout in cases
        for name, pattern in layout.placeholders.items()
    ]
    free_text_names = {
        name for name, pattern in placeholders if pattern in (TEXT, ANY_TEXT)
    }
    if len(free_text_names) > 1:
        raise ValueError(
            f"Only one placeholder may hold spaces, not {sorted(free_text_names)}"
        )
    names = [
        *dict.fromkeys(name for name, _ in placeholders if name not in free_text_names),
        *free_text_names,
    ]

    joined_captures = case_when(
        (condition, layout.capture(line, names)) for condition, layout in cases
    )
    captured_df = with_column_no_inline(
        df, "_captured", split(joined_captures, " ", len(names))
    )
    fields = {
        name: empty_to_null(get("_captured", index)) for index, name in enumerate(names)
    }
    return captured_df.withColumns(
        {**fields, matched_col: is_true(array_max("_captured") != "")}
    ).drop("_captured")


def extract_patterns(
    df: DataFrame, text: Column, pattern: str, groups: Mapping[str, str]
) -> DataFrame:
    """Return one row per regex match, with ``match_index``, ``matched_text`` and a column per capture group.

    ``groups`` lists the capture groups in order, as ``{name: type}``.
    """
    match_arrays = [
        regexp_extract_all(text, lit(pattern), group_index).alias(name)
        for group_index, name in enumerate(["matched_text", *groups])
    ]
    exploded_df = df.filter(text.rlike(pattern)).select(
        "*", posexplode(arrays_zip(*match_arrays)).alias("match_index", "_hit")
    )
    typed_cols = [
        col("_hit")[name].try_cast(data_type).alias(name)
        for name, data_type in groups.items()
    ]
    return exploded_df.select(
        *df.columns, "match_index", "_hit.matched_text", *typed_cols
    )


def expand_urls(df: DataFrame, column: str) -> DataFrame:
    """Replace a URL column with its components, producing one row per decoded query parameter.

    ``param_index`` starts at 1. A URL without parameters keeps one row with ``param_index`` 0; if the URL is
    invalid, its components are null.
    """
    url, raw_param = col(column), col("_piece")
    components = urls.parse_url_components(url)
    query = components.pop("query")
    return (
        with_column_no_inline(df, column, when(urls.is_valid_url(url), url))
        .withColumns({"is_valid": url.isNotNull(), **components})
        .select(
            "*",
            posexplode_outer(urls.split_query_params(query)).alias(
                "_position", "_piece"
            ),
        )
        .select(
            *(name for name in df.columns if name != column),
            zeroifnull(col("_position") + 1).alias("param_index"),
            "is_valid",
            *components,
            urls.parameter_name(raw_param).alias("param_name"),
            urls.parameter_value(raw_param).alias("param_value"),
        )
    )
