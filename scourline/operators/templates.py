"""Template mining for free-text log messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from scourline.operators.dedupe import fingerprint
from scourline.operators.joins import join_parent
from scourline.sources.scratch import stage

# Regexes for the variable parts of a message, most specific first.
VARIABLE_PATTERNS = {
    "time": r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]*[0-9]Z?",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "hex": r"0x[0-9A-Fa-f]+",
    "path": r"/[\w./-]*\w",
    "num": r"[0-9]+(?:\.[0-9]+)?",
}
# Placeholder for one or more consecutive tokens that vary between log lines.
WILDCARD = "<*>"

_PLACEHOLDER_PATTERNS = {
    **{f"<{name}>": regex for name, regex in VARIABLE_PATTERNS.items()},
    WILDCARD: ".*?",
}
_ANY_PLACEHOLDER_PATTERN = f"<({'|'.join(VARIABLE_PATTERNS)}|\\*)>"


def mine_templates(
    df: DataFrame,
    source: str,
    message: str,
    time: str,
    min_lines: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Return one row per ``source`` and message template, with a regex that parses the template's log lines.

    Values matching ``VARIABLE_PATTERNS`` are masked first and identical masked lines are counted, so later
    steps only process distinct masked messages. These are grouped by source and first token. A token is kept
    in the template if it occurs at the same position in at least ``min_lines`` lines and ``min_share`` of the
    group's lines (frequent-word clustering; Vaarandi, 2003). Other tokens become wildcards, and adjacent
    wildcards are merged.
    """
    masked_messages = stage(
        df.groupBy(source, _mask_values(col(message)).alias("shape")).agg(
            count("*").alias("lines"),
            F.min(time).alias("first_seen"),
            F.max(time).alias("last_seen"),
            F.min(message).alias("example"),
        )
    )
    masked_messages = masked_messages.withColumns(
        {
            "shape_id": fingerprint([source, "shape"]),
            "family": xxhash64(source, substring_index("shape", " ", 1)),
            "words": split("shape", " "),
        }
    )
    tokens = masked_messages.select(
        "shape_id", "family", "lines", posexplode("words").alias("position", "word")
    )
    tokens = tokens.withColumn("slot", xxhash64("family", "position", "word"))

    support = (
        tokens.groupBy("family", "slot")
        .agg(F.sum("lines").alias("lines"))
        .filter(col("lines") >= min_lines)
    )
    group_totals = masked_messages.groupBy("family").agg(
        F.sum("lines").alias("family_lines")
    )
    frequent_tokens = join_parent(support, group_totals, "family").filter(
        col("lines") >= col("family_lines") * min_share
    )
    constant_tokens = (
        join_parent(tokens, stage(frequent_tokens.select("slot")), "slot", "left_semi")
        .groupBy("shape_id")
        .agg(sort_array(collect_list(struct("position", "word"))).alias("constants"))
    )

    template = _build_wildcard_template(coalesce("constants", array()), size("words"))
    return (
        masked_messages.join(constant_tokens, "shape_id", "left")
        .groupBy(source, template.alias("template"))
        .agg(
            F.sum("lines").alias("lines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
        .withColumns(
            {
                "field_types": array_join(
                    regexp_extract_all("template", lit(_ANY_PLACEHOLDER_PATTERN), 1),
                    ",",
                ),
                "pattern": _template_to_regex(col("template")),
            }
        )
        .select(
            source,
            "template",
            "field_types",
            "pattern",
            "lines",
            "first_seen",
            "last_seen",
            "example",
        )
    )


def _build_wildcard_template(constant_tokens: Column, token_count: Column) -> Column:
    """Concatenate the constant tokens in order, with one wildcard for each run of variable tokens."""

    def wildcard_if_gap(position: Column, index: Column) -> Column:
        previous_position = coalesce(
            get(constant_tokens, index - 1)["position"], lit(-1)
        )
        return when(position > previous_position + 1, WILDCARD)

    segments = transform(
        constant_tokens,
        lambda token, i: concat_ws(
            " ", wildcard_if_gap(token["position"], i), token["word"]
        ),
    )
    return concat_ws(" ", segments, wildcard_if_gap(token_count, size(constant_tokens)))


def _mask_values(message: Column) -> Column:
    # Replace literal text that looks like a placeholder so it is not mistaken for a masked value.
    message = regexp_replace(message, _ANY_PLACEHOLDER_PATTERN, WILDCARD)
    for name, regex in VARIABLE_PATTERNS.items():
        lookbehind = r"(?<![\w/>])" if name == "path" else ""
        message = regexp_replace(message, lookbehind + regex, f"<{name}>")
    return message


def _template_to_regex(template: Column) -> Column:
    # Escape regex metacharacters in the literal text, leaving placeholders intact for substitution below.
    pattern = regexp_replace(template, r"[\\.^$|?+()\[\]{}]|(?<!<)\*|\*(?!>)", r"\\$0")
    for placeholder, regex in _PLACEHOLDER_PATTERNS.items():
        pattern = replace(pattern, lit(placeholder), lit(f"({regex})"))
    return concat(lit("(?s)^"), pattern, lit("$"))
