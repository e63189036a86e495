"""Dropping boilerplate lines by their log-style templates, with built-in functions only.

Lines descend a tree of fixed depth, as in Drain (He and others, 2017): first by their number of tokens, then by
each leading token. Where Drain merges the lines of a leaf one after another, here they vote on each position, so
the templates do not depend on any order and a crowded leaf is shared by all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    crc32,
    desc,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from scourline.llm.frames import unique_column_name, with_struct_fields
from scourline.operators.joins import join_parent
from scourline.session import get_shuffle_partitions
from scourline.sources.scratch import Scratch

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_MAX_SALTS = 2000
_IRREGULAR_WHITESPACE = ("  ", "\t", "\r", "\f", "\v")


@dataclass(frozen=True)
class TemplateRules:
    """When lines share a template, and when a template is boilerplate.

    ``depth`` leading tokens choose a line's leaf. Of its other tokens at least the share ``similarity`` stay
    literal: those that most texts in the leaf have at the same position. Tokens less than half as common as
    these are variable fields, as is every token with a digit in a line that has other words too. A template
    recurs if ``min_texts`` different texts have it; exact copies of a document count once.
    """

    depth: int = 2
    similarity: float = 0.6
    min_texts: int = 10


def drop_recurring_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the lines with a recurring template from each text, and add ``n_lines`` and ``n_dropped``.

    With ``keep_first``, the text of the lowest id that has a template keeps its lines, so nothing leaves the
    corpus altogether. Lines end at line feeds; the kept ones are unchanged, and blank ones always stay. A null
    text stays null and has no lines. Every row is kept, and equal texts get equal results whatever their ids,
    null and repeated ones too. Columns of the two new names are replaced; all others pass through.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines, templates = _mine_templates(docs, rules, id_col, text_col, scratch)
        dropped = join_parent(
            lines, templates.select("template_id", "first_text"), "template_id", "inner"
        )
        dropped = dropped.filter("text_id != first_text") if keep_first else dropped
        drops = scratch.keep(
            dropped.groupBy("text_id").agg(
                sort_array(collect_list("line_number")).alias("lines")
            )
        )

    text = col(text_col)
    key = unique_column_name(docs, "_text_id")
    numbers = unique_column_name(docs, "_numbers")
    marked = join_parent(
        docs.withColumn(key, _text_id(text)),
        drops.toDF(key, numbers).hint("shuffle_hash"),
        key,
    )
    results = struct(
        when(isnull(numbers), text)
        .otherwise(_remove_lines(text, col(numbers)))
        .alias(text_col),
        coalesce(_count_occurrences(text, "\n") + 1, lit(0))
        .cast("bigint")
        .alias("n_lines"),
        coalesce(array_size(numbers), lit(0)).cast("bigint").alias("n_dropped"),
    )
    return with_struct_fields(marked, results).drop(key, numbers)


def find_recurring_templates(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each ``template`` that ``drop_recurring_lines`` would remove, with the ``n_texts`` that have it."""
    with Scratch(docs.sparkSession) as scratch:
        return scratch.keep(
            _mine_templates(docs, rules, id_col, text_col, scratch)[1].select(
                "template", "n_texts"
            )
        )


def _mine_templates(
    docs: DataFrame, rules: TemplateRules, id_col: str, text_col: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """The lines of distinct texts that may recur, each with its ``template_id``; and the templates that do."""
    texts = docs.select(
        col(id_col).cast("bigint").alias("doc_id"), col(text_col).alias("text")
    )
    lines = (
        texts.withColumn("text_id", _text_id(col("text")))
        .select(
            "doc_id",
            "text_id",
            posexplode(split("text", "\n")).alias("line_number", "raw"),
        )
        .select(
            "doc_id",
            "text_id",
            "line_number",
            _prevent_inlining(_collapse_whitespace(col("raw"))).alias("spaced"),
        )
        .filter("spaced != ''")
        .select(
            "doc_id",
            "text_id",
            "line_number",
            _prevent_inlining(_mask_numbers(col("spaced"))).alias("line"),
        )
        .withColumn(
            "leaf",
            xxhash64(
                _count_occurrences(col("line"), " "),
                substring_index("line", " ", rules.depth),
            ),
        )
    )
    # A leaf with fewer lines than a template needs holds no boilerplate, and its lines are never tokenized.
    leaves = scratch.stage(
        lines.groupBy("leaf").count().filter(col("count") >= rules.min_texts)
    )
    candidates = _join_leaves_salted(lines, leaves)
    candidates = scratch.stage(
        candidates.groupBy("text_id", "line_number", "leaf", "line")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("line_id", xxhash64("line"))
    )
    wordings = candidates.groupBy("leaf", "line_id", "line").agg(
        count_distinct("text_id").alias("n_texts")
    )
    templates = scratch.stage(
        _derive_templates(scratch.stage(wordings), rules, scratch)
    )
    labelled = join_parent(
        candidates.drop("line"), templates, ["leaf", "line_id"], "inner"
    )
    labelled = scratch.stage(
        labelled.withColumn("template_id", xxhash64("template")).drop("leaf", "line_id")
    )
    holders = labelled.groupBy("template_id", "template", "text_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_holder = F.min(struct(isnull("doc_id"), "doc_id", "text_id"))["text_id"]
    counted = holders.groupBy("template_id", "template").agg(
        count("*").alias("n_texts"), first_holder.alias("first_text")
    )
    return labelled, scratch.stage(counted.filter(col("n_texts") >= rules.min_texts))


def _join_leaves_salted(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """The lines of the counted leaves. The fullest leaves, as many as there are tasks, are salted over all tasks."""
    tasks = min(get_shuffle_partitions(lines.sparkSession), _MAX_SALTS)
    is_hot = col("leaf").isin(
        [row.leaf for row in leaves.orderBy(desc("count")).take(tasks)]
    )
    spread = pmod(F.hash("doc_id", "line_number"), lit(tasks))
    salted = lines.withColumn("salt", when(is_hot, spread).otherwise(0))
    copies = leaves.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot, tasks - 1).otherwise(0)))
    )
    return salted.join(copies.hint("shuffle_hash"), ["leaf", "salt"], "left_semi")


def _derive_templates(
    wordings: DataFrame, rules: TemplateRules, scratch: Scratch
) -> DataFrame:
    """The ``template`` of each distinct line that has enough common tokens to recur."""
    tokens = wordings.select(
        "leaf",
        "line_id",
        "n_texts",
        (_count_occurrences(col("line"), " ") + 1).alias("width"),
        posexplode(split("line", " ")).alias("position", "token"),
    ).withColumn("field", xxhash64("leaf", "position", "token"))
    votes = (
        tokens.groupBy("field")
        .agg(F.sum("n_texts").alias("votes"))
        .filter(col("votes") >= rules.min_texts)
    )
    common = join_parent(tokens, scratch.stage(votes), "field", "inner")
    ballots = common.groupBy("leaf", "line_id", "width").agg(
        collect_list(struct("position", "token", "votes")).alias("common")
    )

    leading = least("width", lit(rules.depth))
    literals = (
        leading + ceil(F.round((col("width") - leading) * rules.similarity, 6))
    ).cast("int")
    weakest = try_element_at(sort_array("common.votes", asc=False), literals)
    decided = ballots.filter(size("common") >= literals).withColumn(
        "weakest", _prevent_inlining(weakest)
    )
    kept = sort_array(
        F.filter("common", lambda field: 2 * field["votes"] >= col("weakest"))
    )

    def with_wildcards(field: Column, number: Column) -> Column:
        gap = (
            coalesce(get("kept", number + 1)["position"], "width")
            - field["position"]
            - 1
        )
        return concat(field["token"], repeat(lit(f" {WILDCARD}"), gap))

    template = array_join(transform("kept", with_wildcards), " ")
    return decided.withColumn("kept", _prevent_inlining(kept)).select(
        "leaf", "line_id", template.alias("template")
    )


def _prevent_inlining(value: Column) -> Column:
    """The value as a column that the optimizer cannot copy into each later expression that uses it."""
    return explode(array(value))


def _text_id(text: Column) -> Column:
    return concat_ws("-", F.hex(xxhash64(text)), F.hex(crc32(text)))


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _collapse_whitespace(line: Column) -> Column:
    irregular = greatest(*(line.contains(spacing) for spacing in _IRREGULAR_WHITESPACE))
    return trim(when(irregular, regexp_replace(line, r"\s+", " ")).otherwise(line))


def _mask_numbers(line: Column) -> Column:
    """Tokens with a digit become wildcards, unless no word would be left: rows of figures are data."""
    masked = regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    has_word = line.rlike(r"(?<![^ ])[^ 0-9\p{L}]*+\p{L}[^ 0-9]*+(?![^ ])")
    return when(line.rlike("^[^0-9]*+[0-9]") & has_word, masked).otherwise(line)


def _remove_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these ascending numbers, put together from the runs between them."""

    def runs(lines: Column) -> Column:
        starts = array_prepend(transform(numbers, lambda number: number + 1), 0)
        stops = array_append(numbers, size(lines))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    return array_join(transform(array(split(text, "\n")), runs)[0], "\n")
