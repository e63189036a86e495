"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and processes the full
output of the previous stage. All stages but the last preserve the columns of ``docs``, including any extra ones.
Every stage accepts an empty table.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, when

from scourline.llm import decontamination, jaccard_join, language, line_dedup, packing
from scourline.llm.queries import SEQUENCE_TOKENS, read_corpus_table, build_token_pieces
from scourline.sources.scratch import Scratch

MIN_LANGUAGE_SCORE = 0.5
_PASSTHROUGH_PREFIX = "given_"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents, and drop documents with no letters or a low score.

    Null and empty texts are dropped; a null ``lang`` alone does not exclude a document. If no document is labelled,
    no model can be trained and only texts without letters are dropped.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(_prefix_passthrough_columns(docs), model)
    return _restore_input_columns(
        scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but the first document that contains them, and drop documents left blank.

    Keeping the first occurrence preserves one complete document from a large cluster of near duplicates. ``n_chars``
    is recomputed for modified texts. Texts that were already null or blank pass through unchanged.
    """
    cleaned_df = line_dedup.drop_recurring_lines(
        _prefix_passthrough_columns(docs), keep_first=True
    )
    is_modified = col("n_dropped") > 0
    if "n_chars" in docs.columns:
        n_chars_col = _PASSTHROUGH_PREFIX + "n_chars"
        cleaned_df = cleaned_df.withColumn(
            n_chars_col, when(is_modified, length("text")).otherwise(col(n_chars_col))
        )
    return _restore_input_columns(
        cleaned_df.filter(~is_modified | (btrim("text", lit(string.whitespace)) != "")),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Rows with no id or no words are kept. At most one row is kept per id.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = decontamination.flag_leaks(
        _prefix_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(flagged_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into 4096-token sequences. A null text yields only its end token."""
    return packing.pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_fn) = STAGES
    with Scratch(spark) as scratch:
        for _, stage_fn in filter_stages:
            previous_df, docs = docs, scratch.stage(stage_fn(spark, docs, sf_dir))
            scratch.release(previous_df)
        return scratch.keep(pack_fn(spark, docs, sf_dir))


def _prefix_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Prefix all columns except ``doc_id`` and ``text`` so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else _PASSTHROUGH_PREFIX + name
            for name in docs.columns
        )
    )


def _restore_input_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop the columns that an operator appended and restore the column names of ``docs``."""
    return result_df.drop(*result_df.columns[len(docs.columns) :]).toDF(*docs.columns)
