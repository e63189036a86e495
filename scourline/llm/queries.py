"""Queries that run each corpus operator over its full input table with production settings.

Each query is called as ``query(spark, source)``, where ``source`` is a directory of ``<table>.parquet`` tables.
Queries report digests and counts; call the underlying operator to get the texts, spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from scourline.llm import (
    decontamination,
    embedding_dedup,
    html_text,
    jaccard_join,
    language,
    licenses,
    line_dedup,
    packing,
    sharding,
    substring_dedup,
)
from scourline.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
VOCABULARY_FILE = "word_bpe_49k.json"
RECORD_HEADER_BYTES = 16


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(source, table))


def pack_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences with roughly equal training cost."""
    pieces = build_token_pieces(
        read_corpus_table(spark, source, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, each with its token ids and their checksum.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    pieces = packing.tokenize_pieces(
        docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def shard_documents(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard after scaling to ``shards + 1``."""
    text = coalesce("text", lit(""))
    records = read_corpus_table(spark, source, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, "doc_id", shards)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", shards + 1)
    )


def predict_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, predict for all of them and flag the held-out split."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, source, "documents").withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def drop_boilerplate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose template recurs across documents and return the cleaned text."""
    cleaned = line_dedup.drop_recurring_lines(
        read_corpus_table(spark, source, "documents")
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def flag_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a verbatim or paraphrased benchmark item, and report the matching item."""
    docs, benchmark = (
        read_corpus_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return decontamination.flag_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "item_id", "overlap"
    )


def link_similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95 and keep the first in each cluster."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, source, "embeddings"), threshold=0.95
    )


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove every 20-word window that occurred earlier, and hash each document's remaining words."""
    deduped = substring_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, source, "documents"), window=20
    )
    single_spaced = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s++|(?<! ))", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def link_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, source, "documents")
    return jaccard_join.cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)


def extract_page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as a single line of text."""
    texts = html_text.extract_main_text(
        read_corpus_table(spark, source, "pages"), separator=" "
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def scan_document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses detected from name mentions, notices or full license text.

    The ``base`` columns cover name mentions only. ``score`` is the score of the closest match, or 0 if there is none.
    """

    def join_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned = licenses.scan_licenses(read_corpus_table(spark, source, "documents"))
    return scanned.withColumn(
        "mentions", F.filter("matches", lambda match: match["kind"] == "mention")
    ).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        join_labels("mentions").alias("base_labels"),
        join_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


QUERIES = (
    extract_page_texts,
    predict_languages,
    scan_document_licenses,
    drop_boilerplate_lines,
    remove_repeated_passages,
    link_similar_documents,
    link_similar_embeddings,
    flag_benchmark_leaks,
    pack_documents,
    shard_documents,
)
