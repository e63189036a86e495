import hashlib
import random

import pytest

from scourline.llm import queries, sql, substring_dedup
from tests.llm.corpora import TEXT_SCHEMA, mutate_text, generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    records,
    settings,
    source_rows,
)


def brute_force_substring_dedup(
    docs: list[tuple[int, str | None]], window: int
) -> dict[int, list[bytes]]:
    seen_ngrams, retained_words = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def test_sample_corpus_matches_brute_force(spark, corpus):
    docs = [(row["doc_id"], row["text"]) for row in source_rows(corpus, "documents")]
    retained_words = brute_force_substring_dedup(docs, 20)
    word_counts = {doc_id: len((text or "").encode().split()) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            hashlib.sha256(b" ".join(words)).hexdigest(),
        )
        for doc_id, words in retained_words.items()
    ]
    result_df = queries.remove_repeated_passages(spark, corpus)
    assert_rows_equal(result_df, expected)
    assert_matches_sql(result_df, corpus, sql.SUBSTRING_DEDUP_SQL)


@pytest.mark.parametrize(
    "window, rows_per_batch, bucket_bytes",
    [(20, 1, 1000), (20, 1000, 1000), (7, 3, 1000), (1, 5, 1000), (20, 50, 1)],
)
def test_dedup_matches_brute_force_across_lengths_and_offsets(
    spark, window, rows_per_batch, bucket_bytes
):
    rng = random.Random(window)
    shared_words = generate_text(rng, 60).split()
    texts = ["la " * 70, "la di " * 30]
    for offset in range(25):
        for length in (window - 1, window, window + 1):
            passage = generate_text(rng, length)
            texts += [
                f"{generate_text(rng, offset)} {passage}",
                f"{generate_text(rng, rng.randrange(12))} {passage} {generate_text(rng, 3)}",
            ]
        texts.append(
            f"{generate_text(rng, offset)} {' '.join(shared_words[rng.randrange(30) : rng.randrange(30, 61)])}"
        )
        texts.append(mutate_text(rng, " ".join(shared_words), 2))
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rng.shuffle(docs)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        rows = records(
            substring_dedup.remove_duplicate_substrings(
                create_dataframe(spark, TEXT_SCHEMA, docs),
                window,
                bucket_bytes=bucket_bytes,
            )
        )
    assert {
        row["doc_id"]: row["text"].encode().split() for row in rows
    } == brute_force_substring_dedup(docs, window)


def test_spans_and_whitespace_with_null_ids_duplicate_ids_and_column_name_collisions(
    spark,
):
    rows = [
        (1, "a b c d"),
        (2, " x\na  b c\td y\nb c d\n"),
        (2, "z"),
        (1, "a b c d"),
        (None, "a b c"),
        (3, None),
    ]
    docs_df = create_dataframe(spark, TEXT_SCHEMA, rows).selectExpr(
        "*", "1 AS positions", "2 AS bucket"
    )
    spans = [{"first_word": 1, "n_words": 4}, {"first_word": 6, "n_words": 3}]
    expected = [
        (1, 4, 0, [], "a b c d"),
        (2, 9, 7, spans, " x\ny\n"),
        (None, 3, 0, [], "a b c"),
        (3, 0, 0, [], None),
    ]
    assert_rows_equal(
        substring_dedup.remove_duplicate_substrings(docs_df, window=3), expected
    )
