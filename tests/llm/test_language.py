import math
import random
import re
import zlib
from collections import Counter

import pytest

from scourline.llm import language, queries
from tests.llm.corpora import TEXT_SCHEMA, generate_text, write_corpus
from tests.support import create_dataframe, records, source_rows

LABELLED_TEXT_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def extract_char_ngrams(text: str) -> list[str]:
    normalized = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    return [
        normalized[start : start + size]
        for size in (1, 2, 3, 4)
        for start in range(len(normalized) - size + 1)
    ]


def test_predicts_language_of_held_out_documents(spark, larger_source):
    true_labels = {
        row["doc_id"]: row["lang"] for row in source_rows(larger_source, "documents")
    }
    rows = records(queries.predict_languages(spark, larger_source))
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_scores_match_naive_bayes_posteriors(spark):
    training_rows = [
        (1, "Abab, cab", "x"),
        (2, "ab ba" * 20_000, "x"),
        (3, "bäc cab!" * 9000, "y"),
    ]
    model = language.train_language_model(
        create_dataframe(spark, LABELLED_TEXT_SCHEMA, training_rows),
        bucket_bits=20,
        smoothing=1.0,
    )
    counts = {
        lang: Counter(
            ngram
            for _, text, label in training_rows
            if label == lang
            for ngram in extract_char_ngrams(text)
        )
        for lang in "xy"
    }
    for row in records(
        language.identify_languages(
            create_dataframe(spark, TEXT_SCHEMA, enumerate(["b", "Ab", "a c", "zb"])),
            model,
        )
    ):
        known_ngrams = [
            ngram
            for ngram in extract_char_ngrams(row["text"])
            if counts["x"][ngram] or counts["y"][ngram]
        ]
        joint_probs = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 1) / (counts[lang].total() + 2**20)
                for ngram in known_ngrams
            )
            for lang, prior in (("x", 2 / 3), ("y", 1 / 3))
        }
        assert row["lang_pred"] == max(joint_probs, key=joint_probs.get)
        assert row["score"] == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), abs=1e-4
        )


def test_handles_edge_case_texts_ties_and_column_name_collisions(spark):
    rng = random.Random(2)
    shared_text = generate_text(rng, 300)
    training_rows = [
        (1, shared_text, "aa"),
        (2, shared_text, "ab"),
        (3, generate_text(rng, 300, "bb"), "bb"),
        (4, None, "cc"),
        (5, "x", None),
    ]
    model = language.train_language_model(
        create_dataframe(spark, LABELLED_TEXT_SCHEMA, training_rows)
    )
    mixed_language_text = (
        generate_text(rng, 20_000) + " " + generate_text(rng, 40_000, "bb")
    )
    texts = [
        (None, None),
        (1, ""),
        (1, "12 … ²!"),
        (2, generate_text(rng, 30)),
        (3, mixed_language_text),
    ]
    rows = records(
        language.identify_languages(
            create_dataframe(spark, TEXT_SCHEMA, texts).selectExpr("*", "'x' AS score"),
            model,
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in rows] == [
        *[("und", 0.0)] * 3,
        ("aa", 0.5),
        ("bb", 1.0),
    ]


def test_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out_id = next(
        doc_id for doc_id in range(99) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    source = write_corpus(tmp_path, documents=[(held_out_id, "some words", "xx")])
    assert records(queries.predict_languages(spark, source))[0]["lang_pred"] == "und"


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages do not fit"):
        language.train_language_model(
            spark.range(300).selectExpr("'text' AS text", "id AS lang")
        )
