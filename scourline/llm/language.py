"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scourline.llm.frames import (
    Columns,
    add_text_features,
    slice_batches,
    sum_over_partitions,
)
from scourline.llm.words import sizes_to_offsets

UNDETERMINED = "und"
# Limit on languages times buckets, which caps the broadcast matrix at 128 MB.
MAX_MODEL_CELLS = 2**25

_SPACE = ord(" ")
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)
)
_CHARACTER_BATCH_SIZE = 2**16
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and ``log_likelihoods[bucket, language]`` for n-grams of 1 to ``longest_ngram`` characters."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    bucket_bits: int

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        for rows, offsets, buckets in hashed_ngrams(
            texts, self.longest_ngram, self.bucket_bits
        ):
            log_joint[rows] += np.add.reduceat(
                self.log_likelihoods.take(buckets, axis=0), offsets[:-1]
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.array(
            [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, posterior, 0.0),
        }


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest_ngram: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model by counting n-grams over the full text of every labelled row in a single pass.

    Rows with a null text or language are ignored; duplicate rows are counted each time. With no labelled rows, the
    model has no languages. Raises ``ValueError`` if it would exceed ``MAX_MODEL_CELLS``; lower ``bucket_bits`` to fit.
    """
    labelled = docs.select(
        col(text_col).alias("text"), col(lang_col).cast("string").alias("lang")
    ).dropna()
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages do not fit a model with {bucket_bits} bucket bits"
        )
    num_buckets = 2**bucket_bits
    # One row per language: its n-gram counts followed by its document count.
    shape = (len(languages), num_buckets + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64).ravel()
        for batch in slice_batches(batches):
            row_starts = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
                * shape[1]
            )
            np.add.at(counts, row_starts + num_buckets, 1)
            for rows, offsets, ngrams in hashed_ngrams(
                batch["text"], longest_ngram, bucket_bits
            ):
                np.add.at(
                    counts, np.repeat(row_starts[rows], np.diff(offsets)) + ngrams, 1
                )
        return counts

    totals = sum_over_partitions(labelled, count_ngrams, shape)
    doc_counts = totals[:, -1]
    ngram_counts = totals[:, :-1].T
    log_likelihoods = np.log(
        (ngram_counts + smoothing)
        / (ngram_counts.sum(axis=0) + smoothing * num_buckets)
    )
    # Ignore n-grams unseen in training; smoothing alone would bias them towards the rarest language.
    log_likelihoods[~ngram_counts.any(axis=1)] = 0
    matrix = np.ascontiguousarray(log_likelihoods, np.float32)
    return LanguageModel(
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        matrix,
        longest_ngram,
        bucket_bits,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full text. Requires no shuffle.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the language that sorts first. All rows are kept; existing columns with either name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_features(
        docs,
        col(text_col),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def hashed_ngrams(
    texts: pa.Array, longest_ngram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sparse matrix of texts by n-gram buckets in ``(rows, offsets, buckets)`` blocks that fit a CPU cache.

    Within a block, text ``rows[i]`` has the n-grams ``buckets[offsets[i]:offsets[i + 1]]``. Texts are lowercased and
    padded with a space at each end, and each run of ASCII digits, punctuation and whitespace collapses to one space.
    """
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    cleaned = "".join(padded).encode().translate(_ASCII_NON_LETTERS_TO_SPACES).decode()
    code_points = np.frombuffer(cleaned.encode("utf-32-le"), "<u4")
    text_starts = sizes_to_offsets(np.fromiter(map(len, padded), np.int64))[:-1]
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = (code_points[1:] != _SPACE) | (code_points[:-1] != _SPACE)
    keep_mask[text_starts] = True
    code_points = code_points[keep_mask]
    text_offsets = sizes_to_offsets(
        np.add.reduceat(keep_mask, text_starts, dtype=np.int64)
    )

    for batch_start in range(0, len(code_points), _CHARACTER_BATCH_SIZE):
        window = code_points[
            batch_start : batch_start + _CHARACTER_BATCH_SIZE + longest_ngram - 1
        ]
        starts = np.clip(text_offsets[:-1] - batch_start, 0, _CHARACTER_BATCH_SIZE)
        hashes = np.zeros(len(window) + 1, np.uint32)
        for size in range(1, longest_ngram + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + window[size - 1 :]
            ) * _HASH_FACTOR
            stops = np.clip(
                text_offsets[1:] - size + 1 - batch_start, 0, _CHARACTER_BATCH_SIZE
            )
            if len(rows := np.flatnonzero(stops > starts)):
                valid_hashes = np.concatenate(
                    [
                        hashes[a:b]
                        for a, b in zip(starts[rows].tolist(), stops[rows].tolist())
                    ]
                )
                yield rows, sizes_to_offsets(
                    stops[rows] - starts[rows]
                ), valid_hashes >> (32 - bucket_bits)
