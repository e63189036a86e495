"""Latent semantic analysis: TF-IDF vectors of overlapping passages, and their randomised SVD on Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scourline.llm.frames import unpack_binary_array, slice_batches, sum_over_partitions
from scourline.llm.words import sizes_to_offsets, concat_ranges, find_run_bounds

# Words are encoded as vocabulary ids. Id 0 pads short passages, and id 1 represents out-of-vocabulary words.
TERM_DTYPE = np.dtype("<u4")
PADDING, UNKNOWN, FIRST_WORD = range(3)
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
_CACHE_BLOCK_ROWS = 64
_OVERSAMPLING = 8
_NOISE_FLOOR = 1e-5


@dataclass(frozen=True)
class Passages:
    """Texts split into ``strides`` of ``STRIDE`` terms. Passage ``i`` spans two strides from ``first_strides[i]``.

    It begins at word ``starts[i]`` of text ``owners[i]``. Matrix products are computed per stride, so overlapping
    passages do not repeat work.
    """

    strides: np.ndarray
    first_strides: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, terms: np.ndarray) -> Passages:
        """Build passages covering every word, where text ``i`` is ``terms[offsets[i]:offsets[i + 1]]``."""
        lengths = np.diff(offsets)
        counts = np.maximum(-(-lengths // STRIDE) - 1, np.minimum(lengths, 1))
        stride_offsets = sizes_to_offsets(counts + 1)
        strides = np.full(stride_offsets[-1] * STRIDE, PADDING, TERM_DTYPE)
        strides[concat_ranges(stride_offsets[:-1] * STRIDE, lengths)] = terms
        text_indices = np.repeat(np.arange(len(lengths)), counts)
        passage_indices = concat_ranges(np.zeros_like(counts), counts)
        return cls(
            strides.reshape(-1, STRIDE),
            stride_offsets[text_indices] + passage_indices,
            text_indices,
            passage_indices * STRIDE,
        )

    def document_frequencies(self, vocabulary_size: int) -> np.ndarray:
        """Count the passages containing each term. The ``PADDING`` entry stores the total number of passages."""
        terms, is_repeat = self._sorted_terms()
        frequencies = np.bincount(terms[~is_repeat], minlength=vocabulary_size)
        frequencies[PADDING] = len(terms)
        return frequencies

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, treating each unknown word as a distinct term."""
        terms, is_repeat = self._sorted_terms()
        squared_sums = (idf**2).take(self.strides).sum(axis=1)
        # The n-th repeat of a term raises its squared count from n**2 to (n + 1)**2, adding 2 * n more than a new term.
        repeat_indices = np.flatnonzero(is_repeat & (terms >= FIRST_WORD))
        run_lengths = np.diff(
            find_run_bounds(repeat_indices - np.arange(len(repeat_indices)))
        )
        corrections = (
            2
            * concat_ranges(np.ones_like(run_lengths), run_lengths)
            * idf[terms.ravel()[repeat_indices]] ** 2
        )
        passage_corrections = np.bincount(
            repeat_indices // PASSAGE_WORDS, corrections, len(terms)
        )
        return np.sqrt(
            squared_sums[self.first_strides]
            + squared_sums[self.first_strides + 1]
            + passage_corrections,
            dtype=np.float32,
        )

    def project(self, idf: np.ndarray, basis: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute ``A @ basis``, where each row of ``A`` is a passage's TF-IDF vector divided by ``norm**power``."""
        weighted_basis = idf[:, None] * basis
        projected = np.empty((len(self.owners), basis.shape[1]), np.float32)
        scales = self.norms(idf)[:, None] ** -power
        for start in range(0, len(projected), _CACHE_BLOCK_ROWS):
            rows = slice(start, start + _CACHE_BLOCK_ROWS)
            first_strides = self.first_strides[rows]
            stride_sums = weighted_basis.take(
                self.strides[first_strides[0] : first_strides[-1] + 2].T, axis=0
            ).sum(axis=0)
            np.multiply(
                (stride_sums[:-1] + stride_sums[1:])[first_strides - first_strides[0]],
                scales[rows],
                out=projected[rows],
            )
        return projected

    def gram_product(self, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ basis``, where ``A`` is the matrix of L2-normalised TF-IDF vectors."""
        per_stride = np.zeros((len(self.strides) + 1, basis.shape[1]), np.float32)
        per_stride[self.first_strides + 1] = self.project(idf, basis, power=2)
        per_stride = per_stride[:-1] + per_stride[1:]
        word_indices = np.flatnonzero(self.strides.ravel() >= FIRST_WORD)
        term_stride_keys = np.sort(
            self.strides.ravel()[word_indices].astype(np.int64) << 32
            | word_indices // STRIDE
        )
        terms = term_stride_keys >> 32
        stride_indices = term_stride_keys & 0xFFFFFFFF
        product = np.zeros_like(basis)
        for start, stop in pairwise(find_run_bounds(terms).tolist()):
            product[terms[start]] = per_stride.take(
                stride_indices[start:stop], axis=0
            ).sum(axis=0)
        return idf[:, None] * product

    def _sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        terms = np.hstack([self.strides[:-1], self.strides[1:]]).take(
            self.first_strides, axis=0
        )
        terms.sort(axis=1)
        is_repeat = np.zeros(terms.shape, bool)
        is_repeat.ravel()[1:] = terms.ravel()[1:] == terms.ravel()[:-1]
        is_repeat[:, 0] = False
        return terms, is_repeat


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: each term's ``idf`` and the leading right singular vectors as the columns of ``basis``."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        return passages.project(self.idf, self.basis)


def fit_latent_space(
    corpus: DataFrame,
    queries: Passages,
    vocabulary_size: int,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit a randomised SVD (Halko, Martinsson and Tropp, 2011) to the corpus and query passages.

    ``corpus`` must have a binary ``terms`` column. The corpus is downweighted to the total weight of the queries;
    otherwise the latent space would not discriminate between them. Document frequencies take one pass over the corpus,
    and the sketch takes one plus one per power iteration. Each pass returns a sum sized by the vocabulary, not the corpus.
    """

    def sum_over_corpus(
        func: Callable[[Passages, np.ndarray], np.ndarray], operand: np.ndarray, shape
    ) -> np.ndarray:
        broadcast_operand = corpus.sparkSession.sparkContext.broadcast(operand)

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            passage_batches = (
                Passages.of(*unpack_binary_array(batch["terms"], TERM_DTYPE))
                for batch in slice_batches(batches, "terms")
            )
            return sum(
                (
                    func(passages, broadcast_operand.value)
                    for passages in passage_batches
                ),
                np.zeros(shape),
            )

        try:
            return sum_over_partitions(corpus.select("terms"), sum_partition, shape)
        finally:
            broadcast_operand.unpersist()

    corpus_frequencies = sum_over_corpus(
        Passages.document_frequencies, vocabulary_size, (vocabulary_size,)
    )
    frequencies = corpus_frequencies + queries.document_frequencies(vocabulary_size)
    idf = np.log1p(frequencies[PADDING] / np.maximum(frequencies, 1), dtype=np.float32)
    idf[PADDING], idf[UNKNOWN] = 0, np.median(idf[FIRST_WORD:])
    corpus_weight = len(queries.owners) / max(
        corpus_frequencies[PADDING], len(queries.owners)
    )

    def gram_product(passages: Passages, basis: np.ndarray) -> np.ndarray:
        return passages.gram_product(idf, basis)

    sketch = np.random.default_rng(seed).standard_normal(
        (vocabulary_size, rank + _OVERSAMPLING)
    )
    for _ in range(1 + power_iterations):
        basis = np.pad(
            np.linalg.qr(sketch[FIRST_WORD:]).Q, ((FIRST_WORD, 0), (0, 0))
        ).astype(np.float32, order="C")
        sketch = gram_product(queries, basis) + corpus_weight * sum_over_corpus(
            gram_product, basis, basis.shape
        )
    # Approximate the Gram matrix as sketch @ inverse(basis.T @ sketch) @ sketch.T (Nyström) to avoid another pass.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > eigenvalues.max() * _NOISE_FLOOR
    singular_vectors, singular_values, _ = np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )
    return LatentSpace(
        idf,
        singular_vectors[:, :rank].astype(np.float32, order="C"),
        singular_values[:rank],
    )
