"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Each corpus passage is compared with the benchmark passages by cosine similarity in a latent space. Similar pairs are
only candidates: they are verified with a word-level longest common subsequence (LCS) and a search for the answer.
Item n-grams are also looked up by hash, so detecting a verbatim copy never depends on its cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from scourline.llm.frames import (
    Columns,
    pack_binary_array,
    select_id_and_text,
    map_batches,
    unpack_binary_array,
    slice_batches,
    unique_column_name,
    with_struct_fields,
)
from scourline.llm.latent import (
    FIRST_WORD,
    PADDING,
    PASSAGE_WORDS,
    STRIDE,
    TERM_DTYPE,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from scourline.llm.phrases import PhraseIndex, has_unspaced_script
from scourline.llm.words import (
    NON_ALPHANUMERIC,
    HashIndex,
    Words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_bounds,
    ngram_hashes,
    split_words,
)
from scourline.sources.scratch import Scratch

_LEAKS_SCHEMA = """
    doc_id bigint, text_hash bigint, item_id bigint, overlap double, answer_found boolean, cosine double,
    near_word bigint"""
_RANK_PER_DOUBLING = 16
_ITEM_SUFFIX_WORDS = 4
_SCORE_BATCH_SIZE = 2**18
_CANDIDATE_BATCH_SIZE = 1024
_PRESENCE_SLOTS = 2048


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that decide whether a document leaks a benchmark item.

    A passage is a candidate if its latent cosine similarity is at least ``min_cosine``. Its ``overlap`` is the
    IDF-weighted fraction of the item's words that appear nearby in the document in the same order; for a long item,
    only the three passages around the match are considered. A candidate is a leak if at least ``min_words`` words
    match and the overlap reaches ``min_overlap``, or ``min_overlap_with_answer`` when the answer appears verbatim.
    A fragment with ``min_run`` consecutive words of the item is also a leak, regardless of cosine similarity.

    An item with fewer than ``min_words`` words, or in a script without spaces, is a leak wherever it appears as a
    complete phrase; a single word must be the entire document. These leaks have an overlap and a cosine of 1.
    """

    min_cosine: float = 0.25
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 8
    min_run: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 2**19,
) -> DataFrame:
    """Return one row per document and leaked item, with ``overlap``, ``answer_found``, ``cosine`` and ``near_word``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If ``answer_col`` is omitted or null, the item's last
    words are used as its answer. The benchmark is processed in blocks of about ``block_bytes`` to limit the broadcast
    size, and each block is matched against the full text of every document. Case and ASCII punctuation are ignored.

    Null and empty texts and items never match. Documents are keyed by ``doc_id`` and ``text_hash``, so null and
    duplicate ids are safe, and duplicate rows are reported once. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = (
        select_id_and_text(docs, id_col, text_col)
        .dropna(subset="text")
        .withColumn("text_hash", xxhash64("text"))
    )
    answer = (col(answer_col) if answer_col else lit(None)).cast("string")
    items = benchmark.select(
        col("item_id").cast("bigint"), "text", answer.alias("answer")
    ).dropna(subset="text")
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")))
    ).first()
    num_blocks = math.ceil((total_bytes or 0) / block_bytes)
    leaks = spark.createDataFrame([], _LEAKS_SCHEMA).limit(0)
    for block in range(num_blocks):
        block_items = (
            items.filter(pmod(xxhash64(*items.columns), lit(num_blocks)) == block)
            .distinct()
            .toArrow()
        )
        block_items = block_items.sort_by([("text", "ascending")])
        is_long = _words(block_items["text"]).counts >= max(rules.min_words, 1)
        results = (
            [_search(texts, block_items.filter(is_long), rules)]
            if is_long.any()
            else []
        )
        phrase_items = block_items.filter(
            ~is_long | has_unspaced_script(block_items["text"])
        )
        if phrase_index := PhraseIndex(phrase_items["text"], phrase_items["answer"]):
            results.append(_search_phrases(texts, phrase_items, phrase_index))
        if results:
            leaks = leaks.union(
                _select_best_leaks(results[0].union(results[1]))
                if len(results) > 1
                else results[0]
            )
    return leaks


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag, plus the ``item_id`` and ``overlap`` of the leak with the highest overlap.

    Ties go to the lowest item id. All rows are kept. Existing columns with these three names are replaced; all
    others pass through.
    """
    best_leak = F.min(struct((-col("overlap")).alias("rank"), "item_id", "overlap"))
    leaks = find_leaks(docs, benchmark, rules, answer_col, id_col, text_col)
    leaks = leaks.groupBy(_document(col("doc_id"), col("text_hash"))).agg(best_leak)
    key_col = unique_column_name(docs, "_key")
    leak_col = unique_column_name(docs, "_leak")
    keyed_docs = docs.withColumn(
        key_col, _document(col(id_col).cast("bigint"), xxhash64(text_col))
    )
    leak_fields = struct(
        isnotnull(leak_col).alias("contaminated"),
        col(leak_col)["item_id"].alias("item_id"),
        coalesce(col(leak_col)["overlap"], lit(0.0)).alias("overlap"),
    )
    return with_struct_fields(
        keyed_docs.join(
            leaks.toDF(key_col, leak_col).hint("shuffle_hash"), key_col, "left"
        ),
        leak_fields,
    ).drop(key_col, leak_col)


def weighted_lcs(
    patterns: np.ndarray, weights: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence for each pattern and text. Unit weights give the LCS length."""
    scores = np.zeros((len(texts), texts.shape[1] + 1), np.float32)
    for terms, weight in zip(patterns.T, weights.T.astype(np.float32)):
        extended = scores[:, :-1] + (texts == terms[:, None]) * weight[:, None]
        np.maximum.accumulate(
            np.maximum(scores[:, 1:], extended), axis=1, out=scores[:, 1:]
        )
    return scores[:, -1]


def _document(doc_id: Column, text_hash: Column) -> Column:
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def _search(texts: DataFrame, items: pa.Table, rules: LeakRules) -> DataFrame:
    """Find the leaks for one block of benchmark items."""
    sc = texts.sparkSession.sparkContext
    hashes = np.concatenate(
        [_words(items[name]).hashes() for name in ("text", "answer")]
    )
    vocabulary = sc.broadcast(HashIndex(np.sort(np.unique(hashes))))
    benchmark = _Benchmark.of(items, vocabulary.value)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            terms = pack_binary_array(*_encode_terms(batch["text"], vocabulary.value))
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "terms": terms,
            }

    with Scratch(texts.sparkSession) as scratch:
        corpus = scratch.stage(
            map_batches(
                texts, encode_batches, "doc_id bigint, text_hash bigint, terms binary"
            )
        )
        queries = Passages.of(benchmark.part_bounds, benchmark.terms)
        # The number of dimensions needed to separate n vectors is proportional to log n.
        rank = _RANK_PER_DOUBLING * max(round(math.log2(len(queries.owners))), 2)
        space = fit_latent_space(
            corpus, queries, FIRST_WORD + len(vocabulary.value.keys), rank
        )
        # Divide each embedding by its squared norm so that a passage identical to the query scores 1.
        embeddings = space.embed(queries)
        embeddings /= np.maximum(
            (embeddings**2).sum(axis=1, keepdims=True), np.finfo(np.float32).eps
        )
        retriever = sc.broadcast(
            _Retriever(
                benchmark,
                _NgramIndex.of(benchmark, rules.min_run),
                space,
                embeddings,
                rules,
            )
        )

        leaks = map_batches(
            corpus, lambda batches: retriever.value.leaks(batches), _LEAKS_SCHEMA
        )
        return scratch.keep(_select_best_leaks(leaks))


def _search_phrases(
    texts: DataFrame, items: pa.Table, phrase_index: PhraseIndex
) -> DataFrame:
    """Find exact phrase matches of the items. An answer is found if it follows within ``PASSAGE_WORDS`` words."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (phrase_index, items["item_id"].to_pylist())
    )

    def match_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, item_ids = broadcast_index.value
        for batch in slice_batches(batches):
            for matches in batched(
                index.find(batch["text"], PASSAGE_WORDS), _CANDIDATE_BATCH_SIZE
            ):
                doc_indices, item_indices, positions, answer_found = map(
                    list, zip(*matches)
                )
                yield {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "text_hash": batch["text_hash"].take(doc_indices),
                    "item_id": [item_ids[i] for i in item_indices],
                    "overlap": np.ones(len(matches)),
                    "answer_found": answer_found,
                    "cosine": np.ones(len(matches)),
                    "near_word": positions,
                }

    with Scratch(texts.sparkSession) as scratch:
        return scratch.keep(
            _select_best_leaks(map_batches(texts, match_phrases, _LEAKS_SCHEMA))
        )


def _select_best_leaks(leaks: DataFrame) -> DataFrame:
    best = F.max(struct("overlap", "answer_found", "cosine", "near_word")).alias("best")
    keys = ["doc_id", "text_hash", "item_id"]
    return leaks.groupBy(keys).agg(best).select(*keys, "best.*")


@dataclass(frozen=True)
class _Benchmark:
    """Encoded benchmark items, each split evenly into parts of at most ``PASSAGE_WORDS`` words.

    Item ``i`` is ``terms[bounds[i]:bounds[i + 1]]``.
    """

    item_ids: list[int | None]
    bounds: np.ndarray
    terms: np.ndarray
    answers: list[np.ndarray]
    part_bounds: np.ndarray
    part_items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, vocabulary: HashIndex) -> _Benchmark:
        bounds, terms = _encode_terms(items["text"], vocabulary)
        answer_bounds, answer_terms = _encode_terms(items["answer"], vocabulary)
        answer_item_pairs = zip(
            np.split(answer_terms, answer_bounds[1:-1]), np.split(terms, bounds[1:-1])
        )
        answers = [
            answer if len(answer) else item[-_ITEM_SUFFIX_WORDS:]
            for answer, item in answer_item_pairs
        ]
        lengths = np.diff(bounds)
        num_parts = -(-lengths // PASSAGE_WORDS)
        part_items = np.repeat(np.arange(len(num_parts)), num_parts)
        starts = (
            bounds[part_items]
            + concat_ranges(np.zeros_like(num_parts), num_parts)
            * lengths[part_items]
            // num_parts[part_items]
        )
        return cls(
            items["item_id"].to_pylist(),
            bounds,
            terms,
            answers,
            np.append(starts, len(terms)),
            part_items,
        )


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index of the items' n-grams of ``width`` words.

    N-gram ``i`` starts in the benchmark parts ``parts[bounds[i]:bounds[i + 1]]``.
    """

    width: int
    index: HashIndex
    bounds: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, benchmark: _Benchmark, width: int) -> _NgramIndex:
        starts = concat_ranges(
            benchmark.bounds[:-1],
            np.maximum(np.diff(benchmark.bounds) - max(width - 1, 0), 0),
        )
        hashes = ngram_hashes(mix64(benchmark.terms.astype(np.uint64)), width)[starts]
        keys, counts = np.unique(hashes, return_counts=True)
        parts = (
            np.searchsorted(
                benchmark.part_bounds, starts[np.argsort(hashes)], side="right"
            )
            - 1
        )
        return cls(width, HashIndex(keys), sizes_to_offsets(counts), parts)

    def find(
        self, bounds: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start position and benchmark part of every n-gram match in the texts, in bounded batches."""
        ngram_ids = self.index.find(
            ngram_hashes(mix64(terms.astype(np.uint64)), self.width)
        )
        positions = np.flatnonzero(ngram_ids >= 0)
        positions = positions[
            positions + self.width
            <= bounds[np.searchsorted(bounds, positions, side="right")]
        ]
        offsets = self.bounds[ngram_ids[positions]]
        counts = self.bounds[ngram_ids[positions] + 1] - offsets
        for a, b in pairwise(
            find_run_bounds(sizes_to_offsets(counts)[:-1] // _SCORE_BATCH_SIZE).tolist()
        ):
            yield np.repeat(positions[a:b], counts[a:b]), self.parts[
                concat_ranges(offsets[a:b], counts[a:b])
            ]


@dataclass(frozen=True)
class _Retriever:
    benchmark: _Benchmark
    runs: _NgramIndex
    space: LatentSpace
    queries: np.ndarray
    rules: LeakRules

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "terms"):
            bounds, terms = unpack_binary_array(batch["terms"], TERM_DTYPE)
            passages = Passages.of(bounds, terms)
            embeddings = self.space.embed(passages)
            cosine_matches = (
                (*matches, False) for matches in self._candidates(embeddings)
            )
            ngram_matches = (
                (*matches, True)
                for matches in self._copies(bounds, terms, passages, embeddings)
            )
            for rows, parts, cosines, is_verbatim in chain(
                cosine_matches, ngram_matches
            ):
                doc_indices = passages.owners[rows]
                starts = passages.starts[rows]
                text_starts = bounds[doc_indices]
                text_stops = bounds[doc_indices + 1]
                is_leak, overlap, answer_found = self._check(
                    parts, terms, text_starts + starts, text_starts, text_stops
                )
                is_leak |= is_verbatim
                yield {
                    "doc_id": batch["doc_id"].take(doc_indices[is_leak]),
                    "text_hash": batch["text_hash"].take(doc_indices[is_leak]),
                    "item_id": [
                        self.benchmark.item_ids[item]
                        for item in self.benchmark.part_items[parts[is_leak]]
                    ],
                    "overlap": overlap[is_leak],
                    "answer_found": answer_found[is_leak],
                    "cosine": np.minimum(cosines[is_leak], 1, dtype=np.float64).round(
                        3
                    ),
                    "near_word": starts[is_leak],
                }

    def _candidates(self, embeddings: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage, benchmark part, cosine) for pairs that reach ``min_cosine``."""
        step, pending = max(_SCORE_BATCH_SIZE // len(self.queries), 1), []
        for start in range(0, len(embeddings), step):
            cosines = embeddings[start : start + step] @ self.queries.T
            rows, parts = np.divmod(
                np.flatnonzero(cosines >= self.rules.min_cosine), len(self.queries)
            )
            pending.append((rows + start, parts, cosines[rows, parts]))
            if (
                start + step >= len(embeddings)
                or sum(len(matches[0]) for matches in pending) >= _CANDIDATE_BATCH_SIZE
            ):
                columns, pending = [
                    np.concatenate(column) for column in zip(*pending)
                ], []
                for offset in range(0, len(columns[0]), _CANDIDATE_BATCH_SIZE):
                    yield tuple(
                        column[offset : offset + _CANDIDATE_BATCH_SIZE]
                        for column in columns
                    )

    def _copies(
        self,
        bounds: np.ndarray,
        terms: np.ndarray,
        passages: Passages,
        embeddings: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage, benchmark part, cosine) for pairs in which the same n-gram starts."""
        passage_starts = bounds[passages.owners] + passages.starts
        for positions, matched_parts in self.runs.find(bounds, terms):
            pairs = np.unique(
                (np.searchsorted(passage_starts, positions, side="right") - 1)
                * len(self.queries)
                + matched_parts
            )
            for offset in range(0, len(pairs), _CANDIDATE_BATCH_SIZE):
                rows, parts = np.divmod(
                    pairs[offset : offset + _CANDIDATE_BATCH_SIZE], len(self.queries)
                )
                yield rows, parts, (embeddings[rows] * self.queries[parts]).sum(axis=1)

    def _check(
        self,
        parts: np.ndarray,
        terms: np.ndarray,
        positions: np.ndarray,
        text_starts: np.ndarray,
        text_stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify candidates by comparing each part and its neighbours with the text around the match position.

        Returns the arrays ``(is_leak, overlap, answer_found)``.
        """
        benchmark = self.benchmark
        rules = self.rules
        items = self.benchmark.part_items[parts]
        part_starts = benchmark.part_bounds[parts]
        part_stops = benchmark.part_bounds[parts + 1]
        words_before = np.minimum(part_starts - benchmark.bounds[items], PASSAGE_WORDS)
        words_after = np.minimum(
            benchmark.bounds[items + 1] - part_stops, PASSAGE_WORDS
        )
        starts = np.maximum(positions - words_before - PASSAGE_WORDS, text_starts)
        stops = np.minimum(positions + words_after + 2 * PASSAGE_WORDS, text_stops)

        item_terms = _rows(
            benchmark.terms, part_starts - words_before, part_stops + words_after
        )
        doc_terms = _rows(terms, starts, stops)
        weights = self.space.idf[item_terms] / self.space.idf[item_terms].sum(
            axis=1, keepdims=True, dtype=np.float64
        )
        # Only words present in the window can match, so a cheap membership test prunes most candidates.
        slots = np.zeros((len(parts), _PRESENCE_SLOTS), bool)
        rows = np.arange(len(parts))[:, None]
        slots[rows, doc_terms % _PRESENCE_SLOTS] = True
        is_present = slots[rows, item_terms % _PRESENCE_SLOTS] & (item_terms != PADDING)
        may_overlap = (weights * is_present).sum(axis=1).round(4) >= min(
            rules.min_overlap, rules.min_overlap_with_answer
        )
        candidates = np.flatnonzero(
            may_overlap | (_longest_true_run(is_present) >= rules.min_run)
        )

        overlap, common_words, common_run = np.zeros((3, len(parts)))
        overlap[candidates] = weighted_lcs(
            item_terms[candidates], weights[candidates], doc_terms[candidates]
        )
        common_words[candidates] = weighted_lcs(
            item_terms[candidates],
            item_terms[candidates] != PADDING,
            doc_terms[candidates],
        )
        common_run[candidates] = _longest_common_substring(
            item_terms[candidates], doc_terms[candidates]
        )
        answer_found = np.zeros(len(parts), bool)
        for row in candidates:
            answer = benchmark.answers[items[row]]
            window = terms[
                starts[row] : min(stops[row] + STRIDE + len(answer), text_stops[row])
            ]
            if len(window) >= len(answer):
                answer_found[row] = (
                    (
                        np.lib.stride_tricks.sliding_window_view(window, len(answer))
                        == answer
                    )
                    .all(1)
                    .any()
                )
        overlap = overlap.round(4)
        required_overlap = np.where(
            answer_found, rules.min_overlap_with_answer, rules.min_overlap
        )
        is_leak = (overlap >= required_overlap) & (common_words >= rules.min_words) | (
            common_run >= rules.min_run
        )
        return is_leak, overlap, answer_found


def _longest_true_run(mask: np.ndarray) -> np.ndarray:
    running_count = mask.cumsum(axis=1)
    return (running_count - np.maximum.accumulate(running_count * ~mask, axis=1)).max(
        axis=1
    )


def _longest_common_substring(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    suffix_lengths = np.zeros((len(texts), texts.shape[1] + 1), np.int16)
    longest = 0
    for terms in patterns.T:
        suffix_lengths[:, 1:] = (suffix_lengths[:, :-1] + 1) * (
            (texts == terms[:, None]) & (texts != PADDING)
        )
        longest = np.maximum(longest, suffix_lengths.max(axis=1))
    return longest


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(pc.utf8_lower(texts), NON_ALPHANUMERIC)


def _encode_terms(
    texts: pa.Array | pa.ChunkedArray, vocabulary: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as offsets and term ids. Out-of-vocabulary words (index -1) map to ``UNKNOWN``."""
    words = _words(texts)
    return words.bounds, (vocabulary.find(words.hashes()) + FIRST_WORD).astype(
        TERM_DTYPE
    )


def _rows(terms: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Stack the slices ``terms[start:stop]`` as matrix rows, right-padded with ``PADDING``."""
    positions = starts[:, None] + np.arange((stops - starts).max())
    return np.where(
        positions < stops[:, None], terms.take(positions, mode="clip"), PADDING
    )
