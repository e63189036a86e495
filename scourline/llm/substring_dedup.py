"""Exact substring deduplication: remove passages that occur earlier in the corpus, using fixed-block anchors.

Each text is split into half-window blocks, so every window contains a complete block. These anchor blocks are
indexed, and every rolling n-gram of the same length probes the index. Both sides of a hit are extended to the full
windows around them. Windows are then grouped by a 128-bit digest, and overlapping later occurrences are merged into
maximal repeats. Grouping by digest instead of comparing pairs keeps the cost linear regardless of how many
documents share a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from scourline.llm.frames import (
    Columns,
    pack_binary_array,
    select_id_and_text,
    to_list_array,
    map_batches,
    deduplicate_by_id,
    unpack_binary_array,
    slice_batches,
)
from scourline.llm.packets import (
    PACKET_SCHEMA,
    RecordLayout,
    compute_bucket_count,
    assign_document_buckets,
    map_buckets,
)
from scourline.llm.words import (
    HashIndex,
    Words,
    mix64,
    find_run_bounds,
    ngram_hashes,
    split_words,
)
from scourline.sources.scratch import Scratch

_PROBE, _ANCHOR, _HIT = range(3)
_NGRAM_LAYOUT = RecordLayout(
    fingerprint=np.uint32, doc_id=np.int64, position=np.int32, role=np.uint8
)
_WINDOW_LAYOUT = RecordLayout(
    high=np.uint64, low=np.uint64, doc_id=np.int64, position=np.int32, is_repeat=bool
)
_POSITION_LAYOUT = RecordLayout(doc_id=np.int64, position=np.int32)
_SPAN_FIELDS = ["first_word", "n_words"]
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint, repeats array<struct<first_word: bigint, n_words: bigint>>,
    text string"""


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 2**23,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace and compared
    without normalization. Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` and the ``text``
    with those repeats removed. Each task joins the words of about ``bucket_bytes`` of text at a time.

    Null text stays null and counts as zero words. Rows with a null id are excluded from matching and returned
    unchanged. Rows that share an id are deduplicated, keeping the text that sorts first. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = deduplicate_by_id(
        select_id_and_text(docs, id_col, text_col), "doc_id", "text"
    )
    search = _DuplicateSearch(
        window, compute_bucket_count(texts, octet_length("text"), bucket_bytes)
    )
    # Task-local duplicate detection depends on row order, so sort each partition to keep retries deterministic.
    with Scratch(docs.sparkSession) as scratch:
        ngrams = map_batches(
            texts.dropna().sortWithinPartitions("doc_id"),
            search.emit_runs,
            PACKET_SCHEMA,
        )
        hits = scratch.stage(search.per_document(ngrams, search.probe))
        candidates = texts.join(
            hits.hint("shuffle_hash"), "doc_id"
        ).sortWithinPartitions("doc_id")
        windows = map_batches(candidates, search.extend_hits, PACKET_SCHEMA)
        repeats = scratch.keep(search.per_document(windows, search.later_windows))
    return map_batches(
        texts.join(repeats.hint("shuffle_hash"), "doc_id", "left"),
        search.cut,
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def emit_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Partition block-length n-grams by hash, marking the block-aligned ones as anchors.

        N-grams that repeat within the task are known hits and are partitioned by document instead, with a single
        representative emitted as an anchor. This avoids bucket skew when most documents share a passage.
        """
        frequent = np.empty(0, np.uint64)
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            starts = np.flatnonzero(words.remaining() >= self.block)
            hashes = ngram_hashes(words.hashes(), self.block)[starts]
            positions = words.positions()[starts]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts)[starts]

            sorted_hashes = np.sort(np.concatenate([frequent, hashes]))
            bounds = find_run_bounds(sorted_hashes)
            emitted = frequent
            frequent = sorted_hashes[bounds[:-1][np.diff(bounds) > 1]]
            hits = np.flatnonzero(HashIndex(frequent).find(hashes) >= 0)
            representatives = hits[np.unique(hashes[hits], return_index=True)[1]]
            representatives = representatives[
                HashIndex(emitted).find(hashes[representatives]) < 0
            ]

            rows = np.concatenate([np.arange(len(starts)), representatives])
            hashes = hashes[rows]
            positions = positions[rows]
            doc_ids = doc_ids[rows]
            roles = np.where(positions % self.block, _PROBE, _ANCHOR)
            bucket_ids = (hashes >> 32) % self.buckets
            roles[len(starts) :] = _ANCHOR
            roles[hits], hashes[hits], bucket_ids[hits] = (
                _HIT,
                0,
                assign_document_buckets(doc_ids[hits], self.buckets),
            )
            yield _NGRAM_LAYOUT.pack(
                bucket_ids,
                self.buckets,
                fingerprint=hashes,
                doc_id=doc_ids,
                position=positions,
                role=roles,
            )

    def probe(self, bucket: pa.Table) -> Iterator[Columns]:
        """Index a bucket's anchors and emit both sides of every fingerprint match, along with the known hits."""
        ngrams = _NGRAM_LAYOUT.unpack(bucket)
        anchors = np.sort(ngrams["fingerprint"][ngrams["role"] == _ANCHOR])
        anchor_ids = (
            HashIndex(anchors[find_run_bounds(anchors)[:-1]]).find(
                ngrams["fingerprint"]
            )
            + 1
        )
        yield self._report(
            ngrams[
                (anchor_ids > 0) & (np.bincount(anchor_ids) > 1)[anchor_ids]
                | (ngrams["role"] == _HIT)
            ]
        )

    def extend_hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Partition the windows around each hit by digest, or by document if they are task-local duplicates."""
        frequent = np.empty((2, 0), np.uint64)
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            earliest_starts = _to_batch_word_indices(words, batch["positions"]) - (
                self.window - self.block
            )
            near_hit = _coverage_mask(
                len(words.starts), earliest_starts, self.window - self.block + 1
            )
            starts, hashes = (
                np.flatnonzero(near_hit & (words.remaining() >= self.window)),
                words.hashes(),
            )
            digests = np.array(
                [
                    ngram_hashes(lane, self.window)[starts]
                    for lane in (hashes, mix64(hashes))
                ]
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts)[starts]

            is_repeat = _duplicate_mask(*np.hstack([frequent, digests]))[
                frequent.shape[1] :
            ]
            frequent, (high, low) = digests[:, is_repeat], np.where(
                is_repeat, 0, digests
            )
            bucket_ids = np.where(
                is_repeat,
                assign_document_buckets(doc_ids, self.buckets),
                high % self.buckets,
            )
            locations = {"doc_id": doc_ids, "position": words.positions()[starts]}
            yield _WINDOW_LAYOUT.pack(
                bucket_ids,
                self.buckets,
                high=high,
                low=low,
                is_repeat=is_repeat,
                **locations,
            )

    def later_windows(self, bucket: pa.Table) -> Iterator[Columns]:
        """Emit every occurrence of a window except the first."""
        windows = _WINDOW_LAYOUT.unpack(bucket)
        windows = windows.take(np.lexsort((windows["position"], windows["doc_id"])))
        yield self._report(
            windows[
                windows["is_repeat"] | _duplicate_mask(windows["high"], windows["low"])
            ]
        )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Merge each text's duplicate windows into maximal spans and remove them with their trailing whitespace."""
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            removed = _coverage_mask(
                len(words.starts),
                _to_batch_word_indices(words, batch["positions"]),
                self.window,
            )
            word_rows = words.owners()
            bounds = find_run_bounds(removed, word_rows)
            span_starts = bounds[:-1][removed[bounds[:-1]]]
            span_ends = bounds[1:][removed[bounds[:-1]]]

            text_ends = words.text_starts[1:] - 1
            byte_ends = np.minimum(
                np.append(words.starts, len(words.data))[span_ends],
                text_ends[word_rows[span_starts]],
            )
            parts, cursors = [[] for _ in range(len(batch))], words.text_starts[
                :-1
            ].tolist()
            for row, start, end in zip(
                word_rows[span_starts].tolist(),
                words.starts[span_starts].tolist(),
                byte_ends.tolist(),
            ):
                parts[row].append(words.data[cursors[row] : start])
                cursors[row] = end
            cleaned = [
                b"".join([*part, words.data[a:b]])
                for part, a, b in zip(parts, cursors, text_ends.tolist())
            ]

            repeats = pa.StructArray.from_arrays(
                [
                    span_starts - words.bounds[word_rows[span_starts]],
                    span_ends - span_starts,
                ],
                _SPAN_FIELDS,
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(word_rows[removed], minlength=len(batch)),
                "repeats": to_list_array(
                    np.searchsorted(span_starts, words.bounds), repeats
                ),
                "text": pa.array(
                    cleaned,
                    pa.string(),
                    mask=batch["text"].is_null().to_numpy(zero_copy_only=False),
                ),
            }

    def per_document(
        self, packets: DataFrame, bucket_fn: Callable[[pa.Table], Iterator[Columns]]
    ) -> DataFrame:
        """Apply ``bucket_fn`` to each bucket and aggregate the emitted ``positions`` into one row per document."""

        def collect_positions(bucket: pa.Table) -> Iterator[Columns]:
            records = _POSITION_LAYOUT.unpack(bucket)
            records = records.take(np.lexsort((records["position"], records["doc_id"])))
            bounds = find_run_bounds(records["doc_id"])
            yield {
                "doc_id": records["doc_id"][bounds[:-1]],
                "positions": pack_binary_array(bounds, records["position"]),
            }

        position_packets = map_buckets(packets, self.buckets, bucket_fn, PACKET_SCHEMA)
        return map_buckets(
            position_packets,
            self.buckets,
            collect_positions,
            "doc_id bigint, positions binary",
        )

    def _report(self, records: np.ndarray) -> Columns:
        bucket_ids = assign_document_buckets(records["doc_id"], self.buckets)
        return _POSITION_LAYOUT.pack(
            bucket_ids,
            self.buckets,
            doc_id=records["doc_id"],
            position=records["position"],
        )


def _to_batch_word_indices(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text word positions to batch-wide word indices."""
    bounds, values = unpack_binary_array(positions.fill_null(b""), np.int32)
    return np.repeat(words.bounds[:-1], np.diff(bounds)) + values


def _coverage_mask(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of ``size`` positions that is true inside any interval ``[start, start + length)``."""
    start_counts, end_counts = (
        np.bincount(np.clip(edge, 0, size), minlength=size + 1)
        for edge in (starts, starts + length)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _duplicate_mask(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return a mask of the digests that also occur at an earlier index."""
    order = np.lexsort((low, high))
    is_duplicate = np.ones(len(high), bool)
    is_duplicate[order[find_run_bounds(high[order], low[order])[:-1]]] = False
    return is_duplicate
