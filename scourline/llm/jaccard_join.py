"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

Edges come from the metric-space join in ``metric_join``. Unrelated texts are all at distance 1 from each other, so
pivots cannot separate them. The corpus is therefore first partitioned with a prefix filter: documents connected
through a shared shingle among their rarest form a region, and no matching pair can span two regions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, size

from scourline.llm.frames import (
    Columns,
    pack_binary_array,
    select_id_and_text,
    to_list_array,
    map_batches,
    deduplicate_by_id,
    slice_batches,
)
from scourline.llm.metric_join import MetricJoin
from scourline.llm.packets import (
    PACKET_SCHEMA,
    RecordLayout,
    compute_bucket_count,
    assign_document_buckets,
    map_buckets,
)
from scourline.llm.words import (
    HashIndex,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_bounds,
    ngram_hashes,
    split_words,
)
from scourline.operators.graph import connected_components, build_shared_value_edges
from scourline.operators.joins import join_parent
from scourline.sources.scratch import Scratch, stage

_POSTING_LAYOUT = RecordLayout(shingle=np.uint64, doc_id=np.int64, holders=np.uint32)
# Sample one in this many documents to detect hot shingles. This affects only work distribution, never the result.
_SAMPLING_MODULUS = 100
_HOT_SAMPLE_COUNT = 5
_MAX_HOT_SHINGLES = 2**18


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    task_shingles: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component) per document.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. Text is split
    on ASCII whitespace with A to Z lowercased, and shingles are compared by their 64-bit hashes. A text shorter
    than ``shingle_words`` forms a single shingle. Null or blank texts have no shingles and never match. Rows with
    a null id never match and get a null component. Rows are deduplicated by id, keeping the text that sorts
    first. Other columns are ignored. Each task holds about ``task_shingles`` shingles in memory at a time.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold lies above 0 and up to 1, and a shingle has at least one word"
        )
    metric_join = MetricJoin(
        Fraction(threshold).limit_denominator(10**6), task_shingles
    )
    texts = deduplicate_by_id(
        select_id_and_text(docs, id_col, text_col), "doc_id", "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        summaries = scratch.stage(_summarize_shingles(texts, shingle_words))
        # Deduplicate identical shingle sets so that each enters the join only once.
        distinct_sets = summaries.dropna(subset="digest").groupBy("digest")
        distinct_sets = scratch.stage(
            distinct_sets.agg(
                F.min("doc_id").alias("id"), F.max("n_shingles").alias("size")
            )
        )

        num_buckets = compute_bucket_count(summaries, col("n_shingles"), task_shingles)
        shared_shingles = _find_shared_shingles(
            texts, shingle_words, _broadcast_hot_shingles(summaries), num_buckets
        )
        shared_with_size = shared_shingles.join(
            distinct_sets.select("id", "size").hint("shuffle_hash"), "id"
        )
        # A set with too few shared shingles cannot match, and its prefix is empty.
        candidates = scratch.stage(
            shared_with_size.filter(size(metric_join.rarest()) > 0)
        )
        prefix_shingles = candidates.select(
            "id", explode(metric_join.rarest()).alias("shingle")
        )
        regions = connected_components(
            build_shared_value_edges(prefix_shingles, "id", "shingle")
        )
        regions = regions.select(
            col("node").alias("id"), col("component").cast("string").alias("region")
        )

        members = candidates.select(
            "id", "size", "elements", (col("holders") / col("size")).alias("centrality")
        )
        members = scratch.stage(members.join(regions.hint("shuffle_hash"), "id"))
        scratch.release(candidates)
        components = connected_components(metric_join.links(members, scratch))
        clusters = distinct_sets.join(components, col("id") == col("node"), "left")
        clusters = clusters.select(
            "digest", coalesce("component", "id").alias("component")
        )
        labelled = join_parent(summaries.drop("sample"), clusters, "digest")
        component_id = coalesce("component", "doc_id").alias("component_id")
        return scratch.keep(labelled.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each ``cluster_near_duplicates`` cluster, preserving all columns.

    Rows with a null id or no words are kept. Rows are first deduplicated by id, keeping the text that sorts first.
    """
    distinct_docs = deduplicate_by_id(docs, id_col, text_col)
    clusters = cluster_near_duplicates(
        distinct_docs, shingle_words, threshold, id_col, text_col
    )
    duplicates = clusters.filter("doc_id != component_id").hint("shuffle_hash")
    return distinct_docs.join(
        duplicates, distinct_docs[id_col] == duplicates["doc_id"], "left_anti"
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(offsets, hashes)``, where text ``i`` has the distinct shingles ``hashes[offsets[i]:offsets[i + 1]]``."""
    words = split_words(texts, fold_case=True)
    # Zero-pad each text so that shingles do not cross text boundaries.
    text_starts = words.bounds[:-1] + np.arange(len(texts)) * shingle_words
    padded_hashes = np.zeros(len(words.starts) + len(texts) * shingle_words, np.uint64)
    padded_hashes[concat_ranges(text_starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    shingles = ngram_hashes(padded_hashes, shingle_words)[
        concat_ranges(text_starts, counts)
    ]
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_indices = find_run_bounds(
        shingles, np.repeat(np.arange(len(texts)), counts)
    )[:-1]
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]


def _summarize_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's ``n_shingles``, set ``digest`` (null if it cannot match) and, if sampled, shingle set."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            offsets, shingles = compute_shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            checksums = [
                np.diff(np.cumulative_sum(x, include_initial=True)[offsets])
                for x in (shingles, mix64(shingles))
            ]
            can_match = (sizes > 0) & batch["doc_id"].is_valid().to_numpy(
                zero_copy_only=False
            )
            digests = pack_binary_array(
                np.arange(len(batch) + 1) * len(checksums), np.column_stack(checksums)
            )
            sample_sizes = np.where(
                assign_document_buckets(
                    batch["doc_id"].fill_null(1).to_numpy(), _SAMPLING_MODULUS
                ),
                0,
                sizes,
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests.take(
                    pa.array(np.arange(len(batch)), mask=~can_match)
                ),
                "sample": to_list_array(
                    sizes_to_offsets(sample_sizes),
                    shingles[concat_ranges(offsets[:-1], sample_sizes)].view(np.int64),
                ),
            }

    return map_batches(
        texts,
        summarize,
        "doc_id bigint, n_shingles bigint, digest binary, sample array<bigint>",
    )


def _broadcast_hot_shingles(
    summaries: DataFrame,
) -> Broadcast[tuple[HashIndex, np.ndarray]]:
    """Broadcast up to ``_MAX_HOT_SHINGLES`` high-frequency shingles with their estimated document frequencies."""
    counts = (
        summaries.select(explode("sample").alias("shingle")).groupBy("shingle").count()
    )
    hot_table = (
        counts.filter(col("count") >= _HOT_SAMPLE_COUNT)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles = hot_table["shingle"].to_numpy().astype(np.uint64)
    order = np.argsort(shingles)
    doc_freqs = np.minimum(
        hot_table["count"].to_numpy()[order] * _SAMPLING_MODULUS,
        np.iinfo(np.uint32).max,
    )
    # Append a zero sentinel, since looking up a shingle that is not hot returns index -1.
    return summaries.sparkSession.sparkContext.broadcast(
        (HashIndex(shingles[order]), np.append(doc_freqs, 0))
    )


def _find_shared_shingles(
    texts: DataFrame, shingle_words: int, hot_shingles: Broadcast, num_buckets: int
) -> DataFrame:
    """Return each ``id``'s shared shingles, rarest first (``elements``), and their total document frequency (``holders``)."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hot_index, hot_doc_freqs = hot_shingles.value
        for batch in slice_batches(batches):
            offsets, shingles = compute_shingle_sets(batch["text"], shingle_words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            doc_freqs = hot_doc_freqs[hot_index.find(shingles)]
            bucket_ids = shingles % num_buckets
            # Hot shingles already have a frequency estimate, so partition them by document to avoid skew.
            bucket_ids[doc_freqs > 0] = assign_document_buckets(
                doc_ids[doc_freqs > 0], num_buckets
            )
            yield _POSTING_LAYOUT.pack(
                bucket_ids,
                num_buckets,
                shingle=shingles,
                doc_id=doc_ids,
                holders=doc_freqs,
            )

    def count_and_filter_postings(bucket: pa.Table) -> Iterator[Columns]:
        postings = _POSTING_LAYOUT.unpack(bucket)
        shingles, counts = np.unique(postings["shingle"], return_counts=True)
        doc_freqs = np.append(counts[counts > 1], 1)[
            HashIndex(shingles[counts > 1]).find(postings["shingle"])
        ]
        postings["holders"] = np.where(
            postings["holders"], postings["holders"], doc_freqs
        )
        shared = postings[postings["holders"] > 1]
        fields = {name: shared[name] for name in shared.dtype.names}
        yield _POSTING_LAYOUT.pack(
            assign_document_buckets(shared["doc_id"], num_buckets),
            num_buckets,
            **fields,
        )

    def group_by_document(bucket: pa.Table) -> Iterator[Columns]:
        postings = _POSTING_LAYOUT.unpack(bucket)
        postings = postings.take(
            np.lexsort((postings["shingle"], postings["holders"], postings["doc_id"]))
        )
        offsets = find_run_bounds(postings["doc_id"])
        yield {
            "id": postings["doc_id"][offsets[:-1]],
            "elements": to_list_array(offsets, postings["shingle"].astype(np.int64)),
            "holders": np.add.reduceat(
                postings["holders"].astype(np.float64), offsets[:-1]
            ),
        }

    # Stage the result so the shuffle files for all postings are freed before the few shared ones are shuffled again.
    shared_postings = stage(
        map_buckets(
            map_batches(texts.dropna(), emit_postings, PACKET_SCHEMA),
            num_buckets,
            count_and_filter_postings,
            PACKET_SCHEMA,
        )
    )
    return map_buckets(
        shared_postings,
        num_buckets,
        group_by_document,
        "id bigint, elements array<bigint>, holders double",
    )
