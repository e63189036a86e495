"""Sequence packing of tokenized documents into nearly full training sequences with balanced compute cost."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    substring_index,
    unhex,
    xxhash64,
)

from scourline.llm.frames import (
    Columns,
    pack_binary_array,
    select_id_and_text,
    map_batches,
    map_groups,
    slice_batches,
    unique_column_name,
)
from scourline.llm.tokens import TOKEN_ID_DTYPE, Encoder
from scourline.llm.words import sizes_to_offsets, concat_ranges
from scourline.session import get_shuffle_partitions
from scourline.sources.scratch import Scratch

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# Each pool leaves one partially filled sequence, so pools are not shrunk below this just to increase parallelism.
_MIN_POOL_SEQUENCES = 512


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens that attends only to itself: ``linear * n + quadratic * n**2``.

    A transformer layer of width d spends about ``24 * d**2 * n`` FLOPs on its linear layers and ``4 * d * n**2``
    on attention. The defaults match that ratio for d = 2048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def of(self, lengths: np.ndarray) -> np.ndarray:
        """Return the cost of each piece, given its length."""
        return self.linear * lengths + self.quadratic * lengths**2


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the token ids into pieces of ``capacity`` tokens.

    The last piece of a document may be shorter. Each piece has a ``doc_id``, a ``start`` offset within the
    document's ``doc_tokens`` tokens, a ``length``, and ``ids`` encoded as little-endian uint32. A null or empty
    text yields only ``end_id``. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            offsets, token_ids = encoder.value.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pack_binary_array(
                    sizes_to_offsets(lengths), np.insert(token_ids, offsets[1:], end_id)
                ),
            }

    return map_batches(
        select_id_and_text(docs, id_col, text_col), tokenize_and_split, PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    cost: AttentionCost = AttentionCost(),
    pool_sequences: int = 2048,
) -> DataFrame:
    """Assign pieces to sequences, adding ``sequence_id``, ``offset`` (contiguous from 0) and ``sequence_cost``.

    Requires ``doc_id``, ``start`` and ``length`` columns. Existing columns with the three output names are
    overwritten, and all others pass through. Pieces are hash-partitioned into pools of at most about
    ``pool_sequences`` sequences. Each pool is a representative sample of the corpus, so balancing cost within
    each pool balances it globally. Ties in length are broken by ``doc_id`` (nulls last), then ``start``.
    Duplicate pieces are all packed, and are spread across pools if they would overflow one. Empty input returns
    no rows.
    """
    with Scratch(pieces.sparkSession) as scratch:
        pieces = scratch.keep(pieces.drop("sequence_id", "offset", "sequence_cost"))
    total_tokens, max_length = pieces.agg(F.sum("length"), F.max("length")).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    min_sequences = math.ceil((total_tokens or 1) / capacity)
    parallelism = min(
        get_shuffle_partitions(pieces.sparkSession),
        min_sequences // _MIN_POOL_SEQUENCES,
    )
    n_pools = max(math.ceil(min_sequences / pool_sequences), parallelism)
    pool_col = unique_column_name(pieces)

    def pack_pool(pool: pa.Table) -> Iterator[Columns]:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        lengths = pool["length"].to_numpy()
        sequence_indices, offsets = balance_sequences(lengths, capacity, cost)
        yield {
            **{name: pool[name].combine_chunks() for name in pool.column_names},
            "sequence_id": sequence_indices * n_pools + pool[pool_col][0].as_py(),
            "offset": offsets,
            "sequence_cost": np.bincount(sequence_indices, cost.of(lengths))[
                sequence_indices
            ],
        }

    pooled = pieces.withColumn(
        pool_col, _assign_pool(pieces, n_pools, pool_sequences * capacity)
    )
    schema = f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint, sequence_cost double"
    return map_groups(pooled, [pool_col], pack_pool, schema)


def balance_sequences(
    lengths: np.ndarray, capacity: int, cost: AttentionCost
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign each piece to the lowest-cost sequence it fits in, and return sequence indices and offsets.

    ``lengths`` must be sorted in descending order. Packing starts with the minimum number of sequences for the
    total token count, and adds another only when a piece fits in none of them.
    """
    available_heap = [
        (0.0, sequence_idx, 0)
        for sequence_idx in range(math.ceil(lengths.sum() / capacity))
    ]
    waiting_heap: list[tuple[int, float, int]] = []
    n_sequences, assignments = len(available_heap), []
    for length, piece_cost in zip(lengths.tolist(), cost.of(lengths).tolist()):
        # Lengths never increase, so a sequence that was too full becomes available again once a piece fits.
        while waiting_heap and waiting_heap[0][0] + length <= capacity:
            used_tokens, sequence_cost, sequence_idx = heapq.heappop(waiting_heap)
            heapq.heappush(available_heap, (sequence_cost, sequence_idx, used_tokens))
        if not available_heap:
            available_heap.append((0.0, n_sequences, 0))
            n_sequences += 1
        sequence_cost, sequence_idx, used_tokens = heapq.heappop(available_heap)
        assignments.append((sequence_idx, used_tokens))
        heapq.heappush(
            waiting_heap,
            (used_tokens + length, sequence_cost + piece_cost, sequence_idx),
        )
    sequence_indices, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
    return sequence_indices, offsets


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``capacity``, ``doc_ids`` and ``piece_lengths``.

    Trainers need the piece lengths to mask attention across piece boundaries.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_hex = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    padding = unhex(repeat(pad_hex, (capacity - col("n_tokens")).cast("int")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        concat(concatenated_ids, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _assign_pool(staged: DataFrame, n_pools: int, pool_tokens: int) -> Column:
    """Hash each piece's key to a pool, salting with its file position if duplicates would double a pool's size."""
    key_cols = ["doc_id", "start", "length"]
    position_cols = [
        substring_index("_metadata.file_name", "-", 2),
        "_metadata.row_index",
    ]
    pool_by_key = pmod(xxhash64(*key_cols), lit(n_pools))
    pool_sizes = staged.groupBy(pool_by_key).agg(F.sum("length").alias("tokens"))
    if pool_sizes.filter(col("tokens") > 2 * pool_tokens).isEmpty():
        return pool_by_key
    return pmod(xxhash64(*key_cols, *position_cols), lit(n_pools))
