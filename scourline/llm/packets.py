"""Batched shuffle of small per-word records that avoids the overhead of one Spark row per record.

Each map task serializes its records for a bucket into one compressed binary value, called a packet. Spark shuffles
the packets, and the task that receives a bucket deserializes them back into arrays.

A large corpus has so many buckets that a map task holds barely one record for each. In that case packets are
addressed by the high bits of the bucket id only, and each extra shuffle pass routes the records by one more byte,
as in a radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from scourline.llm.frames import Columns, map_batches, map_groups, slice_batches
from scourline.llm.words import mix64, find_run_bounds
from scourline.session import get_shuffle_partitions

PACKET_SCHEMA = "address int, entries int, packet binary"
# Beyond this many address bits, packets get so small that an extra shuffle pass is cheaper.
_ADDRESS_BITS = 14


def compute_bucket_count(df: DataFrame, size: Column, bucket_size: int) -> int:
    """Return enough buckets to split the total ``size`` into shares of at most ``bucket_size``."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(get_shuffle_partitions(df.sparkSession), math.ceil(total / bucket_size))


def assign_document_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each record's document id to a bucket, so that the records of a document are co-located."""
    return mix64(doc_ids.astype(np.uint64)) % n_buckets


def map_buckets(
    packets: DataFrame,
    n_buckets: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket's packets. Buckets are partitioned round-robin, as hashing would cause skew."""
    n_partitions = min(n_buckets, get_shuffle_partitions(packets.sparkSession))
    for remaining_passes in range(_count_routing_bytes(n_buckets), 0, -1):
        n_salts = math.ceil(n_partitions / math.ceil(n_buckets / 256**remaining_passes))
        # Salt by source partition id, since a retried task produces the same records but may pack them differently.
        salted = packets.withColumn(
            "lane", col("address") * n_salts + spark_partition_id() % n_salts
        )
        packets = map_batches(
            salted.repartitionById(n_partitions, "lane").sortWithinPartitions(
                "address"
            ),
            _reroute_packets,
            PACKET_SCHEMA,
        )
    return map_groups(
        packets.repartitionById(n_partitions, "address"), ["address"], func, schema
    )


class RecordLayout:
    """The binary layout of a record, defined by field names and NumPy types."""

    def __init__(self, **fields: type):
        self._entry = np.dtype(list(fields.items()))

    def pack(
        self, bucket_ids: np.ndarray, n_buckets: int, **fields: np.ndarray
    ) -> Columns:
        """Serialize records into ``PACKET_SCHEMA`` rows that route each record to its bucket, one of ``n_buckets``."""
        n_routing_bytes = _count_routing_bytes(n_buckets)
        addresses = (bucket_ids >> 8 * n_routing_bytes).astype(np.uint16)
        order = np.argsort(addresses, kind="stable")
        # Store records as byte planes, so the high bytes of ids and positions compress to almost nothing.
        planes = np.empty(
            (self._entry.itemsize + n_routing_bytes, len(order)), np.uint8
        )
        for name, (dtype, offset) in self._entry.fields.items():
            raw = fields[name].astype(dtype, copy=False).take(order).view(np.uint8)
            planes[offset : offset + dtype.itemsize] = raw.reshape(-1, dtype.itemsize).T
        for byte_idx in range(n_routing_bytes):
            planes[self._entry.itemsize + byte_idx] = (
                bucket_ids.take(order) >> 8 * byte_idx
            ) & 0xFF
        return _build_packets(addresses.take(order), planes)

    def unpack(self, bucket: pa.Table) -> np.ndarray:
        """Deserialize a bucket's packets into one structured array of records, in no particular order."""
        planes = _open(bucket)
        raw = np.empty(
            (sum(plane.shape[1] for plane in planes), self._entry.itemsize), np.uint8
        )
        np.concatenate([raw[:0], *(plane.T for plane in planes)], out=raw)
        return raw.reshape(-1).view(self._entry)


def _count_routing_bytes(n_buckets: int) -> int:
    """Return how many low bytes of the bucket id are stored with the record rather than in the packet address."""
    return max(math.ceil(((n_buckets - 1).bit_length() - _ADDRESS_BITS) / 8), 0)


def _reroute_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Move the last byte of each record to the end of its address, and repack the records."""
    for batch in slice_batches(batches, "packet"):
        planes = np.hstack(_open(batch))
        addresses = (
            np.repeat(batch["address"].to_numpy(), batch["entries"].to_numpy()) << 8
            | planes[-1]
        )
        order = np.argsort(addresses, kind="stable")
        yield _build_packets(addresses.take(order), planes[:-1].take(order, axis=1))


def _build_packets(addresses: np.ndarray, planes: np.ndarray) -> Columns:
    """Compress each run of records with the same address into one packet."""
    bounds = find_run_bounds(addresses)
    compressor = zstandard.ZstdCompressor(level=1)
    return {
        "address": addresses[bounds[:-1]].astype(np.int32),
        "entries": np.diff(bounds).astype(np.int32),
        "packet": [
            compressor.compress(planes[:, start:end].copy())
            for start, end in pairwise(bounds.tolist())
        ],
    }


def _open(packets: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Decompress each packet into its byte planes."""
    decompressor = zstandard.ZstdDecompressor()
    return [
        np.frombuffer(decompressor.decompress(packet), np.uint8).reshape(-1, n_records)
        for packet, n_records in zip(
            packets["packet"].to_pylist(), packets["entries"].to_pylist()
        )
    ]
