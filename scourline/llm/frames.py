"""Shared helpers for corpus operators: vectorized batch processing and consistent null and duplicate id handling."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, isnull, min_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scourline.llm.words import sizes_to_offsets, find_run_bounds
from scourline.sources.shipping import ship_package

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Vectorized code uses tens of bytes of memory per byte of text, so text is processed in slices of this size.
SLICE_BYTES = 2**21
_CELLS_PER_SUMMED_BLOCK = 2**13

# After a block of this size is freed, the C allocator reuses the memory of smaller arrays instead of returning it
# to the OS and page-faulting it back in for every slice. The block itself is never accessed.
np.empty(31 * 2**20, np.uint8)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that each cover about ``SLICE_BYTES`` of text. An individual text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return (
        slice(a, b)
        for a, b in pairwise(
            find_run_bounds(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by applying ``iter_text_slices`` to a string or binary column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[column])
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with a function that yields mappings of column name to values.

    The caller is responsible for limiting the size of each group.
    """
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(columns, arrow_schema) for columns in func(group)],
            arrow_schema,
        )

    return df.groupBy(*keys).applyInArrow(apply, schema)


def add_text_features(
    df: DataFrame, text: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from each text. Only the text column is sent to the Python workers."""
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute_features(texts: pa.Array) -> pa.Array:
        chunks = [
            to_record_batch(func(texts[row_slice]), arrow_schema).to_struct_array()
            for row_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so that a later filter on the new columns does not make Spark evaluate it twice.
    return with_struct_fields(df, compute_features.asNondeterministic()(text))


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` returns for each partition.

    The arrays are summed block by block on the executors, so the driver collects one array regardless of task count.
    """

    def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = func(batches).ravel()
        for start in range(0, len(values), _CELLS_PER_SUMMED_BLOCK):
            if (block := values[start : start + _CELLS_PER_SUMMED_BLOCK]).any():
                yield {"start": [start], "cells": [block.astype(np.float64).tobytes()]}

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["cells"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(block.as_py())
        yield {
            "start": list(sums),
            "cells": [block.tobytes() for block in sums.values()],
        }

    block_schema = "start bigint, cells binary"
    total = np.zeros(math.prod(shape))
    for start, block in map_batches(
        map_batches(df, split_into_blocks, block_schema).repartition("start"),
        sum_blocks,
        block_schema,
    ).collect():
        total[start : start + _CELLS_PER_SUMMED_BLOCK] = np.frombuffer(block)
    return total.reshape(shape)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from a mapping of column name to values."""
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack ``values[offsets[i]:offsets[i + 1]]`` into row ``i`` of a binary array, which Spark treats as opaque."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values packed by ``pack_binary_array``."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), dtype)
    return (
        sizes_to_offsets(np.fromiter(map(len, rows), np.int64) // values.itemsize),
        values,
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def unique_column_name(df: DataFrame, base_name: str = "_part") -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Keep one row per id, choosing the value that sorts first. Rows with a null id are all kept.

    The duplicate check reads only the id column, which avoids shuffling full rows when ids are already unique.
    """
    non_null_df = df.where(isnotnull(id_col))
    by_id = non_null_df.groupBy(col(id_col).alias("id"))
    if by_id.count().where("count > 1").isEmpty():
        return df
    deduplicated_df = by_id.agg(
        min_by(F.struct("*"), F.struct(value_col)).alias("first")
    ).select("first.*")
    return deduplicated_df.unionByName(df.where(isnull(id_col)))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other input columns cannot collide with an operator's columns."""
    return docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        col(text_col).cast("string").alias("text"),
    )
