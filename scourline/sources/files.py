"""Readers and writers for CSV, JSON Lines, Parquet and text files, configured for lossless round trips."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from scourline.functions.columns import LOSSLESS_JSON_OPTIONS
from scourline.sources.scratch import stage

MALFORMED_COLUMN = "malformed_record"
SOURCE_FILE = "source_file"

# Session config key: target bytes of uncompressed text per task.
TASK_TEXT_BYTES_SETTING = "spark.scourline.taskTextBytes"

_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"
_BLOCK_SEPARATOR = "\n\n\n"
_FILE_SPLIT_COLUMNS = [SOURCE_FILE, "split_start"]
# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "escape": '"',
    # This defaults to NUL, which would drop NUL characters that appear near a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": LOSSLESS_JSON_OPTIONS["timestampFormat"],
    "timestampNTZFormat": LOSSLESS_JSON_OPTIONS["timestampNTZFormat"],
}
_WRITE_OPTIONS = {"csv": _LOSSLESS_CSV_OPTIONS, "json": LOSSLESS_JSON_OPTIONS}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write a DataFrame to a directory, partitioned by the ``partition_by`` columns."""
    writer = (
        df.write.format(file_format)
        .mode(mode)
        .options(**{**_WRITE_OPTIONS.get(file_format, {}), **options})
    )
    writer.partitionBy(*partition_by).save(path)


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each output file covers a narrow range of ``columns``.

    Lookups can then skip most files and row groups using Parquet statistics. List the table's
    partition columns first.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def read_files(
    spark: SparkSession, pattern: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read the files matching a glob pattern, with options compatible with :func:`write_files`."""
    options = {
        **_WRITE_OPTIONS.get(file_format, {}),
        "columnNameOfCorruptRecord": MALFORMED_COLUMN,
    }
    if file_format == "csv":
        # Null is written as an empty field and an empty string as "". The reader only distinguishes
        # them if nullValue is a sentinel that never occurs in the data.
        options |= {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    return (
        spark.read.format(file_format).options(**options).schema(schema).load(pattern)
    )


def read_files_permissive(
    spark: SparkSession, pattern: str, file_format: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_files`, but add each record's source file and the raw text of malformed records."""
    permissive_schema = StructType(
        [*schema.fields, StructField(MALFORMED_COLUMN, StringType())]
    )
    records = read_files(spark, pattern, file_format, permissive_schema)
    return records.withColumn(SOURCE_FILE, col("_metadata.file_path"))


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the non-empty lines of plain or compressed text files as ``raw_text`` and ``source_file``."""
    lines = spark.read.text(pattern).filter(col("value") != "")
    lines = lines.select(
        col("value").alias("raw_text"), col("_metadata.file_path").alias(SOURCE_FILE)
    )
    uncompressed_df, compressed_df = _split_by_compression(lines)
    return uncompressed_df.unionByName(_repartition_by_text_size(compressed_df))


def read_xml_blocks(spark: SparkSession, pattern: str) -> DataFrame:
    """Read rootless XML files as blocks delimited by three or more line feeds, trimming outer line feeds.

    Splitting relies only on the blank lines, so a malformed block cannot corrupt adjacent blocks.
    """
    is_split = col("_metadata.file_block_length") < col("_metadata.file_size")
    raw_blocks = spark.read.text(pattern, lineSep=_BLOCK_SEPARATOR).select(
        btrim("value", lit("\n")).alias("raw_text"),
        col("_metadata.file_path").alias(SOURCE_FILE),
        col("_metadata.file_size").alias("file_size"),
        (octet_length("value") + len(_BLOCK_SEPARATOR)).alias("bytes_read"),
        (is_split & col("value").startswith("\n")).alias("is_at_risk"),
    )
    uncompressed_df, compressed_df = _split_by_compression(raw_blocks)
    observation = Observation()
    staged_df = stage(
        uncompressed_df.unionByName(compressed_df).observe(
            observation, F.max("is_at_risk").alias("any_at_risk")
        )
    )
    blocks = staged_df.filter(col("raw_text") != "").select("raw_text", SOURCE_FILE)
    files_to_reread = (
        _find_files_with_split_overlaps(staged_df)
        if observation.get["any_at_risk"]
        else []
    )
    if not files_to_reread:
        return _repartition_by_text_size(blocks)
    needs_reread = col(SOURCE_FILE).isin(files_to_reread)
    return _repartition_by_text_size(blocks.filter(~needs_reread)).unionByName(
        _read_blocks_by_line(spark, pattern, needs_reread)
    )


def _find_files_with_split_overlaps(raw_blocks: DataFrame) -> list[str]:
    """Return the files in which two tasks may have read the same block.

    A block in a split file is at risk if it follows extra line feeds: when a split boundary falls among them, the
    adjacent tasks match the separator at different offsets. If both read the block, the total bytes read exceed the
    file size by at least the size of that block.
    """
    block_size = octet_length("raw_text")
    file_stats = raw_blocks.groupBy(SOURCE_FILE).agg(
        (F.sum("bytes_read") - F.max("file_size")).alias("surplus"),
        F.min(when(col("is_at_risk") & (block_size > 0), block_size)).alias(
            "smallest_at_risk"
        ),
    )
    return [
        row[SOURCE_FILE]
        for row in file_stats.filter("surplus >= smallest_at_risk").collect()
    ]


def _read_blocks_by_line(
    spark: SparkSession, pattern: str, file_filter: Column
) -> DataFrame:
    """Reassemble the blocks of the selected files from their lines. Slower, but correct for any split boundary."""

    # For each input split, emit the complete blocks separately from the partial blocks at its two boundaries.
    def separate_boundary_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def slice_batches_by_split() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                run_ends = pc.run_end_encode(batch["split"]).run_ends.to_pylist()
                yield from (
                    batch[start:stop] for start, stop in pairwise([0, *run_ends])
                )

        for _, split_batches in groupby(
            slice_batches_by_split(), lambda lines: lines["split"][0].as_py()
        ):
            fragments = ""
            for lines in split_batches:
                text = fragments + "\n".join([*lines["value"].to_pylist(), ""])
                split_metadata = lines.select(_FILE_SPLIT_COLUMNS)[:1].to_pydict()
                first_sep = text.find(_BLOCK_SEPARATOR)
                last_sep = text.rfind(_BLOCK_SEPARATOR)
                fragments = text[:first_sep] + text[last_sep:]
                yield pa.record_batch(
                    split_metadata
                    | {"raw_text": [text[first_sep:last_sep]], "is_whole": [True]}
                )
            yield pa.record_batch(
                split_metadata | {"raw_text": [fragments], "is_whole": [False]}
            )

    split_columns = dict(
        zip(
            _FILE_SPLIT_COLUMNS,
            (col("_metadata.file_path"), col("_metadata.file_block_start")),
        )
    )
    lines = (
        spark.read.text(pattern, lineSep="\n")
        .withColumns(split_columns)
        .withColumn("split", xxhash64(*_FILE_SPLIT_COLUMNS))
    )
    schema = (
        f"{SOURCE_FILE} string, split_start bigint, raw_text string, is_whole boolean"
    )
    uncompressed_df, compressed_df = _split_by_compression(lines.filter(file_filter))
    chunks_df = uncompressed_df.unionByName(compressed_df).mapInArrow(
        separate_boundary_fragments, schema
    )
    blocks = split(btrim("raw_text", lit("\n")), f"{_BLOCK_SEPARATOR}+")
    # Parquet is read in batches of thousands of rows, so stage one block per row to keep the batches small.
    segments = when(col("is_whole"), blocks).otherwise(array("raw_text"))
    staged_df = stage(chunks_df.withColumn("raw_text", explode(segments)))
    sorted_fragments = sort_array(collect_list(struct("split_start", "raw_text")))[
        "raw_text"
    ]
    reassembled_df = (
        staged_df.filter("NOT is_whole")
        .groupBy(SOURCE_FILE)
        .agg(array_join(sorted_fragments, "").alias("raw_text"))
    )
    complete_df = _repartition_by_text_size(
        staged_df.filter("is_whole").select("raw_text", SOURCE_FILE)
    )
    return complete_df.unionByName(
        reassembled_df.withColumn("raw_text", explode(blocks))
    ).filter(col("raw_text") != "")


def _split_by_compression(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return separate scans of the uncompressed and compressed files, each pruned to its own files.

    In a single scan, the compressed files would be packed into a few tasks because they are smaller on disk.
    """
    is_compressed = col(SOURCE_FILE).rlike(_COMPRESSED_FILE_PATTERN)
    return lines.filter(~is_compressed), lines.filter(is_compressed)


def _repartition_by_text_size(scan: DataFrame) -> DataFrame:
    """Repartition a file scan evenly, deriving the partition count from the total size of ``raw_text``.

    Spark sizes tasks by bytes on disk, regardless of the uncompressed size, and cannot split a gzip file.
    Adjacent rows stay together, so time-ordered logs still produce few output files per day.
    """
    spark = scan.sparkSession
    by_partition = scan.groupBy(spark_partition_id().alias("number"))
    partition_stats = by_partition.agg(
        count("*").alias("rows"), F.sum(octet_length("raw_text")).alias("size")
    ).collect()
    num_partitions = math.ceil(
        sum(row["size"] for row in partition_stats)
        / int(spark.conf.get(TASK_TEXT_BYTES_SETTING, "32000000"))
    )
    if num_partitions <= 1:
        return scan
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)

    # The row counts give each row a global index, which avoids a sampling pass to find the range boundaries.
    row_counts = {row["number"]: row["rows"] for row in partition_stats}
    *offsets, total_rows = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts) + 1)
        ),
        initial=0,
    )
    # The scan may have more partitions when it is re-executed, for example after the cluster scales up.
    offset = get(lit(offsets), spark_partition_id() % len(offsets))
    # Scan order is deterministic, so a retried task assigns the same indexes.
    row_index = offset + monotonically_increasing_id().bitwiseAND(
        _PARTITION_OFFSET_MASK
    )
    assigned_df = scan.withColumn(
        "_share", (row_index / total_rows * num_partitions).cast("int") % num_partitions
    )
    return assigned_df.repartitionById(num_partitions, "_share").drop("_share")
