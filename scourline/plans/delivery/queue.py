"""Jobs for archiving and delivering queue messages."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    to_date,
    url_encode,
    when,
    zeroifnull,
)

from scourline.operators.frames import union_with_source_tag
from scourline.plans import job
from scourline.session import run_concurrently
from scourline.sources import paths
from scourline.sources.fallback import Sink, write_with_fallback
from scourline.sources.scratch import new_scratch_path
from scourline.sources.tables import SCHEMAS, read_table
from scourline.sources.warehouse import EXPORTS, Table, Warehouse

ARCHIVE_TABLE = "message_archive"


@job
def archive_messages(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Archive deduplicated messages as gzipped JSON Lines partitioned by date and topic, and return the manifest.

    Fully overwrites the partition for each of ``days`` (default: every date in the source). Other dates are untouched.
    """
    # Keep the original topic column too, because not every string is a valid partition directory name.
    partition_cols = {
        "archive_date": to_date("received_at"),
        "topic_folder": _safe_folder_name(F.col("topic")),
    }
    warehouse = Warehouse(spark, destination)
    date_str = F.col("archive_date").cast("string")
    messages = read_table(spark, source, "queue_messages").withColumns(partition_cols)
    partition_paths = paths.glob_paths(
        spark, warehouse.path(EXPORTS, f"{ARCHIVE_TABLE}/archive_date=*")
    )
    overwrite_dates = {path.rpartition("=")[2] for path in partition_paths}
    if days is not None:
        messages, overwrite_dates = messages.filter(
            F.col("archive_date").isin(list(days))
        ), overwrite_dates & set(map(str, days))
    elif overwrite_dates:
        overwrite_dates = {
            row[0]
            for row in messages.filter(date_str.isin(overwrite_dates))
            .select(date_str)
            .distinct()
            .collect()
        }

    def write_archive(
        name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        # Rebalance so that small partitions get a single file and skewed ones are split across tasks.
        rebalanced_df = df.distinct().hint("rebalance", *partition_by)
        mode = "dynamic" if name == ARCHIVE_TABLE else "static"
        options = {"compression": "gzip", "partitionOverwriteMode": mode}
        return warehouse.store(
            Table(EXPORTS, name, rebalanced_df, partition_by, "json", options)
        )

    def overwrite_date_partition(archive_date: str) -> None:
        partition_df = messages.filter(
            F.col("archive_date") == lit(archive_date).cast("date")
        ).drop("archive_date")
        write_archive(
            f"{ARCHIVE_TABLE}/archive_date={archive_date}",
            partition_df,
            ["topic_folder"],
        )

    run_concurrently(spark, overwrite_date_partition, overwrite_dates)
    archive = write_archive(
        ARCHIVE_TABLE,
        messages.filter(~date_str.isin(overwrite_dates)),
        list(partition_cols),
    )
    return archive.groupBy("topic", "archive_date").agg(
        count("*").alias("messages"),
        count_if(isnull("payload")).alias("null_payloads"),
        zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
    )


def _safe_folder_name(col: Column) -> Column:
    encoded = url_encode(col)
    return when(length(encoded).between(1, 64), encoded).otherwise(sha2(col, 256))


def get_batch_folder_name(topic: str) -> str:
    """Return the folder name for a topic's batch, hashed because topics can be arbitrary strings."""
    return hashlib.sha256(topic.encode()).hexdigest()


@job
def deliver_with_fallback(
    spark: SparkSession, source: str, destinations: Mapping[str, str]
) -> DataFrame:
    """Write each topic's messages as one batch, trying the destinations in order until one succeeds.

    The job fails if a batch cannot be written to any destination. Batches committed by an earlier run are skipped.
    Returns each message's destination, its attempt number, and the error from the preceding attempt.
    """
    schema = SCHEMAS["queue_messages"]
    # Stage the messages partitioned by batch to avoid rescanning the source for every topic and attempt.
    staging_path = new_scratch_path(spark, "outbox")
    read_table(spark, source, "queue_messages").withColumn(
        "batch", sha2("topic", 256)
    ).write.parquet(staging_path, partitionBy="batch")

    def make_parquet_sink(path: str) -> Sink:
        return lambda df: df.write.parquet(path, mode="overwrite")

    def deliver_batch(batch_path: str) -> None:
        batch_id = batch_path.rpartition("=")[2]
        target_paths = {
            name: f"{destination}/{batch_id}/messages"
            for name, destination in destinations.items()
        }
        if not any(paths.is_committed(spark, path) for path in target_paths.values()):
            sinks = {
                name: make_parquet_sink(path) for name, path in target_paths.items()
            }
            write_with_fallback(spark.read.schema(schema).parquet(batch_path), sinks)

    def read_delivered(destination: str) -> DataFrame:
        success_markers = paths.glob_paths(spark, f"{destination}/*/messages/_SUCCESS")
        reader = spark.read.schema(f"{schema}, attempt int, fallback_error string")
        return reader.parquet(
            *(marker.removesuffix("/_SUCCESS") for marker in success_markers)
        )

    run_concurrently(
        spark, deliver_batch, paths.glob_paths(spark, f"{staging_path}/batch=*")
    )
    delivered_df = union_with_source_tag(
        {
            name: read_delivered(destination)
            for name, destination in destinations.items()
        },
        "destination",
    )
    return delivered_df.select(
        "message_id", "topic", "destination", "attempt", "fallback_error"
    )
