"""Streaming jobs that filter and aggregate device logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from scourline.operators.logs import parse_syslog
from scourline.plans import job
from scourline.sources import paths
from scourline.sources.scratch import computed_once
from scourline.sources.warehouse import CLEAN, REPORTS
from scourline.streaming.base import StreamJob
from scourline.streaming.outputs import replace_partitions
from scourline.streaming.stateful import window_aggregate

MAX_DELAY = timedelta(hours=2)
# Syslog severities from emergency (0) through error (3) count as severe.
SEVERE_LEVEL = 3
_MAX_IN_LIST_DAYS = 1000


class ErrorFilter(StreamJob):
    """Writes the log records whose text contains ERROR."""

    name = "error_filter"
    table = "device_logs"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        errors = stream.filter(col("raw_text").contains("ERROR")).select(
            "record_id", "raw_text"
        )
        return errors.writeStream.format("parquet").option(
            "path", self.warehouse.path(CLEAN, "log_errors")
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema("record_id bigint, raw_text string")
        return reader.parquet(self.warehouse.path(CLEAN, "log_errors"))


class HourlyLogCounts(StreamJob):
    """Maintains syslog record counts per host and hour, counting records later than ``MAX_DELAY`` separately.

    Records can arrive for any past hour, so windows could never be evicted from a state store. Instead, each
    micro-batch merges its counts into the stored totals of the affected day partitions. The new totals are written
    to a journal first, which makes retries idempotent: a replayed batch only copies them again.
    """

    name = "hourly_log_counts"
    table = "device_logs"
    counters = ("records", "severe_records", "late_records")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed_df = parse_syslog(stream.filter("feed = 'syslog'")).filter(
            "NOT is_malformed"
        )
        return parsed_df.select(
            "host", "ts", "severity", "received_at"
        ).writeStream.foreachBatch(self.store_batch)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        journal_path = f"{self.workspace}/journal"
        stored_df = self._stored()
        marker_path = f"{journal_path}/_BATCH_{batch_id}"
        if not paths.exists(self.spark, marker_path):
            with computed_once(self._count(batch_df)) as batch_counts:
                grouped = (
                    _filter_to_affected_days(stored_df, batch_counts)
                    .unionByName(batch_counts)
                    .groupBy("day", "host", "hour_start")
                )
                grouped.agg(
                    *(F.sum(name).alias(name) for name in self.counters)
                ).write.parquet(journal_path, "overwrite")
            paths.touch(self.spark, marker_path)
        replace_partitions(
            self.spark.read.schema(stored_df.schema).parquet(journal_path),
            self._path,
            ["day"],
        )

    def result(self) -> DataFrame:
        return self._stored().drop("day")

    @property
    def _path(self) -> str:
        return self.warehouse.path(REPORTS, self.name)

    def _stored(self) -> DataFrame:
        paths.make_folder(self.spark, self._path)
        counters_ddl = ", ".join(f"{name} bigint" for name in self.counters)
        reader = self.spark.read.schema(
            f"host string, hour_start timestamp_ntz, {counters_ddl}, day date"
        )
        return reader.parquet(self._path)

    def _count(self, logs_df: DataFrame) -> DataFrame:
        is_late = col("late")
        aggregates = dict(
            zip(
                self.counters,
                map(
                    count_if,
                    [~is_late, ~is_late & (col("severity") <= SEVERE_LEVEL), is_late],
                ),
            )
        )
        flagged_df = logs_df.withColumn(
            "late", col("received_at") > col("ts") + lit(MAX_DELAY)
        )
        hourly_counts = window_aggregate(
            flagged_df, "ts", "1 hour", ["host"], aggregates
        )
        return hourly_counts.withColumnRenamed("window_start", "hour_start").withColumn(
            "day", to_date("hour_start")
        )


def _filter_to_affected_days(
    stored_df: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Return the stored rows for the days present in the batch.

    Uses an IN list for partition pruning, or a semi join if there are too many days (e.g. from bad device clocks).
    """
    days_df = batch_counts.select(
        col("day").cast("string").alias("added_day")
    ).distinct()
    affected_days = [row.added_day for row in days_df.take(_MAX_IN_LIST_DAYS + 1)]
    day = col("day").cast("string")
    if len(affected_days) <= _MAX_IN_LIST_DAYS:
        return stored_df.filter(day.isin(affected_days))
    return stored_df.join(days_df, day == col("added_day"), "left_semi")


@job
def stream_error_filter(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Stream the log records and store those that contain ERROR."""
    return ErrorFilter(spark, destination).replay(source)


@job
def stream_hourly_log_counts(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Count streamed syslog records per host and hour, counting those over two hours late separately."""
    return HourlyLogCounts(spark, destination).replay(source)
