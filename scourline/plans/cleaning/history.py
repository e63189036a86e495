"""Cleaning jobs that retain dead letters across runs so they remain available for review."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, from_json

from scourline.functions.dates import timestamp_ntz_literal
from scourline.operators.frames import union_with_source_tag
from scourline.plans import current_run_time, job
from scourline.plans.cleaning.cleaners import CLEANERS
from scourline.sources import paths
from scourline.sources.tables import (
    SOURCE_ROW,
    empty_table,
    read_table_with_source_row,
    with_source_row,
)
from scourline.sources.warehouse import REJECTED, Table, Warehouse

_CLEANERS_WITH_REJECTS = [cleaner for cleaner in CLEANERS if cleaner.rejected]


@job
def clean_keeping_dead_letters(
    spark: SparkSession, source: str, destination: str, run_time: datetime | None = None
) -> DataFrame:
    """Validate transactions, subscribers and sales, overwriting clean tables and appending to dead-letter tables.

    Dead-letter tables are partitioned by run time, and those for sales also by severity. Committed partitions are
    never rewritten, so a retry only writes the missing ones. Returns the full dead-letter history.
    """
    _run_cleaners(spark, source, destination, run_time or current_run_time())
    return dead_letter_history(spark, destination)


@job
def dead_letter_history(
    spark: SparkSession,
    destination: str,
    since: datetime | None = None,
    until: datetime | None = None,
    severity: str | None = None,
) -> DataFrame:
    """Return the dead letters from all runs, optionally pruning partitions by run time range and severity."""
    warehouse = Warehouse(spark, destination)
    dead_letters = {}
    for cleaner in _CLEANERS_WITH_REJECTS:
        for table in cleaner.tables(
            with_source_row(empty_table(spark, cleaner.source_table)), datetime.min
        ):
            if table.zone == REJECTED:
                dead_letters[table.name] = spark.read.schema(table.rows.schema).parquet(
                    warehouse.path(REJECTED, table.name)
                )
    transaction_id = from_json("original_data", "transaction_id string")[
        "transaction_id"
    ]
    history = union_with_source_tag(dead_letters, "target_table").select(
        "target_table",
        col("id").alias("reject_id"),
        "rejected_at",
        coalesce(
            transaction_id, coalesce("subscriber_id", "sale_id").cast("string")
        ).alias("source_id"),
        coalesce("rejection_reason", "validation_errors").alias("reason"),
        "severity",
    )
    time_range = (
        timestamp_ntz_literal(since or datetime.min),
        timestamp_ntz_literal(until or datetime.max),
    )
    history = history.filter(col("rejected_at").between(*time_range))
    return history.filter(col("severity") == severity) if severity else history


@job
def keep_dead_letter_history(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    run_time: datetime | None = None,
    days: int = 2,
) -> DataFrame:
    """Run the cleaners once per day for ``days`` days starting at ``run_time``, and return the dead-letter history.

    The first run is then repeated to simulate a scheduler retry. The retry adds no dead letters and leaves the
    clean tables as of ``run_time``.
    """
    run_time = run_time or current_run_time()
    root = Warehouse(spark, destination).root
    for day in range(days):
        _run_cleaners(spark, source, root, run_time + timedelta(day))
    return clean_keeping_dead_letters(spark, source, root, run_time)


def _run_cleaners(
    spark: SparkSession, source: str, destination: str, run_time: datetime
) -> None:
    warehouse = Warehouse(spark, destination)
    tables_to_write = []
    for cleaner in _CLEANERS_WITH_REJECTS:
        df = read_table_with_source_row(spark, source, cleaner.source_table)
        for table in cleaner.tables(
            df.select(SOURCE_ROW, *cleaner.columns) if cleaner.columns else df, run_time
        ):
            if table.zone != REJECTED:
                tables_to_write.append(table)
            elif paths.is_committed(
                spark, path := warehouse.path(REJECTED, table.name)
            ):
                raise ValueError(
                    f"{path} holds the rejects of a single run; give the history a destination of its own"
                )
            elif not paths.is_committed(
                spark,
                warehouse.path(REJECTED, (partition := _part(table, run_time)).name),
            ):
                tables_to_write.append(partition)
    warehouse.store_all(*tables_to_write)


def _part(dead_letters: Table, run_time: datetime) -> Table:
    """Return one run's dead letters as a partition of their table, with ids that are unique across runs."""
    partition_path = (
        f"{dead_letters.name}/rejected_at={run_time.isoformat(' ').replace(':', '%3A')}"
    )
    df = dead_letters.rows.withColumn("id", concat_ws("@", "id", "rejected_at")).drop(
        "rejected_at"
    )
    return replace(
        dead_letters,
        name=partition_path,
        rows=df,
        partition_by=["severity"] if "severity" in df.columns else [],
    )
