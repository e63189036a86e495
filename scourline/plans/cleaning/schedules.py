"""Cleaning jobs for event schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scourline.operators import cleaning
from scourline.plans import job
from scourline.sources.tables import read_table
from scourline.sources.warehouse import CLEAN, Table, Warehouse

DATE_COLUMNS = ("start_date", "end_date", "registration_deadline")


@job
def normalize_dates(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write schedules with parsed dates, listing fields that are unparseable or have an ambiguous day/month order."""
    schedules = cleaning.normalize_dates(
        read_table(spark, source, "raw_schedules"), DATE_COLUMNS
    )
    return Warehouse(spark, destination).store(
        Table(CLEAN, "schedules_dated", schedules)
    )


@job
def resolve_ambiguous_dates(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write schedules with day/month ambiguity resolved by the expected date order: deadline, start, then end."""
    chronological_columns = ["registration_deadline", "start_date", "end_date"]
    schedules = cleaning.resolve_dates_by_order(
        read_table(spark, source, "raw_schedules"), chronological_columns
    )
    return Warehouse(spark, destination).store(
        Table(CLEAN, "schedules_resolved", schedules)
    )
