"""Storage for job output tables, laid out as ``<destination>/<zone>/<table>``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from scourline.session import run_concurrently
from scourline.sources import paths
from scourline.sources.files import read_files, write_files
from scourline.sources.scratch import new_scratch_path

RAW = "raw"
CLEAN = "clean"
REJECTED = "rejected"
REPORTS = "reports"
EXPORTS = "exports"


@dataclass(frozen=True)
class Table:
    """A DataFrame with its output location and write options."""

    zone: str
    name: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


class Warehouse:
    """Output tables under a destination directory, which defaults to a new path in the checkpoint directory.

    Each write overwrites only the target table, so rerunning a job is idempotent, even after
    a partial failure.
    """

    def __init__(self, spark: SparkSession, destination: str | None = None) -> None:
        self.spark = spark
        self.root = (
            new_scratch_path(spark, "output")
            if destination is None
            else str(destination).rstrip("/")
        )
        if not self.root:
            raise ValueError("The destination must name a folder below the root")

    def path(self, zone: str, name: str) -> str:
        """Return the directory of a table."""
        return f"{self.root}/{zone}/{name}"

    def create_zones(self, *zones: str) -> None:
        """Create any missing zone directories."""
        for zone in zones:
            paths.make_folder(self.spark, f"{self.root}/{zone}")

    def rows_only(self, zone: str, name: str) -> DataFrame:
        """Read a stored Parquet table with an empty schema, which is sufficient for counting rows."""
        return read_files(self.spark, self.path(zone, name), "parquet", StructType())

    def store(self, table: Table) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        path = self.path(table.zone, table.name)
        options = {"partitionOverwriteMode": "static", **table.options}
        write_files(
            table.rows,
            path,
            table.file_format,
            table.partition_by,
            mode="overwrite",
            **options,
        )
        stored_df = read_files(self.spark, path, table.file_format, table.rows.schema)
        return (
            stored_df.select(*table.rows.columns) if table.partition_by else stored_df
        )

    def store_observed(
        self, table: Table, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`store`, but also return metrics collected during the write, without an extra pass."""
        observation = Observation()
        observed_df = table.rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        return self.store(replace(table, rows=observed_df)), observation.get

    def store_all(self, *tables: Table) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored DataFrames, keyed by table name."""
        stored_dfs = run_concurrently(self.spark, self.store, tables)
        return {table.name: df for table, df in zip(tables, stored_dfs)}
