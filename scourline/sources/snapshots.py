"""Versioned snapshots for tables that are read and rewritten by the same job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scourline.sources import paths


@dataclass(frozen=True)
class SnapshotTable:
    """A table that writes each update to a new ``version=N`` directory and reads the latest committed one.

    Updates are atomic: a job that fails mid-write leaves the previous version current. Old versions remain
    until the storage retention policy removes them. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions("/_SUCCESS"))

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        committed_versions = self._versions("/_SUCCESS")
        if not committed_versions:
            raise FileNotFoundError(f"No complete version under {self.path}")
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/version={max(committed_versions)}"
        )

    def commit(self, df: DataFrame) -> None:
        """Write a DataFrame as the next version of the table."""
        df.write.parquet(f"{self.path}/version={max(self._versions(), default=0) + 1}")

    def _versions(self, suffix: str = "") -> list[int]:
        matching_paths = paths.glob_paths(self.spark, f"{self.path}/version=*{suffix}")
        return [
            int(path.removesuffix(suffix).rpartition("=")[2]) for path in matching_paths
        ]
