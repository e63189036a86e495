"""Register warehouse zones as catalog databases so that tables can be queried by zone and name."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from scourline.session import run_concurrently
from scourline.sources import paths
from scourline.sources.scratch import new_scratch_path
from scourline.sources.snapshots import SnapshotTable
from scourline.sources.warehouse import Table, Warehouse


class ZoneCatalog:
    """Expose a warehouse's zone directories as databases named ``<prefix>_<zone>``.

    Each zone's table manifest is stored in the warehouse itself, so later sessions can restore the catalog without
    a metastore. Tables are registered as external: dropping a zone removes it from the catalog and clears its
    manifest, but deletes no data files. The default prefix is derived from the warehouse root path.
    """

    def __init__(self, warehouse: Warehouse, prefix: str | None = None) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.prefix = (
            prefix
            or f"zones_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"
        )

    def attach(self, *zones: str) -> None:
        """Restore the zones in this session's catalog from their latest manifests."""
        for zone in zones:
            if not self._record(zone).exists():
                continue
            manifest_tables = self._record(zone).read().first().table_names
            if manifest_tables is None:
                self._drop_database(zone)
                continue
            self.create_zone(zone)
            for name in set(manifest_tables) - set(self.table_names(zone)):
                if paths.is_committed(
                    self.spark, path := self.warehouse.path(zone, name)
                ):
                    self.spark.catalog.createTable(
                        f"{self.database(zone)}.{name}",
                        paths.qualify_path(self.spark, path),
                    )

    def database(self, zone: str) -> str:
        """Return the zone's database name."""
        name = f"{self.prefix}_{zone}"
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"Not a plain database name: {name!r}")
        return name

    def has_zone(self, zone: str) -> bool:
        """Return whether the zone's database exists in the catalog."""
        return self.spark.catalog.databaseExists(self.database(zone))

    def create_zone(self, zone: str) -> None:
        """Create the zone's database if it does not exist."""
        # Dropping a database deletes its location, so point it at an empty scratch directory.
        location = (
            new_scratch_path(self.spark, "database")
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(zone)} LOCATION '{location}'"
        )

    def drop_zone(self, zone: str) -> None:
        """Drop a zone and its tables; no-op if the zone does not exist.

        Raises ``ValueError`` if the database location contains data, since this class never writes there.
        """
        if self.has_zone(zone):
            self._drop_database(zone)
            self._save_record(zone, None)

    def publish(self, *tables: Table) -> None:
        """Write Parquet tables concurrently, overwriting existing ones, and register each in its zone."""

        def write_table(table: Table) -> None:
            path = paths.qualify_path(
                self.spark, self.warehouse.path(table.zone, table.name)
            )
            table.rows.write.saveAsTable(
                f"{self.database(table.zone)}.{table.name}",
                "parquet",
                "overwrite",
                path=path,
            )

        run_concurrently(self.spark, write_table, tables)
        for zone in {table.zone for table in tables}:
            self._save_record(zone, self.table_names(zone))

    def table(self, zone: str, name: str) -> DataFrame:
        """Return a registered table as a DataFrame."""
        return self.spark.table(f"{self.database(zone)}.{name}")

    def table_names(self, zone: str) -> list[str]:
        """Return the zone's current table names, or an empty list if the zone does not exist."""
        if not self.has_zone(zone):
            return []
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.database(zone)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def _drop_database(self, zone: str) -> None:
        if not self.has_zone(zone):
            return
        database = self.spark.catalog.getDatabase(self.database(zone))
        if paths.exists(self.spark, database.locationUri) and paths.size_in_bytes(
            self.spark, database.locationUri
        ):
            raise ValueError(
                f"Dropping {database.name} would delete the files in {database.locationUri}"
            )
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database(zone)} CASCADE")

    def _record(self, zone: str) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            self.warehouse.path("catalog", zone),
            "table_names array<string>",
        )

    def _save_record(self, zone: str, table_names: list[str] | None) -> None:
        names_column = lit(table_names).cast("array<string>").alias("table_names")
        self._record(zone).commit(
            self.spark.range(1, numPartitions=1).select(names_column)
        )
