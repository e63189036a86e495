"""File export and ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from scourline.operators.frames import union_with_source_tag
from scourline.plans import job
from scourline.sources.files import MALFORMED_COLUMN, SOURCE_FILE, read_files_permissive
from scourline.sources.scratch import computed_once
from scourline.sources.tables import read_table
from scourline.sources.warehouse import CLEAN, EXPORTS, REJECTED, Table, Warehouse

FILE_FORMATS = ("csv", "json", "parquet")


@job
def ingest_extract_files(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Export the contacts as CSV, JSON Lines and Parquet, then read each export back losslessly.

    Records that do not match the declared schema are quarantined with their source file name.
    """
    warehouse = Warehouse(spark, destination)
    contacts = read_table(spark, source, "raw_contacts")
    exports = [
        Table(EXPORTS, f"contacts_{fmt}", contacts, file_format=fmt)
        for fmt in FILE_FORMATS
    ]
    warehouse.store_all(*exports)

    def read_export(export: Table) -> DataFrame:
        pattern = f"{warehouse.path(EXPORTS, export.name)}/*.{export.file_format}"
        return read_files_permissive(
            spark, pattern, export.file_format, contacts.schema
        )

    with computed_once(
        union_with_source_tag(
            {export.file_format: read_export(export) for export in exports},
            "file_format",
        )
    ) as records:
        is_malformed = isnotnull(MALFORMED_COLUMN)
        stored_tables = warehouse.store_all(
            Table(
                CLEAN,
                "contacts_loaded",
                records.filter(~is_malformed).drop(MALFORMED_COLUMN, SOURCE_FILE),
            ),
            Table(
                REJECTED,
                "contacts_unloadable",
                records.filter(is_malformed).select(SOURCE_FILE, MALFORMED_COLUMN),
            ),
        )
    return stored_tables["contacts_loaded"]
