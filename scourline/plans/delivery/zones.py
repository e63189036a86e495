"""Jobs for setting up and tearing down the raw, clean and rejected zones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from scourline.errors import CheckFailed
from scourline.operators.frames import union_with_source_tag
from scourline.operators.profiling import count_table_rows
from scourline.plans import current_run_time, job
from scourline.plans.cleaning.subscribers import subscriber_tables
from scourline.sources import paths
from scourline.sources.catalog import ZoneCatalog
from scourline.sources.scratch import checkpoint_eagerly
from scourline.sources.tables import DATABASE_EXTRACTS, read_table, with_source_row
from scourline.sources.warehouse import CLEAN, RAW, REJECTED, Table, Warehouse

ZONES = (RAW, CLEAN, REJECTED)


def register_zones(
    spark: SparkSession, destination: str, prefix: str | None = None
) -> ZoneCatalog:
    """Register a destination's existing zones in this session as ``<prefix>_<zone>``, whichever session created them."""
    catalog = ZoneCatalog(Warehouse(spark, destination), prefix)
    catalog.attach(*ZONES)
    return catalog


@job
def set_up_zones(
    spark: SparkSession,
    source: str,
    destination: str,
    run_time: datetime | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Create the zones, load the extracts into the raw zone, validate its subscribers, and list all tables."""
    run_time = run_time or current_run_time()
    catalog = register_zones(spark, destination, prefix)
    for zone in ZONES:
        if f"{paths.qualify_path(spark, source)}/".startswith(
            f"{paths.qualify_path(spark, destination)}/{zone}/"
        ):
            raise ValueError(f"The source {source} lies inside the zone {zone}")
        catalog.create_zone(zone)
    catalog.publish(
        *(
            Table(RAW, name, read_table(spark, source, name))
            for name in DATABASE_EXTRACTS
        )
    )
    subscribers = with_source_row(catalog.table(RAW, "raw_subscribers"))
    catalog.publish(*subscriber_tables(subscribers, run_time))
    return _list_zone_tables(catalog)


@job
def tear_down_zones(
    spark: SparkSession,
    destination: str,
    zones: Sequence[str] = (RAW,),
    prefix: str | None = None,
) -> DataFrame:
    """Drop ``zones`` (default: raw) from the catalog and list the remaining tables. No data files are deleted."""
    catalog = register_zones(spark, destination, prefix)
    for zone in zones:
        catalog.drop_zone(zone)
        if catalog.has_zone(zone):
            raise CheckFailed(f"The zone {zone} still exists")
    return _list_zone_tables(catalog)


@job
def list_zones(
    spark: SparkSession, destination: str, prefix: str | None = None
) -> DataFrame:
    """List the tables currently in each zone, with their row counts."""
    return _list_zone_tables(register_zones(spark, destination, prefix))


def _list_zone_tables(catalog: ZoneCatalog) -> DataFrame:
    tables = {
        f"{zone}.{name}": catalog.table(zone, name)
        for zone in ZONES
        for name in catalog.table_names(zone)
    }
    if not tables:
        return catalog.spark.createDataFrame(
            [], "zone string, table_name string, row_count bigint"
        )
    zone_col, name_col = (
        substring_index("table_name", ".", count) for count in (1, -1)
    )
    return count_table_rows(tables).select(
        zone_col.alias("zone"), name_col.alias("table_name"), "row_count"
    )


@job
def publish_zones(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    run_time: datetime | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Set up the zones, tear down the raw zone, and return the table listing after each ``stage``."""
    root = Warehouse(spark, destination).root
    after_setup = checkpoint_eagerly(
        set_up_zones(spark, source, root, run_time, prefix)
    )
    return union_with_source_tag(
        {
            "after_setup": after_setup,
            "after_teardown": tear_down_zones(spark, root, prefix=prefix),
        },
        "stage",
    )
