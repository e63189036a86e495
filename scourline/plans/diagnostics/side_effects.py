"""Jobs that preview the values the cleaning jobs would modify or discard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from scourline.operators import entities
from scourline.operators.cleaning import audit_changes
from scourline.operators.frames import union_with_source_tag
from scourline.plans import job
from scourline.plans.cleaning.contacts import CASING
from scourline.plans.cleaning.inventory import TRIMMING
from scourline.plans.cleaning.orders import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from scourline.sources.tables import read_table


@job
def change_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and bytes removed, grouped by the fields that the casing and trimming jobs would change."""
    audits = {
        table: audit_changes(read_table(spark, source, table), cleaners).select(
            "changed_fields", "bytes_removed"
        )
        for table, cleaners in {
            "raw_contacts": CASING,
            "raw_inventory": TRIMMING,
        }.items()
    }
    grouped = union_with_source_tag(audits, "source_table").groupBy(
        "source_table", "changed_fields"
    )
    return grouped.agg(
        count("*").alias("row_count"), F.sum("bytes_removed").alias("bytes_removed")
    )


@job
def entity_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find customers, products and orders with conflicting attributes. Normalization keeps only the first record."""
    entities_by_type = {
        "customer": ENTITIES[CUSTOMERS],
        "product": ENTITIES[PRODUCTS],
        "order": ENTITIES[ORDERS],
    }
    return entities.entity_conflicts(
        read_table(spark, source, "wide_orders"), entities_by_type
    )
