"""Add primary keys and repair foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from scourline.functions.columns import content_hash
from scourline.operators import joins
from scourline.operators.frames import union_with_source_tag, union_all
from scourline.operators.ordering import add_global_row_number
from scourline.plans import job
from scourline.sources.scratch import computed_once
from scourline.sources.tables import read_table
from scourline.sources.warehouse import CLEAN, REJECTED, Table, Warehouse


@job
def add_primary_keys(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the contacts with a gap-free ``surrogate_key`` and a ``content_key`` hash independent of other rows."""
    contacts_df = read_table(spark, source, "raw_contacts")
    numbered_df = add_global_row_number(
        contacts_df, contacts_df.columns, "surrogate_key"
    )
    keyed_df = numbered_df.select(
        "surrogate_key",
        content_hash(contacts_df.columns).alias("content_key"),
        *contacts_df.columns,
    )
    return Warehouse(spark, destination).store(Table(CLEAN, "contacts_keyed", keyed_df))


@job
def canonicalize_keys(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the transactions whose string account key resolves to an integer user ID, and quarantine the rest."""
    transactions_df = read_table(spark, source, "raw_transactions").withColumnRenamed(
        "account_id", "original_account_id"
    )
    users_df = read_table(spark, source, "raw_users")
    keyed_df = joins.canonicalize_keys(
        transactions_df, "original_account_id", users_df, "user_id", into="account_id"
    )
    with computed_once(keyed_df):
        written_tables = Warehouse(spark, destination).store_all(
            Table(CLEAN, "transactions_keyed", keyed_df.filter("outcome = 'matched'")),
            Table(
                REJECTED,
                "transactions_bad_keys",
                keyed_df.filter("outcome != 'matched'"),
            ),
        )
    return union_all(written_tables.values()).select(
        "transaction_id", "original_account_id", "account_id", "outcome"
    )


@job
def repair_orphans(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Restore referential integrity between sales and their customers and products.

    Sales with a null customer ID are quarantined, unknown customers get a placeholder row, and unknown
    product IDs are set to null. Returns the keys of all three output tables.
    """
    warehouse = Warehouse(spark, destination)
    sales_df = read_table(spark, source, "raw_sales")
    placeholders_df = joins.find_missing_parent_keys(
        sales_df, "customer_id", read_table(spark, source, "raw_contacts"), "contact_id"
    )
    placeholder_and_orphan_tables = warehouse.store_all(
        Table(CLEAN, "placeholder_customers", placeholders_df),
        Table(REJECTED, "sales_orphaned", sales_df.filter(isnull("customer_id"))),
    )
    products_df = read_table(spark, source, "wide_orders")
    sales_with_customer_df = sales_df.filter(isnotnull("customer_id"))
    repaired_df = joins.nullify_orphan_keys(
        sales_with_customer_df,
        "product_id",
        products_df,
        "product_id",
        flag="product_cleared",
    )
    written_tables = (
        warehouse.store_all(Table(CLEAN, "sales_repaired", repaired_df))
        | placeholder_and_orphan_tables
    )
    written_tables["sales_orphaned"] = written_tables["sales_orphaned"].withColumn(
        "product_cleared", lit(False)
    )
    return union_with_source_tag(written_tables, "target_table").select(
        "target_table", "sale_id", "customer_id", "product_id", "product_cleared"
    )
