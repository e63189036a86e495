"""Jobs that nest child rows under their parent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size, zeroifnull

from scourline.operators import nesting
from scourline.plans import job
from scourline.sources.tables import read_table


@job
def group_records(spark: SparkSession, source: str) -> DataFrame:
    """Collect each order's lines into one record with the line count and total value."""
    line_items = read_table(spark, source, "wide_orders").filter(isnotnull("order_id"))
    fields = ["id", "product_id", "quantity", "line_total"]
    totals = {"total": col("line_total")}
    return nesting.group_records(
        line_items.select("order_id", *fields),
        "order_id",
        fields,
        "order_lines",
        totals,
    ).select(
        "order_id",
        "order_lines",
        size("order_lines").cast("bigint").alias("line_count"),
        zeroifnull("total").cast("decimal(20,2)").alias("total_value"),
    )


@job
def nest_matches(spark: SparkSession, source: str, page_size: int = 1000) -> DataFrame:
    """Nest each contact's sales in date order, paginated to bound the row size for the largest customers."""
    contacts = read_table(spark, source, "raw_contacts")
    sales = read_table(spark, source, "raw_sales").withColumnRenamed(
        "customer_id", "contact_id"
    )
    return nesting.nest_matches(
        contacts, sales, "contact_id", ["sale_date", "sale_id", "quantity"], page_size
    )


@job
def pack_lists(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each order's part keys into a comma-separated column, for systems without child tables."""
    orders = read_table(spark, source, "orders").select("o_orderkey")
    line_items = read_table(spark, source, "lineitem").withColumnRenamed(
        "l_orderkey", "o_orderkey"
    )
    return nesting.pack_lists(
        orders, line_items, "o_orderkey", "l_partkey", into="part_keys"
    )
