"""Jobs that combine multiple tables through unions and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scourline.operators import joins
from scourline.operators.frames import union_with_source_tag
from scourline.operators.joins import Dimension
from scourline.plans import job
from scourline.sources.tables import read_table

# For each normalized table, maps source column names to their names in the wide table.
WIDE_COLUMN_MAPPING = {
    "lineitem": {
        "l_orderkey": "order_id",
        "l_linenumber": "line_number",
        "l_partkey": "product_id",
        "l_quantity": "quantity",
        "l_extendedprice": "line_total",
    },
    "orders": {
        "o_orderkey": "order_id",
        "o_orderdate": "order_date",
        "o_orderstatus": "order_status",
        "o_totalprice": "order_total",
        "o_custkey": "customer_id",
    },
    "customer": {
        "c_custkey": "customer_id",
        "c_name": "customer_name",
        "c_mktsegment": "customer_segment",
        "c_nationkey": "nation_id",
    },
    "nation": {"n_nationkey": "nation_id", "n_name": "customer_country"},
    "part": {
        "p_partkey": "product_id",
        "p_name": "product_name",
        "p_brand": "product_brand",
        "p_type": "product_category",
        "p_retailprice": "product_unit_price",
    },
}


@job
def fan_in_people(spark: SparkSession, source: str) -> DataFrame:
    """Union users, contacts and subscribers, tagging each row with its source table."""
    projections = {
        "raw_users": ["user_id AS person_id", "email", "username", "created_at"],
        "raw_contacts": [
            "contact_id AS person_id",
            "email",
            "first_name",
            "last_name",
            "created_at",
        ],
        "raw_subscribers": [
            "subscriber_id AS person_id",
            "email",
            "name",
            "subscribed_at AS created_at",
        ],
    }
    people = union_with_source_tag(
        {
            table: read_table(spark, source, table).selectExpr(*exprs)
            for table, exprs in projections.items()
        }
    )
    return people.select(
        "origin",
        "person_id",
        "email",
        "username",
        "first_name",
        "last_name",
        "name",
        "created_at",
    )


@job
def denormalize(spark: SparkSession, source: str) -> DataFrame:
    """Denormalize order lines with order, customer, country and product columns for consumers that cannot join."""
    line_items, orders, customers, nations, parts = (
        read_table(spark, source, table).select(
            *(col(old).alias(new) for old, new in mapping.items())
        )
        for table, mapping in WIDE_COLUMN_MAPPING.items()
    )
    # Join the outer dimensions first so the large fact table is shuffled at most twice instead of four times.
    customers = joins.denormalize(customers, [Dimension(nations, "nation_id")])
    orders = joins.denormalize(orders, [Dimension(customers, "customer_id")])
    wide_df = joins.denormalize(
        line_items, [Dimension(parts, "product_id"), Dimension(orders, "order_id")]
    )
    return wide_df.select(
        *dict.fromkeys(
            new for mapping in WIDE_COLUMN_MAPPING.values() for new in mapping.values()
        )
    ).drop("nation_id")
