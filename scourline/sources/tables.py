"""Source tables and their declared schemas.

A source is a directory containing one Parquet file or directory named ``<table>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, xxhash64

SCHEMAS = {
    "raw_transactions": """
        transaction_id string, amount string, transaction_date string, quantity string, is_refund string,
        customer_age string, account_id string""",
    "raw_users": """
        row_id bigint, user_id bigint, username string, email string, phone string, created_at timestamp_ntz""",
    "raw_contacts": """
        contact_id bigint, first_name string, last_name string, email string, company string, country string,
        address string, notes string, created_at timestamp_ntz""",
    "raw_inventory": "sku string, product_name string, category string, supplier string, warehouse_location string",
    "raw_subscribers": "subscriber_id bigint, name string, email string, subscribed_at timestamp_ntz",
    "raw_sales": """
        sale_id bigint, product_name string, unit_price decimal(10,2), quantity int, discount_percent decimal(5,2),
        sale_date date, customer_age int, rating decimal(3,1), customer_id bigint, product_id bigint""",
    "raw_articles": """
        article_id bigint, title string, author string, tags string, categories string, related_ids string""",
    "raw_schedules": """
        event_id bigint, event_name string, start_date string, end_date string, registration_deadline string""",
    "wide_orders": """
        id bigint, customer_id bigint, customer_first_name string, customer_last_name string, customer_email string,
        customer_phone string, customer_address_line1 string, customer_address_line2 string, customer_city string,
        customer_state string, customer_zip string, customer_country string, customer_created_at timestamp_ntz,
        order_id bigint, order_date timestamp_ntz, order_status string, order_total decimal(10,2),
        order_shipping_cost decimal(10,2), order_tax decimal(10,2),
        product_id bigint, product_name string, product_description string, product_category string,
        product_subcategory string, product_brand string, product_unit_price decimal(10,2),
        product_cost decimal(10,2), quantity int, line_total decimal(10,2), shipping_carrier string,
        shipping_tracking string, shipping_method string, estimated_delivery date, actual_delivery date""",
    "audit_log": """
        log_id bigint, user_id bigint, action_type string, resource_type string, resource_id bigint,
        ip_address string, user_agent string, created_at timestamp_ntz, session_id string, status string""",
    "device_logs": "record_id bigint, feed string, received_at timestamp_ntz, raw_text string",
    "queue_messages": """
        message_id bigint, topic string, message_key string, received_at timestamp_ntz, bundle_format string,
        payload string""",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}

DATABASE_EXTRACTS = (
    "raw_transactions",
    "raw_users",
    "raw_contacts",
    "raw_inventory",
    "raw_subscribers",
    "raw_sales",
    "raw_articles",
    "raw_schedules",
    "wide_orders",
    "audit_log",
)

SOURCE_ROW = "source_row"
CHECK_COLUMNS_SETTING = "spark.scourline.checkColumns"


def table_path(source: str, table: str) -> str:
    """Return the path of a table within a source directory."""
    return f"{str(source).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference and pins the column types.

    Spark fills declared columns that are missing from the files with nulls. Unless ``CHECK_COLUMNS_SETTING``
    is false, missing columns raise an error instead, at the cost of reading one Parquet footer.
    """
    path = table_path(source, table)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if spark.conf.get(CHECK_COLUMNS_SETTING, "true").lower() == "true":
        file_columns = {name.lower() for name in spark.read.parquet(path).columns}
        if missing_columns := [name for name in df.columns if name not in file_columns]:
            raise ValueError(f"{path} lacks the columns {missing_columns}")
    return df


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty Parquet scan with the table's schema."""
    return spark.read.schema(SCHEMAS[table]).parquet()


def with_source_row(scan: DataFrame) -> DataFrame:
    """Add a ``source_row`` lineage ID to a Parquet scan, built from the file path hash and the row index.

    The ID is unique even for duplicate rows, requires no shuffle, and is stable across runs
    regardless of how the scan is partitioned.
    """
    return scan.withColumn(
        SOURCE_ROW,
        concat_ws("-", F.hex(xxhash64("_metadata.file_path")), "_metadata.row_index"),
    )


def read_table_with_source_row(
    spark: SparkSession, source: str, table: str
) -> DataFrame:
    """Read a table and add the ``source_row`` column."""
    return with_source_row(read_table(spark, source, table))
