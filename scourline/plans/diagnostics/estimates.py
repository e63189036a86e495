"""Low-cost approximate profiling of the largest tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scourline.functions.columns import any_of, is_true
from scourline.operators import sketches
from scourline.operators.frames import union_with_source_tag
from scourline.plans import current_run_time, job
from scourline.plans.cleaning.sales import sales_rules
from scourline.sources.tables import read_table


@job
def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of each audit log and order column to identify candidate keys and redundancy."""
    tables = ("audit_log", "wide_orders")
    return union_with_source_tag(
        {
            name: sketches.approx_distinct_profile(read_table(spark, source, name))
            for name in tables
        },
        "table_name",
    )


@job
def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Find values that occur in at least 1% of audit log rows, such as overused defaults and hot keys."""
    columns = ["user_id", "resource_id", "ip_address", "user_agent", "session_id"]
    return sketches.approx_frequent_values(
        read_table(spark, source, "audit_log"), columns
    )


@job
def approx_range_profile(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Estimate percentiles for all sales and for valid sales, to help define and verify range rules."""
    run_time = run_time or current_run_time()
    population_filters = {
        "all": lit(True),
        "valid": ~is_true(any_of(sales_rules(run_time).values())),
    }
    columns = ["unit_price", "quantity", "discount_percent", "customer_age", "rating"]
    return sketches.approx_range_profile(
        read_table(spark, source, "raw_sales"), columns, population_filters
    )
