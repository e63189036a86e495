"""One scenario per defect type. The same ``seed`` always injects the same defects into the same rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from scourline.functions.dates import parse_first_date, timestamp_ntz_literal
from scourline.functions.dice import DeterministicRandom
from scourline.operators import defects
from scourline.operators.frames import union_with_source_tag
from scourline.operators.validation import apply_rules
from scourline.plans import current_run_time, job
from scourline.plans.cleaning.sales import SALE_COLUMNS, grade_sales, sales_rules
from scourline.sources.tables import read_table


@job
def inject_duplicates(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Duplicate 10% of customers once (scenario ``once``) and 50% up to three times (scenario ``many``)."""
    customers = read_table(spark, source, "customer")
    scenarios = {
        name: defects.inject_duplicates(
            customers,
            DeterministicRandom(["c_custkey", lit(name)], seed),
            rate,
            max_copies,
        )
        for name, rate, max_copies in [("once", 0.1, 1), ("many", 0.5, 3)]
    }
    return union_with_source_tag(scenarios, "scenario").select(
        "scenario", "c_custkey", "copy_number", *customers.columns[1:]
    )


@job
def inject_orphans(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Replace the customer foreign key in 30% of orders with one that does not exist."""
    orders = read_table(spark, source, "orders").selectExpr(
        "o_orderkey", "o_custkey AS original_custkey", "o_custkey"
    )
    customers = read_table(spark, source, "customer")
    return defects.inject_orphans(
        orders,
        DeterministicRandom(["o_orderkey"], seed),
        "o_custkey",
        customers,
        "c_custkey",
        rate=0.3,
    )


@job
def inject_nulls(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Set 10% to 30% of the values in each non-key customer column to null."""
    null_rates = {
        "c_name": 0.1,
        "c_mktsegment": 0.2,
        "c_acctbal": 0.25,
        "c_nationkey": 0.3,
    }
    customers = read_table(spark, source, "customer").select("c_custkey", *null_rates)
    return defects.inject_nulls(
        customers, DeterministicRandom(["c_custkey"], seed), null_rates
    )


@job
def inject_text_types(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Convert order amounts, dates, flags and keys to inconsistently formatted strings."""
    orders = read_table(spark, source, "orders").selectExpr(
        "o_orderkey",
        "o_totalprice AS amount",
        "date(o_orderdate) AS order_date",
        "o_orderstatus = 'F' AS is_final",
        "o_custkey AS customer_key",
    )
    rng = DeterministicRandom(["o_orderkey"], seed)
    return defects.inject_text_types(
        orders, rng, ["amount"], ["order_date"], ["is_final"], ["customer_key"]
    )


@job
def inject_date_formats(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Render each order date in one of eleven formats, and add the date that normalization parses from it."""
    orders = read_table(spark, source, "orders").selectExpr(
        "o_orderkey", "date(o_orderdate) AS original_date"
    )
    formatted = defects.inject_date_formats(
        orders, DeterministicRandom(["o_orderkey"], seed), "original_date"
    )
    return formatted.withColumn("recovered_date", parse_first_date(col("date_text")))


@job
def inject_casing(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Randomize the casing of part names and brands."""
    rng = DeterministicRandom(["p_partkey"], seed)
    parts = defects.inject_casing(
        read_table(spark, source, "part"), rng, "p_name", "name_style"
    )
    parts = defects.inject_casing(parts, rng, "p_brand", "brand_style")
    return parts.select("p_partkey", "name_style", "p_name", "brand_style", "p_brand")


@job
def inject_whitespace(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Pad part names, brands and types with spaces, tabs and line feeds."""
    columns = ["p_name", "p_brand", "p_type"]
    parts = read_table(spark, source, "part").select("p_partkey", *columns)
    return defects.inject_whitespace(
        parts, DeterministicRandom(["p_partkey"], seed), columns
    )


@job
def inject_bad_emails(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Corrupt 30% of user email addresses with one of fourteen defect types."""
    users = read_table(spark, source, "raw_users").selectExpr(
        "row_id", "email AS original_email", "email"
    )
    return defects.inject_bad_emails(
        users, DeterministicRandom(["row_id"], seed), "email"
    )


@job
def inject_out_of_range(
    spark: SparkSession, source: str, seed: int = 42, run_time: datetime | None = None
) -> DataFrame:
    """Inject one business rule violation into 20% of distinct valid sales, and add the resulting validation errors."""
    run_time = run_time or current_run_time()
    return apply_rules(
        _inject_rule_violations(spark, source, seed, run_time, max_defects=1),
        sales_rules(run_time),
    )


@job
def inject_combined_defects(
    spark: SparkSession, source: str, seed: int = 42, run_time: datetime | None = None
) -> DataFrame:
    """Inject one to six business rule violations into 20% of distinct valid sales, and classify their severity."""
    run_time = run_time or current_run_time()
    dirty_sales = _inject_rule_violations(spark, source, seed, run_time, max_defects=6)
    return grade_sales(dirty_sales.withColumnRenamed("defect", "defects"), run_time)


def _inject_rule_violations(
    spark: SparkSession, source: str, seed: int, run_time: datetime, max_defects: int
) -> DataFrame:
    validated = apply_rules(
        read_table(spark, source, "raw_sales"), sales_rules(run_time)
    )
    valid_sales = (
        validated.filter("validation_errors = ''").select(*SALE_COLUMNS).distinct()
    )
    rng = DeterministicRandom(SALE_COLUMNS, seed)
    invalid_values = {
        "negative_price": ("unit_price", rng.integer("cents", -10_000, -100) / 100),
        "negative_quantity": ("quantity", rng.integer("quantity", -100, -1)),
        "discount_over_100": (
            "discount_percent",
            rng.integer("discount", 10_001, 50_000) / 100,
        ),
        "future_date": (
            "sale_date",
            date_add(
                timestamp_ntz_literal(run_time), rng.integer("days", 1, 365).cast("int")
            ),
        ),
        "invalid_age": ("customer_age", rng.choice("age", [-5, 0, 150, 999])),
        "invalid_rating": ("rating", rng.choice("rating", [-1, 0, 6, 10])),
    }
    return defects.inject_out_of_range(
        valid_sales, rng, invalid_values, max_defects=max_defects
    )


@job
def inject_special_text(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Replace 30% of customer names with non-Latin scripts, control characters, quotes or markup."""
    customers = read_table(spark, source, "customer").selectExpr(
        "c_custkey", "c_name AS original_name", "c_name"
    )
    return defects.inject_special_text(
        customers, DeterministicRandom(["c_custkey"], seed), "c_name"
    )
