"""One diagnostic per type of data quality issue. Pass ``k=None`` to a top-k diagnostic to return all findings."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, length

from scourline.functions.dates import timestamp_ntz_literal
from scourline.operators import joins, profiling
from scourline.operators.frames import union_with_source_tag
from scourline.plans import current_run_time, job
from scourline.plans.cleaning.sales import sales_rules
from scourline.plans.cleaning.schedules import DATE_COLUMNS
from scourline.plans.cleaning.users import read_usernames
from scourline.sources.tables import read_table


@job
def duplicate_rows(spark: SparkSession, source: str, k: int | None = 20) -> DataFrame:
    """Return the most frequently duplicated contacts. The table has no primary key to prevent duplicates."""
    contacts = read_table(spark, source, "raw_contacts")
    return profiling.find_duplicates(
        contacts, ["contact_id", "first_name", "last_name", "email"], k
    )


@job
def duplicate_keys(spark: SparkSession, source: str, k: int | None = 20) -> DataFrame:
    """Return the most frequently duplicated users. Each duplicate has its own row ID."""
    return profiling.find_duplicates(
        read_table(spark, source, "raw_users"), ["user_id", "username", "email"], k
    )


@job
def value_frequencies(
    spark: SparkSession, source: str, k: int | None = 20, schedule_k: int | None = 30
) -> DataFrame:
    """Return the most frequent raw transaction dates, transaction amounts and schedule start dates."""
    transaction_freqs = profiling.value_frequencies(
        read_table(spark, source, "raw_transactions"), ["transaction_date", "amount"], k
    )
    schedule_freqs = profiling.value_frequencies(
        read_table(spark, source, "raw_schedules"), ["start_date"], schedule_k
    )
    return transaction_freqs.unionByName(schedule_freqs, allowMissingColumns=True)


@job
def format_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the format patterns of amounts, dates and keys to show which formats a parser must support."""
    transactions = read_table(spark, source, "raw_transactions")
    return profiling.profile_formats(
        transactions, ["amount", "transaction_date", "account_id"]
    ).unionByName(
        profiling.profile_formats(
            read_table(spark, source, "raw_schedules"), DATE_COLUMNS
        )
    )


@job
def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in each column of the contacts table."""
    return profiling.null_profile(read_table(spark, source, "raw_contacts"))


@job
def case_variants(spark: SparkSession, source: str) -> DataFrame:
    """Return the countries whose spellings differ only in case."""
    return profiling.case_variants(read_table(spark, source, "raw_contacts"), "country")


@job
def whitespace_profile(spark: SparkSession, source: str) -> DataFrame:
    """List SKUs with leading or trailing whitespace, including characters that a plain ``trim`` would miss."""
    return profiling.whitespace_profile(
        read_table(spark, source, "raw_inventory"), "sku"
    )


@job
def malformed_emails(spark: SparkSession, source: str, k: int | None = 20) -> DataFrame:
    """Return the most frequent missing or malformed subscriber email values."""
    return profiling.malformed_emails(
        read_table(spark, source, "raw_subscribers"), "email", k
    )


@job
def rule_violation_counts(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Count raw sales with impossible values, per rule. Age 0 is allowed here, although validation rejects it."""
    run_time = run_time or current_run_time()
    business_rules = sales_rules(run_time)
    rules = {
        "negative_prices": business_rules["negative_price"],
        "negative_quantities": business_rules["negative_quantity"],
        "impossible_discounts": business_rules["discount_over_100"],
        "future_dates": business_rules["future_date"],
        "impossible_ages": ~col("customer_age").between(0, 120),
        "invalid_ratings": business_rules["invalid_rating"],
    }
    return profiling.rule_violation_counts(
        read_table(spark, source, "raw_sales"), rules
    )


@job
def list_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count articles by the number of tags in their delimited ``tags`` column."""
    histogram = profiling.list_length_histogram(
        read_table(spark, source, "raw_articles"), "tags"
    )
    return histogram.toDF("num_tags", "article_count")


@job
def special_characters(spark: SparkSession, source: str) -> DataFrame:
    """List contacts whose last name contains a Unicode replacement character, a line feed or a tab."""
    contacts = profiling.special_characters(
        read_table(spark, source, "raw_contacts"), "last_name"
    )
    return contacts.select(
        "contact_id", "last_name", length("last_name").alias("name_length")
    )


@job
def redundancy_profile(
    spark: SparkSession, source: str, k: int | None = 10
) -> DataFrame:
    """Return the most repeated customers in the denormalized orders table, with their distinct order counts."""
    wide_orders = read_table(spark, source, "wide_orders")
    redundancy_df = profiling.redundancy_profile(
        wide_orders, ["customer_id", "customer_email"], "order_id", k
    )
    return redundancy_df.withColumnRenamed("distinct_children", "unique_orders")


@job
def recent_activity(
    spark: SparkSession,
    source: str,
    run_time: datetime | None = None,
    days: int = 7,
    k: int | None = 10,
) -> DataFrame:
    """Return the users with the most successful logins after midnight ``days`` days before the run date."""
    run_time = run_time or current_run_time()
    cutoff = datetime.combine(run_time.date() - timedelta(days=days), time.min)
    logins = read_table(spark, source, "audit_log").filter(
        "action_type = 'LOGIN' AND status = 'success'"
    )
    recent_logins = logins.filter(col("created_at") > timestamp_ntz_literal(cutoff))
    return profiling.top_k(
        recent_logins.groupBy("user_id", "action_type").agg(count("*").alias("logins")),
        "logins",
        k,
    )


@job
def orphan_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count orphaned sales rows for each of the customer and product foreign keys."""
    sales = read_table(spark, source, "raw_sales")
    counts = {
        "customer_id": joins.count_orphans(
            sales,
            "customer_id",
            read_table(spark, source, "raw_contacts"),
            "contact_id",
        ),
        "product_id": joins.count_orphans(
            sales, "product_id", read_table(spark, source, "wide_orders"), "product_id"
        ),
    }
    return union_with_source_tag(counts, "foreign_key")


@job
def coerced_join(spark: SparkSession, source: str) -> DataFrame:
    """Join transactions with zero-padded account keys to their accounts. A string join would drop these rows."""
    zero_padded_df = read_table(spark, source, "raw_transactions").filter(
        col("account_id").startswith("0")
    )
    matched_df = joins.coerced_join(
        zero_padded_df, "account_id", read_usernames(spark, source), "user_id"
    )
    return matched_df.selectExpr(
        "user_id AS int_id",
        "account_id AS str_id",
        "username AS account_name",
        "amount",
    )


@job
def padded_key_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the transactions whose account key has a leading zero."""
    transactions = read_table(spark, source, "raw_transactions")
    return transactions.agg(
        count_if(col("account_id").startswith("0")).alias("padded_keys")
    )
