"""Jobs that extract event fields into typed tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from scourline.functions import dates, variants
from scourline.functions.numbers import parse_exact_number, magnitude, to_scaled_integer
from scourline.operators import documents, extraction
from scourline.operators.frames import with_column_no_inline
from scourline.operators.validation import any_null
from scourline.plans import job
from scourline.plans.messages.feed import (
    integer_at,
    number_literal_at,
    read_events,
    read_topic,
    string_at,
    value_at,
)

BULK_QUANTITY = 5


@job
def normalize_timestamps(
    spark: SparkSession, source: str, zone: str = "America/New_York"
) -> DataFrame:
    """Normalize each event's epoch or string timestamp to UTC.

    Also adds the local time in ``zone`` as a string, the timestamp rounded to the nearest 15 minutes,
    and an expiry one calendar month later.
    """
    parsed_time = coalesce(
        dates.from_epoch(col("number")), dates.parse_instant(col("text"))
    )
    raw_times = read_events(spark, source).select(
        "message_id",
        integer_at("time").alias("number"),
        string_at("time").alias("text"),
    )
    utc_time = col("utc_time")
    return (
        raw_times.select("message_id", parsed_time.alias("utc_time"))
        .distinct()
        .withColumns(
            {
                "local_text": dates.format_in_zone(utc_time, zone),
                "rounded_time": dates.round_time(utc_time, timedelta(minutes=15)),
                "expires_at": utc_time + expr("INTERVAL 1 MONTH"),
            }
        )
    )


@job
def conform_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Convert event amounts to cents and whole units as 32-bit integers, flagging ``overflow`` instead of failing."""
    events = with_column_no_inline(
        read_events(spark, source), "amount", number_literal_at("amount")
    )
    amount = col("amount")
    amounts = (
        events.select("message_id", "amount")
        .dropna()
        .distinct()
        .withColumn("amount", parse_exact_number(amount))
    )
    integer_columns = {
        "cents": to_scaled_integer(amount, "nearest", scale=2),
        "floor_units": to_scaled_integer(amount, "down"),
        "ceil_units": to_scaled_integer(amount, "up"),
    }
    diagnostic_columns = {
        "overflow": any_null(*integer_columns),
        "magnitude": magnitude(amount),
    }
    return (
        amounts.withColumns(integer_columns)
        .withColumns(diagnostic_columns)
        .drop("amount")
    )


@job
def summarize_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each event's valid items: those with a SKU, a positive quantity and a price."""

    def parse_item(item: Column) -> Column:
        return struct(
            variants.as_string(variants.field(item, "sku")).alias("sku"),
            variants.as_number(variants.field(item, "qty")).alias("qty"),
            variants.as_number(variants.field(item, "price")).alias("price"),
        )

    def is_valid_item(item: Column) -> Column:
        return item["sku"].isNotNull() & (item["qty"] > 0) & item["price"].isNotNull()

    events = with_column_no_inline(
        read_events(spark, source),
        "items",
        transform(variants.as_array(value_at("items")), parse_item),
    )
    filtered_df = events.filter(isnotnull("items")).withColumn(
        "kept", F.filter("items", is_valid_item)
    )
    return filtered_df.select(
        "message_id",
        size("items").alias("item_count"),
        size("kept").alias("kept_count"),
        (size("items") == size("kept")).alias("all_kept"),
        array_join(sort_array(array_distinct("kept.sku")), ", ").alias("skus"),
        aggregate(
            "kept", lit(0.0), lambda total, item: total + item["qty"] * item["price"]
        ).alias("total"),
        array_min("kept.price").alias("min_price"),
        array_max("kept.price").alias("max_price"),
        exists("kept", lambda item: item["qty"] >= BULK_QUANTITY).alias("any_bulk"),
    ).distinct()


@job
def expand_urls(spark: SparkSession, source: str) -> DataFrame:
    """Parse each event's URL into its components, with one row per decoded query parameter."""
    urls = (
        read_events(spark, source)
        .select("message_id", string_at("url").alias("url"))
        .dropna()
        .distinct()
    )
    return extraction.expand_urls(urls, "url")


@job
def flatten_json(spark: SparkSession, source: str) -> DataFrame:
    """Flatten events of any schema to one row per leaf, dropping ``user.email`` and defaulting a missing ``region``."""
    messages = (
        read_topic(spark, source, "events").select("message_id", "payload").distinct()
    )
    return documents.flatten_json(
        messages, "payload", skip=["user.email"], defaults={"region": "unknown"}
    )
