"""Event enrichment and routing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from scourline.functions.columns import lookup_code
from scourline.operators.joins import fits_broadcast, lookup
from scourline.operators.routing import Route, route
from scourline.plans import job
from scourline.plans.cleaning.users import read_usernames
from scourline.plans.messages.feed import (
    DOCUMENT_COLUMN,
    integer_at,
    number_at,
    read_events,
    read_topic,
    string_at,
    with_document,
)
from scourline.sources.scratch import stage
from scourline.sources.warehouse import CLEAN, Table, Warehouse

COUNTRY_NAMES = {
    "US": "United States",
    "GB": "United Kingdom",
    "DE": "Germany",
    "FR": "France",
}
LARGE_AMOUNT_THRESHOLD = 10_000


def build_event_routes() -> list[Route]:
    """Build routes that fan out payments and large amounts for review, then apply the first remaining match."""
    return [
        Route("fraud", string_at("type") == "payment", keep_going=True),
        Route(
            "large_transactions",
            number_at("amount") > LARGE_AMOUNT_THRESHOLD,
            keep_going=True,
        ),
        Route("security", string_at("type") == "auth"),
        Route("priority_events", string_at("priority") == "high"),
        Route("eu_events", string_at("region") == "eu"),
        Route("us_events", string_at("region") == "us"),
    ]


@job
def route_messages(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Route events by content and write each one to the partition of every destination it is routed to.

    Unmatched events are dropped; with ``strict`` they fail the job before anything is written.
    """
    events = with_document(read_topic(spark, source, "events").distinct()).filter(
        isnotnull(DOCUMENT_COLUMN)
    )
    routed_df = route(events, build_event_routes(), strict).drop(DOCUMENT_COLUMN)
    stored_df = Warehouse(spark, destination).store(
        Table(CLEAN, "events_routed", routed_df, partition_by=["destination"])
    )
    return stored_df.select("message_id", "destination")


@job
def lookup_enrich(spark: SparkSession, source: str) -> DataFrame:
    """Enrich events with the username and country name, using defaults when a lookup has no match."""
    user_columns = [
        integer_at("user.id").alias("user_id"),
        string_at("user.country").alias("country"),
    ]
    events = read_events(spark, source).select("message_id", *user_columns).distinct()
    users = read_usernames(spark, source).select(
        "user_id", lit(True).alias("user_known"), "username"
    )
    if not fits_broadcast(users):
        # The join first scans for skewed user IDs, so materialize the events to avoid parsing every payload twice.
        events = stage(events)
    enriched_df = lookup(
        events, users, "user_id", defaults={"user_known": False, "username": "unknown"}
    )
    country_code = col("country")
    return enriched_df.withColumn(
        "country_name", lookup_code(country_code, COUNTRY_NAMES, default=country_code)
    ).drop("country")
