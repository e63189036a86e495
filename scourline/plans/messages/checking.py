"""Validation, deduplication, profiling and ingestion jobs for messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, nullifzero, when, zeroifnull

from scourline.functions import variants
from scourline.functions.emails import EMAIL
from scourline.functions.numbers import number_equality_key
from scourline.operators import documents
from scourline.operators.dedupe import fingerprint, deduplicate_by_fingerprint
from scourline.operators.documents import FieldSpec
from scourline.operators.frames import union_all
from scourline.operators.routing import (
    FAILED_STEP,
    TryStep,
    recover_failed_rows,
    try_steps,
    is_within_size,
)
from scourline.plans import job
from scourline.plans.messages.feed import (
    DOCUMENT_COLUMN,
    integer_at,
    number_literal_at,
    number_at,
    read_events,
    read_topic,
    string_at,
    value_at,
    with_document,
)
from scourline.sources.files import SOURCE_FILE, read_lines
from scourline.sources.scratch import computed_once
from scourline.sources.tables import read_table
from scourline.sources.warehouse import CLEAN, REJECTED, REPORTS, Table, Warehouse

EVENT_SPEC = {
    "event_id": FieldSpec("string", required=True, pattern="(?s).+"),
    "type": FieldSpec(
        "string", required=True, allowed=("view", "order", "payment", "auth", "refund")
    ),
    "user.id": FieldSpec("integer", required=True, minimum=1),
    "user.email": FieldSpec("string", pattern=EMAIL),
    "amount": FieldSpec("number", minimum=0),
    "items": FieldSpec("array"),
}
# Schema of ingested events: maps each column to its JSON path and the extractor that enforces its type.
EVENT_COLUMNS = {
    "event_id": ("event_id", string_at),
    "event_type": ("type", string_at),
    "region": ("region", string_at),
    "user_id": ("user.id", integer_at),
    "amount": ("amount", number_at),
}
BUSINESS_FIELDS = ("type", "time", "user.id", "amount", "url")
MAX_PAYLOAD_BYTES = 400


@job
def validate_json(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write events that conform to ``EVENT_SPEC`` and quarantine the rest with their invalid JSON paths."""
    messages = read_topic(spark, source, "events").distinct()
    with computed_once(
        documents.validate_json(messages, "payload", EVENT_SPEC)
    ) as validated_df:
        stored_tables = Warehouse(spark, destination).store_all(
            Table(
                CLEAN, "events_valid", validated_df.filter("errors = ''").drop("errors")
            ),
            Table(REJECTED, "events_invalid", validated_df.filter("errors != ''")),
        )
    return union_all(stored_tables.values()).selectExpr(
        "message_id", "errors IS NULL AS is_valid", "nvl(errors, '') AS errors"
    )


@job
def try_catch_steps(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Compute each event's amount per item in four steps, capturing row-level failures without failing the job.

    Oversized and unparseable events are recorded as dropped. Events with no amount or no items
    are recovered by filling nulls with zero, and retain the name of the failed step.
    """
    item_count = nullifzero(array_size(variants.as_array(value_at("items"))))
    steps = [
        TryStep(
            "size",
            "text",
            when(is_within_size(col("payload"), 1, MAX_PAYLOAD_BYTES), col("payload")),
        ),
        TryStep("parse", DOCUMENT_COLUMN, variants.parse_object(col("text"))),
        TryStep("amount", "amount", number_at("amount")),
        TryStep("divide", "amount_per_item", col("amount") / item_count),
    ]
    amount_columns = ["amount", "amount_per_item"]
    processed_df = try_steps(read_topic(spark, source, "events"), steps).select(
        "message_id", FAILED_STEP, *amount_columns
    )
    is_unrecoverable = col(FAILED_STEP).isin("size", "parse")
    with computed_once(processed_df.distinct()) as results:
        recovered_df = recover_failed_rows(
            results.filter(~is_unrecoverable | isnull(FAILED_STEP)),
            {name: zeroifnull(name) for name in amount_columns},
        )
        stored_tables = Warehouse(spark, destination).store_all(
            Table(CLEAN, "event_amounts", recovered_df),
            Table(
                REJECTED,
                "events_dropped",
                results.filter(is_unrecoverable).drop(*amount_columns),
            ),
        )
    return stored_tables["event_amounts"]


@job
def dedupe_by_fingerprint(spark: SparkSession, source: str) -> DataFrame:
    """Compare three deduplication strategies for resent events: by payload, by business fields and by event ID.

    Returns one row per strategy and duplicate group, identifying the earliest received message.
    """
    text_columns = {
        f"text_{index}": string_at(path) for index, path in enumerate(BUSINESS_FIELDS)
    }
    literal_columns = {
        f"literal_{index}": number_literal_at(path)
        for index, path in enumerate(BUSINESS_FIELDS)
    }
    events = read_events(spark, source).withColumns(
        {"event_id": string_at("event_id"), **text_columns, **literal_columns}
    )
    numeric_keys = [number_equality_key(col(name)) for name in literal_columns]
    fingerprints = {
        "content": fingerprint(["payload"]),
        "fingerprint": fingerprint([*text_columns, *numeric_keys]),
        "id": fingerprint(["event_id", when(isnull("event_id"), col("message_id"))]),
    }
    order_columns = ["received_at", "message_id"]
    messages = (
        events.withColumns(fingerprints)
        .select(*order_columns, *fingerprints)
        .distinct()
    )
    return deduplicate_by_fingerprint(messages, list(fingerprints), order_columns).drop(
        "received_at"
    )


@job
def profile_json_schema(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Count value types per topic and JSON path to detect schema drift, and write each topic's merged schema."""
    warehouse = Warehouse(spark, destination)
    messages = read_table(spark, source, "queue_messages").select(
        "message_id", "topic", "received_at", "payload"
    )
    type_counts = documents.profile_json(
        messages.distinct(), "payload", group="topic", time="received_at"
    )
    profile = warehouse.store(Table(REPORTS, "json_profile", type_counts))
    warehouse.store(
        Table(REPORTS, "json_schemas", documents.merge_schema(profile, "topic"))
    )
    return profile


@job
def ingest_event_files(
    spark: SparkSession, pattern: str, destination: str | None = None
) -> DataFrame:
    """Load JSON Lines event files into a table with the ``EVENT_COLUMNS`` schema.

    A type mismatch nulls only the affected field. Lines that are not strict JSON objects are quarantined
    with their source file name and returned in the ``malformed_line`` column.
    """
    # Spark's JSON reader would accept duplicate keys, arrays and trailing text, and coerce types.
    lines = with_document(
        read_lines(spark, pattern).filter(col("raw_text").rlike(r"[^ \t]")), "raw_text"
    )
    records = lines.select(
        *(extract(path).alias(name) for name, (path, extract) in EVENT_COLUMNS.items()),
        when(isnull(DOCUMENT_COLUMN), col("raw_text")).alias("malformed_line"),
        SOURCE_FILE,
    )
    with computed_once(records):
        stored_tables = Warehouse(spark, destination).store_all(
            Table(
                CLEAN,
                "events",
                records.filter(isnull("malformed_line")).select(*EVENT_COLUMNS),
            ),
            Table(
                REJECTED,
                "event_lines_malformed",
                records.select("malformed_line", SOURCE_FILE).dropna(),
            ),
        )
    return union_all(stored_tables.values()).drop(SOURCE_FILE)
