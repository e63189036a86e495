"""Message queue readers and JSON field extractors.

The queue has at-least-once delivery, and redeliveries are exact duplicate rows. Jobs that output
few columns therefore deduplicate last to avoid shuffling payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from scourline.functions import variants
from scourline.operators.frames import with_column_no_inline
from scourline.sources.tables import read_table

DOCUMENT_COLUMN = "document"


def read_topic(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Read all messages in a topic, including redeliveries."""
    return read_table(spark, source, "queue_messages").filter(col("topic") == topic)


def with_document(messages: DataFrame, payload_column: str = "payload") -> DataFrame:
    """Parse the payload into ``DOCUMENT_COLUMN``; null unless it is a strict JSON object with no duplicate keys."""
    return with_column_no_inline(
        messages, DOCUMENT_COLUMN, variants.parse_object(col(payload_column))
    )


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """Read events whose payload parses as a JSON object, including redeliveries."""
    return with_document(read_topic(spark, source, "events")).filter(
        isnotnull(DOCUMENT_COLUMN)
    )


def value_at(path: str) -> Column:
    """Extract the value at a dot-separated path in the parsed document."""
    return variants.field(col(DOCUMENT_COLUMN), path)


def string_at(path: str) -> Column:
    """Extract the string at ``path``, or null on a type mismatch."""
    return variants.as_string(value_at(path))


def integer_at(path: str) -> Column:
    """Extract the integer at ``path``, or null on a type mismatch."""
    return variants.as_integer(value_at(path))


def number_at(path: str) -> Column:
    """Extract the number at ``path``, or null on a type mismatch."""
    return variants.as_number(value_at(path))


def number_literal_at(path: str) -> Column:
    """Extract the number at ``path`` as a full-precision string, or null on a type mismatch."""
    return variants.extract_number_literal(value_at(path), col("payload"), path)
