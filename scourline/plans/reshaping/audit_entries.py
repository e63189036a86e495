"""Jobs that prepare audit log entries for downstream review systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, first, lag, lit

from scourline.operators import ordering, routing
from scourline.operators.routing import Case
from scourline.plans import job
from scourline.sources.tables import read_table


@job
def assign_batches(
    spark: SparkSession, source: str, size: int = 100, outputs: int = 3
) -> DataFrame:
    """Split each user's entries into chronological batches and distribute the entries round-robin across outputs.

    Each entry also gets the first and the previous action within its batch.
    """
    entries = read_table(spark, source, "audit_log").select(
        "log_id", "user_id", "action_type", "created_at"
    )
    batch_window = Window.partitionBy("user_id", "batch_number").orderBy("batch_index")
    return ordering.assign_batches(
        entries, ["user_id"], ["created_at", "log_id"], size, outputs
    ).select(
        "log_id",
        "user_id",
        "batch_number",
        "batch_index",
        "batch_size",
        first("action_type").over(batch_window).alias("first_action"),
        lag("action_type").over(batch_window).alias("previous_action"),
        "output_slot",
    )


@job
def switch_transform(spark: SparkSession, source: str) -> DataFrame:
    """Flag failed (including timed-out) and sensitive entries for review, and null the IP address of the rest."""
    status = col("status")
    cases = [
        Case(
            status == "timeout",
            {"status": lit("failure"), "timed_out": lit(True)},
            fall_through=True,
        ),
        Case(status == "failure", {"review": lit("failed")}),
        Case(col("action_type").isin("DELETE", "EXPORT"), {"review": lit("sensitive")}),
        Case(lit(True), {"ip_address": lit(None)}),
    ]
    entries = read_table(spark, source, "audit_log").selectExpr(
        "log_id",
        "action_type",
        "status",
        "ip_address",
        "false AS timed_out",
        "string(NULL) AS review",
    )
    return routing.switch_transform(entries, cases)
