"""Streaming jobs that clean database extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lower, struct
from pyspark.sql.streaming import DataStreamWriter

from scourline.operators.entities import entity_copies
from scourline.operators.frames import union_with_source_tag, union_all
from scourline.plans import current_run_time, job
from scourline.plans.cleaning.orders import CUSTOMERS, ENTITIES, LINE_ITEMS, line_items
from scourline.plans.cleaning.sales import grade_sales, sales_tables, split_sales
from scourline.plans.cleaning.users import UNIQUE
from scourline.sources.scratch import computed_once
from scourline.sources.tables import empty_table, with_source_row
from scourline.sources.warehouse import CLEAN, Table
from scourline.streaming.base import StreamJob
from scourline.streaming.outputs import append_batch, read_batches
from scourline.streaming.stateful import deduplicate_stream


class SalesValidation(StreamJob):
    """Validates incoming sales and routes them to the clean table or a review queue."""

    name = "sales_validation"
    table = "raw_sales"

    def __init__(
        self,
        spark: SparkSession,
        destination: str | None = None,
        run_time: datetime | None = None,
    ):
        super().__init__(spark, destination)
        self.run_time = run_time or current_run_time()

    def admit(self, scan: DataFrame) -> DataFrame:
        return with_source_row(scan)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return grade_sales(stream, self.run_time).writeStream.foreachBatch(
            self.store_batch
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, dead_letter_df = split_sales(batch_df, self.run_time)
        with computed_once(dead_letter_df):
            append_batch(
                self.warehouse, batch_id, *sales_tables(valid_df, dead_letter_df)
            )

    def result(self) -> DataFrame:
        empty_df = grade_sales(
            self.admit(empty_table(self.spark, self.table)), self.run_time
        )
        tables = sales_tables(*split_sales(empty_df, self.run_time))
        stored_dfs = {
            table.name: read_batches(
                self.warehouse, table.zone, table.name, table.rows.schema
            )
            for table in tables
        }
        routed_df = union_with_source_tag(stored_dfs, "destination").select(
            "destination", "sale_id", "validation_errors", "severity"
        )
        return routed_df.fillna({"validation_errors": "", "severity": "none"})


class UniqueUsers(StreamJob):
    """Deduplicates users by user ID and lowercased email, keeping the first to arrive. State never expires."""

    name = "unique_users"
    table = "raw_users"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._new_users(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(self.warehouse, batch_id, Table(CLEAN, UNIQUE, batch_df))

    def result(self) -> DataFrame:
        schema = self._new_users(empty_table(self.spark, self.table)).schema
        return read_batches(self.warehouse, CLEAN, UNIQUE, schema)

    def _new_users(self, users: DataFrame) -> DataFrame:
        return deduplicate_stream(
            users.withColumn("email_key", lower("email")), ["user_id", "email_key"]
        )


class OrderNormalization(StreamJob):
    """Normalizes incoming wide rows by inserting new customers, products and orders, then their line items.

    The state store tracks the entity keys already seen, so a micro-batch never reads earlier output.
    """

    name = "order_normalization"
    table = "wide_orders"

    def admit(self, scan: DataFrame) -> DataFrame:
        return with_source_row(scan)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Multiplex all four tables into one stream, with each row in a struct column named after its table.
        entity_dfs = {
            name: self._entities(stream, name).select(
                col(entity.key).alias("key"), struct("*").alias(name)
            )
            for name, entity in ENTITIES.items()
        }
        new_entities_df = deduplicate_stream(
            union_with_source_tag(entity_dfs, "target_table"), ["target_table", "key"]
        )
        items_df = line_items(stream).select(struct("*").alias(LINE_ITEMS))
        return (
            union_all([new_entities_df, items_df])
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            for table_names in (ENTITIES, [LINE_ITEMS]):
                tables = (
                    Table(
                        CLEAN,
                        name,
                        batch_df.filter(isnotnull(name)).select(f"{name}.*"),
                    )
                    for name in table_names
                )
                append_batch(self.warehouse, batch_id, *tables)

    def result(self) -> DataFrame:
        """Return each stored entity with its source row ID and, for products and orders, its line item count."""
        empty_df = self.admit(empty_table(self.spark, self.table))
        items_df = read_batches(
            self.warehouse, CLEAN, LINE_ITEMS, line_items(empty_df).schema
        )
        summaries = {}
        for name, entity in ENTITIES.items():
            stored_df = read_batches(
                self.warehouse, CLEAN, name, self._entities(empty_df, name).schema
            )
            summary_df = stored_df.select(entity.key, "source_id")
            if name != CUSTOMERS:
                item_counts = items_df.groupBy(entity.key).agg(
                    count("*").alias("line_items")
                )
                summary_df = summary_df.join(item_counts, entity.key, "left").fillna(
                    {"line_items": 0}
                )
            summaries[name] = summary_df.withColumnRenamed(entity.key, "entity_id")
        return union_with_source_tag(summaries, "target_table")

    def _entities(self, wide_df: DataFrame, name: str) -> DataFrame:
        return entity_copies(
            wide_df, ENTITIES[name], keep=[col("id").alias("source_id")]
        )


@job
def stream_validate_sales(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Validate a stream of sales and return each sale's destination table, validation errors and severity."""
    return SalesValidation(spark, destination, run_time).replay(source)


@job
def stream_unique_users(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate a stream of users, preserving deduplication state across restarts."""
    return UniqueUsers(spark, destination).replay(source)


@job
def stream_normalize_orders(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Incrementally load the four normalized order tables from a stream of wide rows and return a summary."""
    return OrderNormalization(spark, destination).replay(source)
