from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from scourline.sources.tables import SCHEMAS
from scourline.streaming import sql
from scourline.streaming.extract_streams import OrderNormalization, UniqueUsers
from scourline.streaming.log_streams import ErrorFilter, HourlyLogCounts
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    records,
    source_rows,
)

START_TIME = datetime(2025, 6, 28)


def run_with_crash_and_restart(job_class, spark, source, destination):
    """Fail the stream after its second micro-batch is written but before it is committed, then restart the job."""

    class CrashingJob(job_class):
        def store_batch(self, batch_df, batch_id):
            super().store_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        CrashingJob(spark, destination).replay(source)
    return job_class(spark, destination).replay(source)


def ingest_file(job, input_dir, rows):
    """Write the rows to a new Parquet file and run the job until all available input is processed."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(SCHEMAS[job.table], rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    job.follow(str(input_dir), availableNow=True).awaitTermination()


def test_each_user_key_is_emitted_exactly_once_after_crash_recovery(
    spark, source, destination
):
    output_rows = records(
        run_with_crash_and_restart(UniqueUsers, spark, source, destination)
    )
    users = {
        row["row_id"]: row | {"email_key": row["email"] and row["email"].lower()}
        for row in source_rows(source, "raw_users")
    }
    assert all(row == users[row["row_id"]] for row in output_rows)
    expected_keys = {(user["user_id"], user["email_key"]) for user in users.values()}
    assert Counter(
        (row["user_id"], row["email_key"]) for row in output_rows
    ) == Counter(expected_keys)


def test_each_entity_is_written_exactly_once_after_crash_recovery(
    spark, source, destination
):
    output_df = run_with_crash_and_restart(
        OrderNormalization, spark, source, destination
    )
    wide_orders = source_rows(source, "wide_orders")
    key_columns = {
        "customers_normalized": "customer_id",
        "products_normalized": "product_id",
        "orders_normalized": "order_id",
    }
    expected = [
        (table, entity_id, None if key == "customer_id" else line_count)
        for table, key in key_columns.items()
        for entity_id, line_count in Counter(
            row[key] for row in wide_orders if row[key] is not None
        ).items()
    ]
    assert_rows_equal(output_df.drop("source_id"), expected)
    valid_lineage = {
        (table, row[key], row["id"])
        for table, key in key_columns.items()
        for row in wide_orders
    }
    assert {
        (row["target_table"], row["entity_id"], row["source_id"])
        for row in records(output_df)
    } <= valid_lineage


def test_micro_batches_do_not_read_output_for_unrelated_days_or_entities(
    spark, tmp_path
):
    counts_job = HourlyLogCounts(spark, f"{tmp_path}/counts")
    orders_job = OrderNormalization(spark, f"{tmp_path}/orders")
    for index, day in enumerate([27, 28, 28]):
        ingest_file(
            counts_job,
            tmp_path / "lines",
            [(index, "syslog", START_TIME, f"<3>2025-06-{day}T00:00:00Z h a: x")],
        )
        ingest_file(orders_job, tmp_path / "wide", [{"id": index, "customer_id": day}])
        # Corrupt the first batch's partitions so that any attempt to read them fails.
        for partition_glob in (
            "counts/reports/*/day=2025-06-27",
            "orders/clean/*/batch_id=0",
        ):
            for file in tmp_path.glob(f"{partition_glob}/*.parquet"):
                file.write_text("ruined")
    assert_rows_equal(
        counts_job._stored().filter("day = '2025-06-28'").select("records"), [(2,)]
    )
    customers_df = spark.read.parquet(
        f"{tmp_path}/orders/clean/customers_normalized/batch_id=[12]"
    )
    assert_rows_equal(customers_df.select("customer_id", "source_id"), [(28, 1)])


def test_multi_file_table_is_streamed_in_place(spark, source, tmp_path, destination):
    spark.read.parquet(f"{source}/device_logs.parquet").repartition(7).write.parquet(
        f"{tmp_path}/device_logs.parquet"
    )
    for _ in range(2):
        assert_matches_sql(
            ErrorFilter(spark, destination).replay(str(tmp_path)),
            source,
            sql.ERROR_RECORDS,
        )
    stream_dir = tmp_path / "destination/streams/error_filter"
    assert [path.name for path in stream_dir.iterdir()] == ["checkpoint"]
    assert len(list(stream_dir.glob("checkpoint/commits/[0-9]*"))) >= 3
