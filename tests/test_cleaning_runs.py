"""Tests for the cleaning jobs across databases and repeated runs."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from scourline.plans.cleaning import history, sql
from scourline.sources.tables import read_table
from scourline.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    records,
    write_source_tables,
)

FIRST = datetime(2025, 7, 1)
SECOND = datetime(2025, 7, 2, 3, 4, 5, 6)


def test_daily_runs_with_retry_record_each_reject_once_per_day(spark, source):
    dead_letters_df = history.keep_dead_letter_history(spark, source)
    assert_matches_sql(
        dead_letters_df.drop("reject_id"), source, sql.TWO_DAY_DEAD_LETTERS
    )
    assert (
        dead_letters_df.select("target_table", "reject_id").dropna().distinct().count()
        == dead_letters_df.count()
    )


def test_later_interrupted_and_retried_runs_preserve_earlier_dead_letters(
    spark, tmp_path, destination, monkeypatch
):
    future_sale = (1, "a", None, 1, None, date(2025, 7, 2))
    invalid_sale = (None, "b", Decimal(-1), -1)
    tables = {"raw_transactions": [(" 07",)], "raw_subscribers": []}
    source = write_source_tables(
        tmp_path / "old", raw_sales=[future_sale, invalid_sale, invalid_sale], **tables
    )
    first_run_rows = records(
        history.clean_keeping_dead_letters(spark, source, destination, FIRST)
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Warehouse,
            "store_all",
            lambda warehouse, *pending_writes: warehouse.store(pending_writes[1]),
        )
        history.clean_keeping_dead_letters(spark, source, destination, SECOND)
    history.clean_keeping_dead_letters(spark, source, destination, SECOND)
    assert spark.read.parquet(f"{destination}/clean/sales_validated").count() == 1
    updated_source = write_source_tables(tmp_path / "new", raw_sales=[], **tables)
    history.clean_keeping_dead_letters(spark, updated_source, destination, FIRST)

    assert_rows_equal(
        history.dead_letter_history(spark, destination, until=FIRST), first_run_rows
    )
    assert_rows_equal(
        history.dead_letter_history(spark, destination, since=SECOND).drop("reject_id"),
        [
            (
                "transactions_parse_failures",
                SECOND,
                " 07",
                "Failed to parse one or more fields",
                None,
            ),
            *[
                (
                    "sales_review_queue",
                    SECOND,
                    None,
                    "negative_price,negative_quantity",
                    "medium",
                )
            ]
            * 2,
        ],
    )
    # Corrupt the files of other runs and severities to verify that partition pruning skips them.
    for file in Path(destination, "rejected").rglob("*.parquet"):
        if not re.search("2025-07-01.*severity=low", str(file)):
            file.write_text("ruined")
    low_severity_df = history.dead_letter_history(
        spark, destination, until=FIRST, severity="low"
    )
    assert_rows_equal(
        low_severity_df.select("source_id", "reason"), [("1", "future_date")]
    )
