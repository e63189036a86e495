"""Test that very long and very large values are processed correctly in reasonable time. All data is synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from scourline.functions.numbers import parse_money
from scourline.functions.text import strip_markup
from scourline.operators.templates import mine_templates
from scourline.plans.defects.scenarios import inject_orphans
from tests.support import assert_rows_equal, create_dataframe, write_source_tables

LONG_TEXT_LENGTH = 1_000_000


def test_parse_money_handles_million_digit_amounts(spark):
    cases = [
        ("1" * LONG_TEXT_LENGTH, None),
        ("1." + "5" * LONG_TEXT_LENGTH + "x", None),
        ("." + "5" * LONG_TEXT_LENGTH, None),
        ("0" * LONG_TEXT_LENGTH, Decimal("0")),
        ("-" + "0" * LONG_TEXT_LENGTH + "1.005", Decimal("-1.01")),
        ("$1.004" + "9" * LONG_TEXT_LENGTH, Decimal("1.00")),
    ]
    assert_rows_equal(
        create_dataframe(spark, "text string", cases).withColumn(
            "amount", parse_money(col("text"))
        ),
        cases,
    )


def test_strip_markup_preserves_unclosed_tags(spark):
    unclosed_tags = "<a" * LONG_TEXT_LENGTH
    titles_df = create_dataframe(spark, "title string", [(f"<b>x</b>{unclosed_tags}",)])
    assert_rows_equal(
        titles_df.select(strip_markup(col("title"))), [(f"x{unclosed_tags}",)]
    )


def test_repeated_long_line_yields_single_template(spark):
    line = " ".join(["tick", "tock"] * 50_000)
    logs_df = create_dataframe(
        spark,
        "app string, message string, ts timestamp_ntz",
        [("a", line, datetime(2025, 1, 1))] * 3,
    )
    assert_rows_equal(
        mine_templates(logs_df, "app", "message", "ts").select("template", "lines"),
        [(line, 3)],
    )


def test_orphan_keys_do_not_overflow_bigint(spark, tmp_path):
    max_bigint = 2**63 - 1
    source = write_source_tables(
        tmp_path,
        customer=[(max_bigint - 2,)],
        orders=[(order_key, 1) for order_key in range(100)],
    )
    orphans_df = inject_orphans(spark, source).filter("injected")
    assert_rows_equal(
        orphans_df.select("o_custkey").distinct(), [(max_bigint - 1,), (max_bigint,)]
    )
