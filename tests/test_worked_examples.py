"""Test jobs on small synthetic inputs against hand-computed expected results."""

import json
from datetime import datetime

from scourline.plans.diagnostics import structure
from scourline.plans.integrity import constraints, keys
from scourline.plans.logs import analysis
from scourline.plans.messages import fields
from tests.support import assert_rows_equal, write_source_tables

NOON = datetime(2025, 6, 28, 12)


def events(directory, field_name, values):
    messages = [
        (n, "events", None, NOON, None, json.dumps({field_name: value}))
        for n, value in enumerate(values)
    ]
    return write_source_tables(directory, queue_messages=messages * 2)


def test_timestamps_normalize_consistently_across_formats(spark, tmp_path):
    equivalent_times = [
        1738311150,
        1738311150000,
        "2025-01-31T13:42:30+05:30",
        "2025-01-31T08:12:30.000Z",
    ]
    equivalent_times.append("2025-01-31 08:12:30")
    invalid_times = [
        -1,
        10**13,
        1738311150.5,
        "1738311150",
        "2025-02-30T00:00:00Z",
        "2025-01-31T08:12:30",
        None,
    ]
    source = events(
        tmp_path, "time", [*equivalent_times, "2025-06-24T23:52:30Z", *invalid_times]
    )
    standard_time_row = (
        datetime(2025, 1, 31, 8, 12, 30),
        "2025-01-31T03:12:30-05:00",
        datetime(2025, 1, 31, 8, 15),
        datetime(2025, 2, 28, 8, 12, 30),
    )
    dst_row = (
        datetime(2025, 6, 24, 23, 52, 30),
        "2025-06-24T19:52:30-04:00",
        datetime(2025, 6, 25),
        datetime(2025, 7, 24, 23, 52, 30),
    )
    expected = (
        [standard_time_row] * len(equivalent_times)
        + [dst_row]
        + [[None] * 4] * len(invalid_times)
    )
    assert_rows_equal(
        fields.normalize_timestamps(spark, source),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_array_summary_aggregates_only_valid_items(spark, tmp_path):
    valid_items = [
        {"sku": "b", "qty": 5, "price": 2},
        *[{"sku": "B", "qty": 0.5, "price": -1}] * 2,
    ]
    invalid_items = [
        {"sku": "c", "qty": "1", "price": 1},
        {"sku": "d", "qty": 0, "price": 1},
        None,
        7,
    ]
    assert_rows_equal(
        fields.summarize_arrays(
            spark,
            events(tmp_path, "items", [valid_items + invalid_items, [], "no array"]),
        ),
        [
            (0, 7, 3, False, "B, b", 9.0, -1.0, 2.0, True),
            (1, 0, 0, True, "", 0.0, None, None, False),
        ],
    )


def test_duplicate_log_line_does_not_override_final_task_status(spark, tmp_path):
    format_line = (
        "<134>2025-06-28T12:0{}:00Z h cloudmgrd[1]: [Originator@6876 sub=Tasks opID=a1] [User ann] Clone on vm-1 ({}),"
        " TaskId=task-7"
    ).format
    log_lines = [
        format_line(2, "error"),
        format_line(2, "success"),
        format_line(0, "queued"),
        format_line(2, "error"),
    ]
    source = write_source_tables(
        tmp_path,
        device_logs=[(n, "syslog", NOON, text) for n, text in enumerate(log_lines)],
    )
    expected_row = (
        "task-7",
        "Clone",
        "vm-1",
        "success",
        3,
        1,
        NOON,
        NOON.replace(minute=2),
        120,
    )
    assert_rows_equal(analysis.cloud_task_outcomes(spark, source), [expected_row])


def test_parent_rejection_cascades_to_child_rows(spark, tmp_path):
    valid_row = {
        "customer_first_name": "",
        "customer_last_name": "b",
        "customer_email": "c",
        "order_date": NOON,
    }
    valid_row |= {
        "id": 1,
        "customer_id": 1,
        "order_id": 1,
        "product_id": 1,
        "product_name": "p",
        "quantity": 1,
    }
    rows = [
        valid_row,
        valid_row | {"id": 2, "customer_id": 2, "order_id": 2, "customer_email": None},
    ]
    rows += [
        valid_row | {"id": 3, "product_id": 2, "product_name": None},
        valid_row | {"id": 4, "quantity": None},
    ]
    assert_rows_equal(
        constraints.enforce_order_constraints(
            spark, write_source_tables(tmp_path, wide_orders=rows)
        ),
        [
            ("customers_normalized", 1, None, None, "accepted"),
            ("customers_normalized", 2, None, None, "not_null"),
            ("products_normalized", None, 1, None, "accepted"),
            ("products_normalized", None, 2, None, "not_null"),
            ("orders_normalized", 1, None, 1, "accepted"),
            ("orders_normalized", 2, None, 2, "missing_customer"),
            ("order_line_items", None, 1, 1, "accepted"),
            ("order_line_items", None, 1, 2, "missing_order"),
            ("order_line_items", None, 2, 1, "missing_product"),
            ("order_line_items", None, 1, 1, "not_null"),
        ],
    )


def test_junction_rows_require_accepted_article_and_unique_key(
    spark, tmp_path, destination
):
    rows = [
        (1, "b", "x", "red,Red", None, "9"),
        (1, "a", "x", f"red,{'é' * 51}"),
        (2, "c", None, "red"),
    ]
    outcomes_df = constraints.enforce_article_constraints(
        spark, write_source_tables(tmp_path, raw_articles=rows), destination
    )
    assert_rows_equal(
        outcomes_df.selectExpr(
            "article_id", "coalesce(title, tag, string(related_article_id))", "outcome"
        ),
        [
            (1, "a", "accepted"),
            (1, "b", "duplicate_key"),
            (2, "c", "not_null"),
            (1, "red", "accepted"),
            (1, "red", "duplicate_key"),
            (1, "Red", "accepted"),
            (1, "é" * 51, "too_long"),
            (2, "red", "missing_article"),
            (1, "9", "accepted"),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{destination}/clean/article_tags_accepted"),
        [(1, "red"), (1, "Red")],
    )


def test_trimmed_skus_are_deduplicated_keeping_first_complete_row(spark, tmp_path):
    items = [
        ("a ", "bolt", "c", None),
        (" a", "bolt", "c", "Acme"),
        ("a", "axe", None),
        ("a", "a" * 201, "c"),
    ]
    source = write_source_tables(
        tmp_path,
        raw_inventory=items,
        raw_transactions=[],
        raw_contacts=[],
        raw_subscribers=[],
    )
    assert_rows_equal(
        constraints.enforce_extract_constraints(spark, source).select(
            "product_name", "supplier", "outcome"
        ),
        [
            ("bolt", None, "duplicate_key"),
            ("bolt", "Acme", "accepted"),
            ("axe", None, "not_null"),
            ("a" * 201, None, "too_long"),
        ],
    )


def test_orphaned_foreign_keys_are_rejected_nulled_or_given_placeholders(
    spark, tmp_path
):
    ids = [(1, 1, 5), (2, 9, 6), (3, 9), (4, None, 6)]
    sales = [dict(zip(["sale_id", "customer_id", "product_id"], row)) for row in ids]
    source = write_source_tables(
        tmp_path,
        raw_sales=sales,
        raw_contacts=[(1,), (1,), ()],
        wide_orders=[{"product_id": 5}] * 2,
    )
    assert_rows_equal(
        keys.repair_orphans(spark, source),
        [
            ("sales_repaired", 1, 1, 5, False),
            ("sales_repaired", 2, 9, None, True),
            ("sales_repaired", 3, 9, None, False),
            ("sales_orphaned", 4, None, 6, False),
            ("placeholder_customers", None, 9, None, None),
        ],
    )


def test_functional_dependencies_are_scored_by_consistency_within_repeated_keys(
    spark, tmp_path
):
    order_lines = [
        (1, 1, "Oslo"),
        (1, 2, "Oslo"),
        (2, 1, "Rome"),
        (2, 2, None),
        (3, 3, "Bern"),
    ]
    rows = [
        dict(zip(["customer_id", "product_id", "customer_city"], line))
        for line in order_lines
    ]
    dependencies_df = structure.discover_dependencies(
        spark, write_source_tables(tmp_path, wide_orders=rows)
    )
    assert_rows_equal(
        dependencies_df.filter("column_name = 'customer_city'").drop("column_name"),
        [("customer_id", 2, 1, 0.5), ("product_id", 2, 0, 0.0)],
    )
