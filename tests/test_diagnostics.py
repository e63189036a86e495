from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from scourline.operators import sketches
from scourline.operators.discovery import infer_column_types
from scourline.plans.cleaning.sql import GRADED_SALES
from scourline.plans.diagnostics import estimates, findings, report, sql, structure
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    records,
    run_sql,
    settings,
    source_rows,
)


@pytest.fixture(params=["source", "larger_source", "empty_source"])
def any_source(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, any_source):
    tables = {
        name: source_rows(any_source, name) for name in ("audit_log", "wide_orders")
    }
    profile = records(estimates.approx_distinct_profile(spark, any_source))
    assert len(profile) == 44
    for row in profile:
        values = [record[row["column_name"]] for record in tables[row["table_name"]]]
        exact_count = len(set(values) - {None})
        assert (row["total_rows"], row["null_rows"]) == (
            len(values),
            values.count(None),
        )
        assert abs(row["distinct_estimate"] - exact_count) <= 0.05 * exact_count


def assert_frequent_values_accurate(reported_rows, values):
    counts = Counter(str(value) for value in values if value is not None)
    non_null_count = counts.total()
    frequent_values = {
        value for value, count in counts.items() if count >= 0.01 * non_null_count
    }
    assert frequent_values <= {row["raw_value"] for row in reported_rows}
    for row in reported_rows:
        assert row["filled_rows"] == non_null_count
        assert counts[row["raw_value"]] >= 0.005 * non_null_count
        assert (
            abs(row["estimated_count"] - counts[row["raw_value"]])
            <= 0.001 * non_null_count
        )


def test_frequent_values_are_complete_and_within_tolerance(spark, any_source):
    entries = source_rows(any_source, "audit_log")
    reported_rows = records(estimates.approx_frequent_values(spark, any_source))
    for column in ("user_id", "resource_id", "ip_address", "user_agent", "session_id"):
        column_rows = [row for row in reported_rows if row["column_name"] == column]
        assert_frequent_values_accurate(
            column_rows, [entry[column] for entry in entries]
        )


def test_frequent_values_are_accurate_when_sketches_exceed_capacity(spark):
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 203 = 0 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END AS value"
    )
    assert_frequent_values_accurate(
        records(sketches.approx_frequent_values(df, ["value"])),
        df.toArrow()[0].to_pylist(),
    )


def test_percentiles_are_input_values_within_rank_tolerance(spark, any_source):
    sales = run_sql(any_source, GRADED_SALES).to_pylist()
    profile = records(estimates.approx_range_profile(spark, any_source))
    assert len(profile) == 70
    for row in profile:
        population = [
            sale
            for sale in sales
            if row["population"] == "all" or sale["severity"] == "none"
        ]
        values = sorted(
            float(sale[row["column_name"]])
            for sale in population
            if sale[row["column_name"]] is not None
        )
        assert row["value_count"] == len(values)
        if not values:
            assert row["estimate"] is None
            continue
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        tolerance = 0.001 * len(values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["percent_point"] / 100
            <= max_rank + tolerance
        )


def test_percentiles_are_accurate_across_uneven_partitions(spark):
    df = spark.range(1, 10_001, numPartitions=7).union(
        spark.range(10_001, 1_000_001, numPartitions=3)
    )
    for row in records(sketches.approx_range_profile(df, ["id"], {"all": lit(True)})):
        assert row["value_count"] == 1_000_000
        assert abs(row["estimate"] - 10_000 * row["percent_point"]) <= 1000


def test_type_inference_tolerates_dirty_values(spark, larger_source):
    inferred_types = {
        row["column_name"]: row["suggested_type"]
        for row in records(structure.infer_column_types(spark, larger_source))
    }
    assert inferred_types == {
        **dict.fromkeys(
            ["transaction_id", "quantity", "customer_age", "account_id"], "integer"
        ),
        **dict.fromkeys(
            ["transaction_date", "start_date", "end_date", "registration_deadline"],
            "date",
        ),
        **{"amount": "decimal", "is_refund": "boolean", "event_name": "string"},
    }


def test_type_inference_counts_duplicates_and_ignores_blanks(spark):
    df = create_dataframe(
        spark,
        "a string, b string",
        [(text, None) for text in ("1", " 1\t", "20250102", "$1.5", "x", " ", None)],
    )
    assert_rows_equal(
        infer_column_types(df, ["a", "b"], 0.8),
        [("a", 5, 2, 1, 3, 4, "decimal"), ("b", 0, 0, 0, 0, 0, "string")],
    )


def test_diagnostic_reports_are_written_and_overwritten_on_rerun(
    spark, source, empty_source, destination
):
    report.diagnose_all(spark, empty_source, destination)
    names = {
        row["diagnostic"]
        for row in records(report.diagnose_all(spark, source, destination))
    }
    assert {path.name for path in Path(destination, "reports").iterdir()} == names | {
        "diagnostic_summary"
    }
    assert_matches_sql(
        spark.read.parquet(f"{destination}/reports/value_frequencies"),
        source,
        sql.VALUE_FREQUENCIES,
    )


def test_recent_activity_pushes_down_filters_and_prunes_columns(spark, source):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(findings.recent_activity(spark, source))
    assert "TakeOrderedAndProject" in plan
    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(action_type,LOGIN)",
            "EqualTo(status,success)",
            "GreaterThan(created_at",
        )
    )
    assert (
        "ReadSchema: struct<user_id:bigint,action_type:string,created_at:timestamp_ntz,status:string>"
        in plan
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_foreign_key_discovery_ranks_correct_parent_first(spark, data_dir, scale):
    top_candidates_df = structure.discover_foreign_keys(
        spark, str(data_dir / scale)
    ).filter("rank = 1")
    expected_foreign_keys = {
        "raw_transactions.account_id": "raw_users.user_id",
        "raw_sales.customer_id": "raw_contacts.contact_id",
        "raw_sales.product_id": "wide_orders.product_id",
        "audit_log.user_id": "raw_users.user_id",
    }
    assert_rows_equal(
        top_candidates_df.select("child", "parent"), expected_foreign_keys.items()
    )
