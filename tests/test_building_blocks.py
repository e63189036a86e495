"""Tests for function and operator options that the built-in jobs do not exercise."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from scourline.functions import text
from scourline.operators.cleaning import with_struct_column, map_fields
from scourline.operators.routing import Case, Route, route, switch_transform
from scourline.operators.validation import (
    Constraints,
    ForeignKey,
    any_overflow,
    check_constraints,
)
from scourline.sources import paths, scratch
from tests.support import assert_rows_equal, create_dataframe, settings


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.title_case, "John Smith-jones"),
        (text.title_case_at_letters, "John Smith-Jones"),
        (text.capitalize, "JOHN Smith-Jones"),
    ],
)
def test_casing_styles(spark, function, expected):
    names_df = create_dataframe(
        spark, "name string", [("jOHN smith-jones",), ("",), (None,)]
    )
    assert_rows_equal(
        names_df.select(function(col("name"))), [(expected,), ("",), (None,)]
    )


def test_map_fields_uses_input_values_unless_in_sequence(spark):
    df = create_dataframe(spark, "a int, b int", [(1, 2)])
    swap_assignments = {"a": col("b"), "b": col("a")}
    assert_rows_equal(map_fields(df, swap_assignments), [(2, 1)])
    assert_rows_equal(
        map_fields(df, swap_assignments, drop=["a"], in_sequence=True), [(2,)]
    )


def test_struct_column_is_null_when_condition_is_false(spark):
    result_df = with_struct_column(
        create_dataframe(spark, "id int", [(0,), (1,)]),
        "extra",
        {"next": col("id") + 1},
        when=col("id") > 0,
    )
    assert_rows_equal(result_df, [(0, None), (1, {"next": 2})])


def test_non_terminal_route_is_skipped_after_terminal_match(spark):
    id_col = col("id")
    routes = [
        Route("zero", id_col == 0),
        Route("small", id_col < 2, keep_going=True),
        Route("odd", id_col % 2 == 1),
    ]
    assert_rows_equal(
        route(spark.range(4), routes),
        [(0, "zero"), (1, "small"), (1, "odd"), (3, "odd")],
    )


def test_switch_cases_fall_through_in_order(spark):
    id_col = col("id")
    cases = [
        Case(id_col == n, {"id": id_col * 10 + n + 1}, fall_through=n != 2)
        for n in range(4)
    ]
    assert_rows_equal(
        switch_transform(spark.range(5), cases), [(123,), (123,), (23,), (34,), (4,)]
    )


def test_precision_and_foreign_key_constraints_allow_nulls(spark):
    expected = [
        (1, Decimal("99.94"), ""),
        (5, Decimal("99.95"), "precision,parent"),
        (None, None, ""),
    ]
    constraints = Constraints(
        checks={"precision": any_overflow(price="decimal(3,1)")},
        references={"parent": ForeignKey("id", spark.range(2))},
    )
    assert_rows_equal(
        check_constraints(
            create_dataframe(spark, "id bigint, price decimal(6,2)", expected),
            constraints,
        ),
        expected,
    )


def test_composite_unique_key_is_violated_only_when_all_columns_match(spark):
    expected = [
        (1, "a", "key"),
        (1, "a", "key"),
        (1, "b", ""),
        (2, "a", ""),
        (3, None, ""),
        (3, None, ""),
    ]
    df = create_dataframe(spark, "id int, tag string", expected)
    assert_rows_equal(
        check_constraints(df, Constraints(unique={"key": ["id", "tag"]})), expected
    )


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )


def test_cached_dataframe_is_coalesced_and_unpersisted(spark):
    original_value = spark.conf.get(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    )
    with scratch.computed_once(
        spark.range(100).selectExpr("id % 50").distinct()
    ) as cached_df:
        assert len(scratch.stage(cached_df).inputFiles()) == 1
    assert not cached_df.is_cached
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == original_value
    )


def test_scratch_context_deletes_only_its_own_staged_data(spark):
    def exists_on_disk(staged_df):
        return paths.exists(spark, staged_df.inputFiles()[0])

    preexisting_df = scratch.stage(spark.range(1))
    with scratch.Scratch(spark) as outer:
        with scratch.Scratch(spark) as inner:
            intermediate_df = scratch.stage(preexisting_df)
            inner_result_df = inner.keep(intermediate_df)
            inner.release(preexisting_df)
        assert not exists_on_disk(intermediate_df)
        result_df = outer.keep(inner_result_df)
    assert not exists_on_disk(inner_result_df) and exists_on_disk(preexisting_df)
    assert_rows_equal(result_df, [(0,)])


def test_scratch_context_restores_session_config(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with scratch.Scratch(spark):
        assert (
            spark.conf.get(cleanup_key),
            spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"),
        ) == ("true", "8m")
    assert spark.conf.get(cleanup_key, None) is None
    with settings(spark, {cleanup_key: "false"}), scratch.Scratch(spark):
        assert spark.conf.get(cleanup_key) == "false"
