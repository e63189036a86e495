"""Verify that the assertion helpers detect mismatches, since the other tests would otherwise pass vacuously."""

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, create_dataframe


@pytest.mark.parametrize(
    "expected", [[(1, "a")], [(1, "a"), (2, "")], [(1, "a"), (2, None), (2, None)], []]
)
def test_assert_rows_equal_detects_row_mismatches(spark, expected):
    with pytest.raises(AssertionError):
        assert_rows_equal(
            create_dataframe(spark, "n int, s string", [(1, "a"), (2, None)]), expected
        )


@pytest.mark.parametrize(
    "sql", ["SELECT 2 AS n", "SELECT 1 AS m", "SELECT 1::BIGINT AS n"]
)
def test_assert_matches_sql_detects_value_and_schema_mismatches(
    spark, empty_source, sql
):
    with pytest.raises(AssertionError):
        assert_matches_sql(create_dataframe(spark, "n int", [(1,)]), empty_source, sql)
