"""Test that skew-aware operators match sequential reference implementations and actually split hot keys."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from scourline.operators import expiry
from scourline.operators.dedupe import deduplicate_by_key
from scourline.operators.expiry import OPERATIONS, apply_commands, throttle_by_ttl
from scourline.operators.graph import connected_components
from scourline.operators.joins import join_parent
from scourline.operators.ordering import forward_fill, add_group_position
from scourline.operators.skew import SLICE_COLUMN, find_hot_keys, assign_range_slices
from scourline.operators.uniqueness import insert_in_order
from scourline.sources.scratch import stage
from tests.brute_force import simulate_cache, find_connected_components
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    records,
)

START_TIME = datetime(2025, 6, 28)
TTL = timedelta(minutes=5)


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def skewed(spark):
    """Return a single-column DataFrame split evenly between key 0, null keys and unique keys."""
    return spark.range(3000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def generate_skewed_key(rng):
    return rng.choice([0, None, rng.randrange(40)])


def get_largest_partition_share(df):
    partition_sizes = Counter(
        row["task"]
        for row in records(df.select(spark_partition_id().alias("task"), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_keys_above_per_task_threshold_are_hot(spark, skewed, as_if_large):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert_rows_equal(
        skewed.filter(hot_keys.contain(["key"])).distinct(), [(0,), (None,)]
    )
    assert not find_hot_keys(skewed, ["key"], min_rows=5000)
    assert not find_hot_keys(spark.range(3000).selectExpr("id % 100 AS key"), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    parent_df = spark.range(100).selectExpr("int(id div 2) AS key", "id AS value")
    assert_rows_equal(
        join_parent(skewed, parent_df, "key", how),
        records(skewed.join(parent_df, "key", how)),
    )


def test_salting_distributes_duplicate_and_null_keys(spark, skewed, as_if_large):
    parent_df = spark.range(100).selectExpr("id AS key", "id AS value")
    assert get_largest_partition_share(skewed.join(parent_df, "key", "left")) > 1 / 3
    assert get_largest_partition_share(join_parent(skewed, parent_df, "key")) < 1 / 4


def test_duplicate_rows_are_distributed_across_slices(skewed, as_if_large):
    assert (
        assign_range_slices(skewed, ["key"])
        .filter("key = 0")
        .select(SLICE_COLUMN)
        .distinct()
        .count()
        > 1
    )


def test_deduplicate_by_key_drops_duplicates_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        deduplicate_by_key(skewed, ["key"], ["key"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_group_position_and_forward_fill_match_reference(spark, chance, at_any_size):
    rows = [
        (generate_skewed_key(chance), n, chance.choice([n] + [None] * 40))
        for n in range(600)
    ]
    group_sizes = Counter(key for key, _, _ in rows)
    positions = Counter()
    last_non_null = {}
    expected = []
    for key, n, value in rows:
        last_non_null[key] = last_non_null.get(key) if value is None else value
        expected.append(
            {
                "key": key,
                "n": n,
                "position": positions[key],
                "group_size": group_sizes[key],
                "latest": last_non_null[key],
            }
        )
        positions[key] += 1
    df = create_dataframe(
        spark, "key int, n int, value int", chance.sample(rows, len(rows))
    )
    assert_rows_equal(add_group_position(df, ["key"], ["n"]).drop("value"), expected)
    assert_rows_equal(
        forward_fill(df, ["key"], ["n"], col("value"), "latest").drop("value"), expected
    )


def test_connected_components_handles_chains_stars_and_cycles(
    spark, chance, at_any_size
):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, n) for n in range(1000, 1200)]
        + [(5000, 5001)] * 3
    )
    edges += [tuple(chance.sample(range(2000, 2200), 2)) for _ in range(120)]
    expected = [
        (node, min(members))
        for node, members in find_connected_components(edges).items()
    ]
    assert_rows_equal(
        connected_components(create_dataframe(spark, "a bigint, b bigint", edges)),
        expected,
    )


def test_insert_in_order_enforces_three_unique_constraints(spark, chance, at_any_size):
    rows = [
        (
            n,
            chance.randrange(150),
            chance.choice([0, chance.randrange(150)]),
            str(n // 2),
        )
        for n in range(300)
    ]
    inserted_values, expected = defaultdict(set), []
    for row in rows:
        conflicts = [
            column
            for column, value in zip("xyz", row[1:])
            if value in inserted_values[column]
        ]
        expected.append(
            (*row, f"duplicate_{conflicts[0]}" if conflicts else "accepted")
        )
        for column, value in zip("" if conflicts else "xyz", row[1:]):
            inserted_values[column].add(value)
    assert_rows_equal(
        insert_in_order(
            create_dataframe(spark, "n bigint, x int, y int, z string", rows),
            "n",
            list("xyz"),
        ),
        expected,
    )


def test_throttle_by_ttl_matches_reference(spark, chance, at_any_size):
    times = sorted(
        START_TIME + timedelta(seconds=10 * chance.randrange(120)) for _ in range(300)
    )
    rows = [(generate_skewed_key(chance), time, n) for n, time in enumerate(times)]
    expires_at, expected = {}, []
    for key, time, n in rows:
        if time >= expires_at.get(key, START_TIME):
            expires_at[key] = time + TTL
            expected.append((key, time, n))
    df = create_dataframe(
        spark,
        "key int, time timestamp_ntz, n int",
        chance.sample(rows * 2, len(rows) * 2),
    )
    assert_rows_equal(throttle_by_ttl(df, ["key"], "time", "n", TTL), expected)


def test_apply_commands_matches_simulated_ttl_cache(spark, chance, at_any_size):
    times = sorted(
        START_TIME + timedelta(seconds=20 * chance.randrange(90)) for _ in range(900)
    )
    keys = [
        chance.choice(["busy", "only adds", str(chance.randrange(25))]) for _ in times
    ]
    ops = [
        chance.choice(
            ["add", "get"] if key == "only adds" else [*OPERATIONS, "add", "get"]
        )
        for key in keys
    ]
    commands = [
        (time, key, op, f"value {n}")
        for n, (time, key, op) in enumerate(zip(times, keys, ops))
    ]
    rows = [(n, *command) for n, command in enumerate(commands)]
    df = create_dataframe(
        spark,
        "n int, time timestamp_ntz, key string, op string, value string",
        chance.sample(rows, len(rows)),
    )
    expected = [
        (*row, *outcome) for row, outcome in zip(rows, simulate_cache(commands, TTL))
    ]
    assert_rows_equal(apply_commands(df, "key", "time", "n", TTL), expected)


def test_week_of_adds_on_hot_key_needs_few_materializations(
    spark, chance, as_if_large, monkeypatch
):
    times = sorted(
        START_TIME + timedelta(seconds=chance.randrange(7 * 24 * 3600))
        for _ in range(10_000)
    )
    commands = [(time, "lock", "add", "mine") for time in times]
    rows = [(n, *command) for n, command in enumerate(commands)]
    staged_dfs = []
    monkeypatch.setattr(expiry, "stage", lambda df: staged_dfs.append(df) or stage(df))
    df = create_dataframe(
        spark, "n int, time timestamp_ntz, key string, op string, value string", rows
    )
    expected = [
        (*row, *outcome) for row, outcome in zip(rows, simulate_cache(commands, TTL))
    ]
    assert_rows_equal(apply_commands(df, "key", "time", "n", TTL), expected)
    assert sum("stored" in row for row in expected) > 1500 and len(staged_dfs) < 30
