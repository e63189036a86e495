import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from scourline.llm import queries, sharding
from tests.support import (
    create_dataframe,
    get_physical_plan,
    records,
    settings,
    source_rows,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    actual = (
        create_dataframe(spark, "key bigint", zip(keys))
        .select("key", sharding.jump_hash(col("key"), shards))
        .collect()
    )
    assert dict(actual) == {key: reference_jump_hash(key, shards) for key in keys}


def test_adding_shard_moves_proportional_share_of_rows(spark):
    moved_rows = records(sharding.find_rows_to_move(spark.range(20_500), "id", 40, 41))
    assert {row["new_shard"] for row in moved_rows} == {40} and 400 < len(
        moved_rows
    ) < 600


def test_shard_documents_assigns_contiguous_slots_and_checksums_without_python_udfs(
    spark, corpus
):
    result_df = queries.shard_documents(spark, corpus)
    texts_by_id = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in source_rows(corpus, "documents")
    }
    slots_by_shard = defaultdict(list)
    for row in records(result_df):
        text = texts_by_id.pop(row["doc_id"])
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 16,
            zlib.crc32(text),
            "key",
        )
        assert row["grown_shard"] in (row["shard"], 40)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert not texts_by_id and set(slots_by_shard) <= set(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_round_trip_handles_null_keys_duplicate_keys_and_column_name_collisions(
    spark, destination
):
    rows = [(key, "old", "mine", 5) for key in ["a", "a", None, None, "b"]]
    sharded_df = sharding.assign_shards(
        create_dataframe(
            spark, "key string, slot string, _cell string, count int", rows
        ),
        "key",
        1,
    )
    sharding.write_shards(sharded_df, destination)
    written_rows = records(spark.read.parquet(destination))
    assert sorted(row["slot"] for row in written_rows) == [0, 1, 2, 3, 4]
    assert {(row["shard"], row["_cell"], row["count"]) for row in written_rows} == {
        (0, "mine", 5)
    }


@pytest.mark.parametrize("hot_key", [7, None])
def test_slot_assignment_spreads_skewed_key_across_tasks(spark, as_if_large, hot_key):
    rows = [(n, n if n % 3 else hot_key) for n in range(100, 3100)]
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        sharded_df = sharding.assign_shards(
            create_dataframe(spark, "id bigint, key bigint", rows), "key", 4
        )
        actual = records(
            sharded_df.withColumns(
                {"task": spark_partition_id(), "home": sharding.shard_for_key("key", 4)}
            )
        )
    assert sorted((row["id"], row["key"]) for row in actual) == rows
    assert all(row["shard"] == row["home"] for row in actual)
    shard_sizes = Counter(row["shard"] for row in actual)
    assert {(row["shard"], row["slot"]) for row in actual} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    assert max(Counter(row["task"] for row in actual).values()) < 500
