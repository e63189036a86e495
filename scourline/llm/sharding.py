"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from scourline.llm.frames import unique_column_name
from scourline.operators.skew import find_hot_keys
from scourline.sources.scratch import checkpoint_eagerly

# Multiplier of the 64-bit linear congruential generator (LCG) used by jump hash.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 2**32 - 1
# A key jumps about ln(num_shards) times; the probability of exceeding this limit is below 1e-50 even for 2**31 shards.
_MAX_JUMPS = 128
# Approximate total cell count, plus as many again for hot keys. Bounds the size of the broadcast offset table.
_CELLS = 2**15
MAX_SHARDS = 2**20


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``, matching other jump hash implementations.

    When a shard is added, one in ``num_shards + 1`` keys moves to the new shard and the rest stay in place.
    """
    if not 1 <= num_shards < 2**31:
        raise ValueError(f"Cannot deal keys to {num_shards} shards")

    def make_state(high: Column, low: Column, shard: Column, done: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            done.alias("landed"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        target = floor(
            (state["shard"] + 1) * (lit(2.0**31) / (shiftright(high, 1) + 1))
        )
        next_state = make_state(
            high,
            low,
            when(target < num_shards, target).otherwise(state["shard"]),
            target >= num_shards,
        )
        return when(state["landed"], state).otherwise(next_state)

    key = key.cast("bigint")
    key_halves = shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS_MASK)
    initial_state = make_state(*key_halves, lit(0).cast("bigint"), lit(False))
    return aggregate(
        array_repeat(lit(0), min(num_shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous, zero-based row index within the shard.

    To avoid numbering a whole shard in one task, its keys are hashed into cells (sub-partitions). Each cell is
    numbered in key order and offset by the row count of the preceding cells, so for distinct keys the slots are a
    deterministic permutation of the shard.

    All rows are preserved. Rows with equal or null keys share a shard and get their slots in arbitrary order. Hot
    keys are split across several tasks and placed at the end of the shard. Empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are overwritten; all other columns pass through.
    """
    if num_shards > MAX_SHARDS:
        raise ValueError(f"At most {MAX_SHARDS} shards can be numbered")
    shard_col, cell_col, offset_col = (
        unique_column_name(df, prefix) for prefix in ("_shard", "_cell", "_first")
    )
    assigned = _with_cell(df, key, cell_col, math.ceil(_CELLS / num_shards)).withColumn(
        shard_col, shard_for_key(key, num_shards)
    )
    preceding_cells = (
        Window.partitionBy(shard_col)
        .orderBy(cell_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cell_sizes = assigned.groupBy(shard_col, cell_col).count()
    offsets = cell_sizes.select(
        shard_col,
        cell_col,
        coalesce(F.sum("count").over(preceding_cells), lit(0)).alias(offset_col),
    )
    index_in_cell = (
        row_number().over(Window.partitionBy(shard_col, cell_col).orderBy(key)) - 1
    )
    joined = assigned.join(broadcast(offsets), [shard_col, cell_col])
    return joined.withColumns(
        {"shard": col(shard_col), "slot": col(offset_col) + index_in_cell}
    ).drop(shard_col, cell_col, offset_col)


def find_rows_to_move(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that change shard on resharding, with their ``shard`` and ``new_shard``."""
    assigned = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        }
    )
    return assigned.filter("shard != new_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_cell(df: DataFrame, key: str, cell_col: str, num_cells: int) -> DataFrame:
    """Hash each key into one of its shard's ``num_cells`` cells, salting hot keys across additional cells."""
    hashed = df.withColumn(cell_col, pmod(F.hash(key), lit(num_cells)))
    if not (hot_keys := find_hot_keys(df, [key])):
        return hashed
    is_hot = hot_keys.contain([key])
    num_salts = min(hot_keys.tasks, math.ceil(_CELLS / len(hot_keys.hashes)))
    salted = df.filter(is_hot).withColumn(
        cell_col,
        num_cells + pmod(F.hash(monotonically_increasing_id()), lit(num_salts)),
    )
    # The salt is nondeterministic. Checkpoint so that counting, numbering and any retries see the same assignment.
    return hashed.filter(~is_hot).union(checkpoint_eagerly(salted))


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``value * _LCG_MULTIPLIER + 1`` modulo 2**64, using 32-bit halves because Spark raises on overflow."""
    high_factor, low_factor = divmod(_LCG_MULTIPLIER + 2**31, 2**32)
    low_factor -= 2**31
    low_product = low * low_factor + 1
    cross_terms = (high * low_factor).bitwiseAND(_LOW_32_BITS_MASK) + (
        low * high_factor
    ).bitwiseAND(_LOW_32_BITS_MASK)
    return (shiftright(low_product, 32) + cross_terms).bitwiseAND(
        _LOW_32_BITS_MASK
    ), low_product.bitwiseAND(_LOW_32_BITS_MASK)
