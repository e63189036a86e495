"""Split groups too large for one task into tiles (block pairs), so that any two members can still be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

TILE_KEYS = ["low_block", "high_block"]


def assign_blocks(members: DataFrame, in_core: Column) -> DataFrame:
    """Add a ``block`` column by hashing ``id`` into the group's ``outer_blocks``, or ``core_blocks`` if ``in_core``.

    Core blocks are numbered after the outer blocks. Core members are already known to belong to the same cluster,
    so they do not need to be compared with each other.
    """
    id_hash = xxhash64("id", lit("block"))
    core_block = col("outer_blocks") + pmod(id_hash, "core_blocks")
    return members.withColumn(
        "block", when(in_core, core_block).otherwise(pmod(id_hash, "outer_blocks"))
    )


def pair_blocks(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (``TILE_KEYS``) that includes its block, skipping core-core tiles.

    A group of near-duplicates is almost entirely core, so its tile count grows linearly rather than quadratically.
    """
    num_outer = col("outer_blocks")
    num_partners = when(
        col("block") < num_outer, num_outer + col("core_blocks")
    ).otherwise(num_outer)
    paired = members.filter(num_outer > 0).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return paired.withColumns(
        dict(zip(TILE_KEYS, (least("block", "partner"), greatest("block", "partner"))))
    )
