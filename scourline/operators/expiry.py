"""TTL-based operators: throttling repeated events and replaying commands against a key-value cache.

Both are inherently sequential, but neither sends all the rows of a hot key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_first,
    col,
    collect_set,
    element_at,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from scourline.functions.columns import is_true
from scourline.operators.frames import union_all
from scourline.operators.joins import join_parent
from scourline.operators.ordering import forward_fill
from scourline.operators.skew import find_hot_keys, get_max_task_rows
from scourline.sources.scratch import Scratch, stage

WRITE_OPERATIONS = ("set", "add")
OPERATIONS = (*WRITE_OPERATIONS, "get", "exists", "delete")


def throttle_by_ttl(
    df: DataFrame, keys: Sequence[str], time: str, sequence: str, ttl: timedelta
) -> DataFrame:
    """Keep the first row per key, then each row that arrives at least ``ttl`` after the last kept row.

    Returns the keys, ``time`` and the ``sequence`` tiebreaker. Keys whose exact row count fits in one task are
    handled by a fold over their sorted timestamps. Hot keys are distributed across all tasks using pointer jumping.
    """
    events_df = df.select(
        struct(*keys).alias("_key"), struct(time, sequence).alias("_moment")
    )
    hot_keys_df = (
        events_df.groupBy("_key")
        .count()
        .filter(col("count") > get_max_task_rows(df.sparkSession))
        .select("_key")
    )

    def append_if_ttl_elapsed(acc: Column, event: Column) -> Column:
        ttl_elapsed = event[time] >= element_at(acc, -1)[time] + lit(ttl)
        return when(ttl_elapsed, array_append(acc, event)).otherwise(acc)

    def throttle_by_fold(non_hot_df: DataFrame) -> DataFrame:
        grouped_df = non_hot_df.groupBy("_key").agg(
            sort_array(collect_set("_moment")).alias("_moments")
        )
        retained = aggregate(
            "_moments", F.slice("_moments", 1, 1), append_if_ttl_elapsed
        )
        return grouped_df.select("_key", explode(retained).alias("_moment"))

    if hot_keys_df.isEmpty():
        return throttle_by_fold(events_df).select("_key.*", "_moment.*")
    hot_keys_df = stage(hot_keys_df)
    throttled_hot_df = _traverse_by_pointer_jumping(
        join_parent(events_df, hot_keys_df, "_key", "left_semi"), time, ttl
    )
    return (
        throttle_by_fold(join_parent(events_df, hot_keys_df, "_key", "left_anti"))
        .union(throttled_hot_df)
        .select("_key.*", "_moment.*")
    )


def _traverse_by_pointer_jumping(
    events_df: DataFrame, time: str, ttl: timedelta
) -> DataFrame:
    """Link each timestamp to the first one at least ``ttl`` later, and follow the chain from each key's first event.

    Each iteration doubles both the pointer distance and the resolved prefix of the chain, so a chain of
    n retained rows takes log2(n) iterations.
    """
    timestamp = col("_at")
    node_keys = ["_key", "_at"]
    with Scratch(events_df.sparkSession) as scratch:
        nodes_df = events_df.groupBy("_key", col("_moment")[time].alias("_at")).agg(
            F.min("_moment").alias("_moment")
        )
        nodes_df = stage(nodes_df)
        expiries_df = nodes_df.select(
            "_key", (timestamp + lit(ttl)).alias("_at"), timestamp.alias("_from")
        )
        timeline_df = union_all([nodes_df.select(node_keys), expiries_df])
        reverse_order = [timestamp.desc(), asc_nulls_first("_from")]
        filled_df = forward_fill(
            timeline_df,
            ["_key"],
            reverse_order,
            when(isnull("_from"), timestamp),
            "_to",
        )
        pointers_df = stage(
            filled_df.selectExpr("_key", "_from AS _at", "_to").dropna(
                subset=["_at", "_to"]
            )
        )

        retained_df = stage(nodes_df.groupBy("_key").agg(F.min(timestamp).alias("_at")))
        while not pointers_df.isEmpty():
            previous_dfs, next_hop_df = (retained_df, pointers_df), pointers_df.toDF(
                "_key", "_to", "_beyond"
            )
            retained_df = stage(
                retained_df.union(
                    pointers_df.join(retained_df, node_keys, "left_semi").select(
                        "_key", "_to"
                    )
                )
            )
            two_hop_df = join_parent(pointers_df, next_hop_df, ["_key", "_to"], "inner")
            pointers_df = stage(two_hop_df.selectExpr(*node_keys, "_beyond AS _to"))
            scratch.release(*previous_dfs)
        return scratch.keep(
            nodes_df.join(retained_df, node_keys, "left_semi").select("_key", "_moment")
        )


def apply_commands(
    commands: DataFrame, key: str, time: str, sequence: str, ttl: timedelta
) -> DataFrame:
    """Replay commands with ``op`` and ``value`` columns against a cache whose entries expire ``ttl`` after a write.

    Adds ``outcome`` and, for a get, ``result_value``. ``sequence`` must be unique.

    Only adds depend on earlier outcomes. Sets and deletes split a key's history into independent segments.
    Within a segment, the successful adds are those spaced at least ``ttl`` apart after the initial set has
    expired. Once all writes are resolved, each read looks up the latest preceding write.
    """
    op, order_by = col("op"), [time, sequence]
    hot_keys = find_hot_keys(commands, [key])

    def is_live(write: Column) -> Column:
        return is_true((write["op"] != "delete") & (col(time) < write[time] + lit(ttl)))

    segment_start = when(op.isin("set", "delete"), struct(time, sequence, "op"))
    mutations_df = commands.filter(op.isin("set", "add", "delete")).select(
        key, time, sequence, "op"
    )
    segments_df = forward_fill(
        mutations_df, [key], order_by, segment_start, "_start", hot_keys
    )
    candidate_adds_df = segments_df.filter((op == "add") & ~is_live(col("_start")))
    stored_adds_df = throttle_by_ttl(
        candidate_adds_df, [key, "_start"], time, sequence, ttl
    )

    flagged_df = commands.join(
        stored_adds_df.select(sequence, lit(True).alias("_added")), sequence, "left"
    )
    is_stored = (op == "set") | is_true(col("_added"))
    write = when(is_stored | (op == "delete"), struct(time, "op", "value"))
    is_cache_hit = is_live(col("_entry"))
    outcome = (
        when(is_stored, "stored")
        .when(op == "add", "conflict")
        .when(op == "delete", "deleted")
        .when(is_cache_hit, "found")
        .otherwise("missing")
    )
    return forward_fill(flagged_df, [key], order_by, write, "_entry", hot_keys).select(
        *commands.columns,
        outcome.alias("outcome"),
        when((op == "get") & is_cache_hit, col("_entry.value")).alias("result_value"),
    )
