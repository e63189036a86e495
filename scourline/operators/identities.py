"""Identity resolution and fuzzy matching of records that refer to the same person."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scourline.functions.columns import all_of
from scourline.functions.text import typo_signatures
from scourline.operators.graph import connected_components, build_shared_value_edges
from scourline.operators.joins import join_parent
from scourline.sources.scratch import Scratch, stage


def resolve_identities(
    df: DataFrame, row_id: str, account_col: str, link_key: Column
) -> DataFrame:
    """Group rows that share an ``account_col`` or ``link_key`` value, directly or transitively.

    Returns each row's ``identity_id`` (the minimum ``row_id`` in the group), ``identity_rows`` and
    ``identity_accounts``. Nulls never match. The rows of an account are merged in a single aggregation,
    so the graph only contains edges between different accounts.
    """
    rows = df.select(row_id, account_col, link_key.alias("_link"))
    first_rows = (
        rows.filter(isnotnull(account_col))
        .groupBy(account_col)
        .agg(F.min(row_id).alias("_first"))
    )
    row_nodes = join_parent(rows, first_rows, account_col).select(
        row_id,
        "_link",
        coalesce("_first", row_id).alias("node"),
        (col("_first") == col(row_id)).alias("_opens_account"),
    )
    with Scratch(df.sparkSession) as scratch:
        row_nodes = stage(row_nodes)
        components = connected_components(
            build_shared_value_edges(row_nodes.select("node", "_link"), "node", "_link")
        )
        identity_id = coalesce("component", "node").alias("identity_id")
        members = scratch.keep(
            join_parent(row_nodes, components, "node").select(
                row_id, identity_id, "_opens_account"
            )
        )
    sizes = members.groupBy("identity_id").agg(
        count("*").alias("identity_rows"),
        count_if("_opens_account").alias("identity_accounts"),
    )
    return join_parent(members, sizes, "identity_id", "inner").select(
        row_id, *sizes.columns
    )


@dataclass(frozen=True)
class MatchRule:
    """A rule requiring an exact match on all ``same`` values and a fuzzy match on ``similar``.

    Two strings are a fuzzy match if deleting at most one character from each makes them equal. Nulls never match.
    """

    same: Sequence[Column]
    similar: Column


def match_similar(
    df: DataFrame, record_id: str, rules: Mapping[str, MatchRule]
) -> DataFrame:
    """Cluster the records that match under any rule, directly or transitively.

    Returns one row per matched ``record_id``, with its ``cluster_id`` (the minimum id in the cluster),
    ``cluster_size`` and the rule names in ``matched_by``. Candidate pairs are never enumerated or capped:
    matching records share a signature, and each is linked only to the minimum id with that signature.
    """
    blocking_entries = array(
        *(
            when(
                all_of(value.isNotNull() for value in [*rule.same, rule.similar]),
                struct(
                    lit(name).alias("rule"),
                    xxhash64(lit(name), *rule.same).alias("block"),
                    rule.similar.alias("text"),
                ),
            )
            for name, rule in rules.items()
        )
    )
    blocked = df.select(record_id, inline(blocking_entries)).dropna(
        subset=[record_id, "block"]
    )
    # Most blocks contain a single record; filtering them out avoids generating nearly all signatures.
    shared_blocks = (
        blocked.groupBy("block")
        .agg((F.min(record_id) < F.max(record_id)).alias("is_shared"))
        .filter("is_shared")
    )
    candidates = stage(
        join_parent(blocked, shared_blocks.select("block"), "block", "left_semi")
    )
    signatures = candidates.withColumn(
        "variant", explode(typo_signatures(col("text")))
    ).drop("text")
    edges = stage(
        build_shared_value_edges(signatures, record_id, "block", "variant").distinct()
    )

    clusters = connected_components(edges).toDF(record_id, "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    matched_rules = (
        edges.select(explode(array("a", "b")).alias(record_id), "rule")
        .groupBy(record_id)
        .agg(array_join(sort_array(collect_set("rule")), ",").alias("matched_by"))
    )
    clusters_with_size = join_parent(clusters, sizes, "cluster_id", "inner")
    return clusters_with_size.join(matched_rules, record_id).select(
        record_id, "cluster_id", "cluster_size", "matched_by"
    )
