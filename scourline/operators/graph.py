"""Grouping rows that are linked through chains of any length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from scourline.operators.joins import join_parent
from scourline.operators.skew import get_max_task_rows
from scourline.sources.scratch import Scratch, stage
from scourline.sources.shipping import ship_package


def build_shared_value_edges(df: DataFrame, node: str, *value: str) -> DataFrame:
    """Edges ``(a, b)`` that connect all nodes with the same non-null value, with the rows' other columns.

    Each node ``b`` is linked only to the value's lowest node ``a``: n - 1 edges rather than all pairs.
    """
    holders = df.dropna(subset=value)
    extremes = holders.groupBy(*value).agg(
        F.min(node).alias("a"), F.max(node).alias("_last")
    )
    # Few values are shared as a rule; once stored, their size is known and may spare the join a shuffle.
    hubs = stage(extremes.filter("a < _last").drop("_last"))
    return (
        join_parent(holders, hubs, value, "inner")
        .withColumnRenamed(node, "b")
        .filter("a < b")
        .drop(*value)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """For each ``node`` on an edge ``(a, b)`` between two ``bigint`` nodes, its ``component``: the lowest one.

    In each pass every task unites the nodes on its own share of the edges, and the graph is contracted along
    those groups, until no two tasks disagree about a node. From the second pass on a group's leader is chosen
    pseudo-randomly, which shrinks any graph, even one long chain, by a constant factor per pass (randomised
    contraction; Boegeholz, Brand and Todor, 2020).
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(_distinct_edges(edges))
        merges = []
        while True:
            leaders = scratch.stage(_select_representatives(edges, seed=len(merges)))
            merges.append(leaders.drop("disputed"))
            if leaders.filter("disputed").isEmpty():
                break
            contracted = scratch.stage(
                _distinct_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
            )
            scratch.release(edges)
            edges = contracted

        labels = merges.pop()
        if merges:
            for leaders in reversed(merges):
                labels = scratch.stage(_relabel(leaders, "label", labels))
            lowest = (
                labels.groupBy("label")
                .agg(F.min("node").alias("lowest"))
                .toDF("node", "label")
            )
            labels = _relabel(labels, "label", lowest)
        return scratch.keep(labels.select("node", col("label").alias("component")))


def find_component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union-find on arrays: for each of ``size`` nodes, the lowest one that the edges ``(a, b)`` link it to."""
    root = np.arange(size)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        apart = root[a] != root[b]
        a, b = root[a[apart]], root[b[apart]]
    return root


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """For each node the first in rank of all that a task united it with, and whether the tasks disagreed."""
    limit = get_max_task_rows(edges.sparkSession)
    # Multiplying by an odd number permutes the 64-bit integers, so ranks never tie.
    scramble = np.random.default_rng(seed).integers(2**62, 2**63) | 1 if seed else 1

    def unite(share: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.concatenate(
            [batch[end].to_numpy() for end in "ab" for batch in share]
        )
        ranks, first, numbers = np.unique(
            ends * scramble, return_index=True, return_inverse=True
        )
        leader = find_component_roots(len(ranks), *numbers.reshape(2, -1))
        nodes = ends[first]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[leader], "rank": ranks[leader]}
        )

    def unite_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = []
        for piece in (
            batch.slice(start, limit)
            for batch in batches
            for start in range(0, len(batch), limit)
        ):
            if sum(map(len, share)) + len(piece) > limit:
                yield unite(share)
                share = []
            share.append(piece)
        if share:
            yield unite(share)

    ship_package(edges.sparkSession)
    proposals = edges.mapInArrow(
        unite_shares, "node bigint, leader bigint, rank bigint"
    )
    disputed = F.min("rank") != F.max("rank")
    return proposals.groupBy("node").agg(
        min_by("leader", "rank").alias("label"), disputed.alias("disputed")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    replacements = labels.select(col("node").alias(column), col("label").alias("_new"))
    return (
        join_parent(df, replacements, column)
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )
