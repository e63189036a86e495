"""Near-duplicate vector detection using a flat proximity graph with robust pruning.

Each vector is assigned to several overlapping cluster shards. A graph is built per shard, and each vector's adjacency
lists are merged across its shards. Every vector is then queried with an expanding range search from the shard
medoids, and each match is verified in double precision. With finer shards, each vector is assigned to more of them so
that similar pairs still share one. An audit measures recall against brute force. If recall is too low, the search is
retried with a larger overlap and beam, and finally falls back to comparing all pairs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    forall,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scourline.llm import vector_graph
from scourline.llm.frames import (
    Columns,
    to_list_array,
    map_batches,
    map_groups,
    deduplicate_by_id,
    sum_over_partitions,
)
from scourline.llm.tiles import TILE_KEYS, assign_blocks, pair_blocks
from scourline.llm.vector_cells import NO_BALL, CellQuantizer, to_unit_vectors
from scourline.operators.graph import connected_components, find_component_roots
from scourline.operators.joins import join_parent
from scourline.session import get_shuffle_partitions
from scourline.sources.scratch import Scratch

_log = logging.getLogger(__name__)
_MAX_ATTEMPTS = 3
_ROW_BATCH_SIZE = 2048
_PROBE_BATCH_SIZE = 1024
_MAX_SAMPLE_SIZE = 16384
# The graph search runs in single precision, so its threshold is relaxed by this margin.
_SEARCH_MARGIN = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for the graph index and its recall audit.

    Each vector is assigned to at least ``overlap`` cells of about ``shard_size`` vectors. The overlap is increased
    until ``min_coverage`` of the pairs exactly at the threshold share a cell. Cells over twice ``shard_size`` are
    built in blocks. Each vector keeps ``degree`` neighbours per shard after pruning with ``alpha``, and ``beam`` is
    the search beam width. The cells are fitted on at most ``fit_sample`` vectors.

    The audit requires a recall of ``min_recall``. It compares about ``audit_sample`` vectors with all others, and
    keeps sampling until ``audit_linked`` of them have a true link. If it reaches ``audit_limit`` vectors first,
    the recall is unknown.
    """

    shard_size: int = 1024
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    fit_sample: int = 16384
    audit_sample: int = 1024
    min_recall: float = 0.95
    min_coverage: float = 0.99
    audit_linked: int = 256
    audit_limit: int = 2**17


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per vector, plus the overall ``audit_recall``.

    Two vectors are linked only if their cosine similarity is at least ``threshold``. ``n_links`` counts direct links.
    ``component_id`` is the lowest id in the connected component, and that vector is kept. Identical vectors are
    always linked. Recall covers only the links that required a search, and is null if they are too rare to measure.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Vectors of
    different lengths are not linked to each other. Rows with a null id have no links and are kept, with a null
    component. Rows that share an id are deduplicated to the vector that sorts first. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold lies above 0 and up to 1")
    input_df = df.select(
        col(id_col).cast("bigint").alias("vec_id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    is_valid = isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    rows = deduplicate_by_id(input_df, "vec_id", "vector").withColumn(
        "vector", when(is_valid, col("vector"))
    )

    with Scratch(df.sparkSession) as scratch:
        points = (
            rows.dropna()
            .groupBy("vector")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        points = scratch.stage(points)
        links_df, recall = _search_with_audit(points, threshold, settings, scratch)
        components = connected_components(
            links_df.select(explode("roots").alias("a"), col("id").alias("b"))
        )
        point_results = points.join(links_df, "id", "left").join(
            components.withColumnRenamed("node", "id"), "id", "left"
        )
        component_id = coalesce("component", "id", "vec_id")
        results = join_parent(rows, point_results.drop("roots"), "vector").select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
            lit(recall).cast("double").alias("audit_recall"),
        )
        return scratch.keep(results)


def _search_with_audit(
    points: DataFrame, threshold: float, settings: GraphSettings, scratch: Scratch
) -> tuple[DataFrame, float | None]:
    count, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return (
            points.select(
                "id", col("copies").alias("links"), array("id").alias("roots")
            ),
            1.0,
        )
    for _ in range(_MAX_ATTEMPTS):
        search, quantizer = _GraphSearch(threshold, settings, count, width).fit(points)
        assigned_df = scratch.stage(search.place(points, quantizer))
        links_df = scratch.stage(search.links(assigned_df, scratch))
        recall = search.audit(assigned_df, links_df)
        if recall is None:
            _log.warning(
                "The recall is unknown, as too few of the audited vectors have a link"
            )
        if recall is None or recall >= settings.min_recall:
            return links_df, recall
        _log.warning("The recall with %s is only %.3f", search.settings, recall)
        scratch.release(assigned_df, links_df)
        settings = replace(
            settings, overlap=2 * search.settings.overlap, beam=2 * settings.beam
        )
    _log.warning("Comparing all pairs of %d vectors", count)
    search, quantizer = _GraphSearch(
        threshold, settings, count, width, exhaustive=True
    ).fit(points)
    return (
        scratch.stage(
            search.links(scratch.stage(search.place(points, quantizer)), scratch)
        ),
        1.0,
    )


@dataclass(frozen=True)
class _GraphSearch:
    """Similarity search over ``count`` points. An ``exhaustive`` search is exact, with a single cell and no graph."""

    threshold: float
    settings: GraphSettings
    count: int
    width: int
    exhaustive: bool = False

    def fit(self, points: DataFrame) -> tuple[_GraphSearch, CellQuantizer]:
        """Return a copy of this search with enough overlap for similar pairs to share a cell, and its quantizer."""
        settings = self.settings
        overlap = self.settings.overlap
        train_sample, _ = self._read(
            self._sample(points, settings.fit_sample, "fit").toArrow()
        )
        validation_sample, _ = self._read(
            self._sample(points, settings.fit_sample, "trial").toArrow()
        )
        while True:
            num_cells = math.ceil(self.count * overlap / settings.shard_size)
            num_cells = num_cells if num_cells > overlap and not self.exhaustive else 1
            quantizer = CellQuantizer.fit(
                train_sample,
                num_cells,
                self.threshold,
                crowd_share=settings.shard_size / 2 / self.count,
            )
            # Once a point's cells hold as many points as the table, more overlap costs more than comparing all pairs.
            at_max_overlap = (
                self.exhaustive or overlap * settings.shard_size >= self.count
            )
            if (
                at_max_overlap
                or quantizer.coverage(validation_sample, overlap, self.threshold)
                >= settings.min_coverage
            ):
                return (
                    replace(self, settings=replace(settings, overlap=overlap)),
                    quantizer,
                )
            overlap += math.ceil(overlap / 3)

    def links(self, assigned_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each linked point's ``id``, its number of ``links`` and the ``roots`` it is connected to."""
        members = scratch.stage(self._deal(assigned_df, scratch))
        # Shards are small but expensive to process, so set the partition count to stop AQE coalescing them by size.
        num_partitions = get_shuffle_partitions(assigned_df.sparkSession)
        shard_keys = ["cell", "block"]
        tile_keys = ["cell", *TILE_KEYS]
        if not self.exhaustive:
            shards = members.repartition(num_partitions, *shard_keys)
            graphs = map_groups(
                shards, shard_keys, self._build, "id bigint, edges array<bigint>"
            )
            merged_edges = graphs.groupBy("id").agg(
                array_distinct(flatten(collect_list("edges"))).alias("edges")
            )
            members = members.join(
                merged_edges.withColumn("edges", sort_array("edges")), "id"
            )
        tiles = pair_blocks(members)
        tile_links = map_groups(
            tiles.repartition(num_partitions, *tile_keys),
            tile_keys,
            self._search,
            "id bigint, links bigint, root bigint",
        )

        ball_members = assigned_df.filter(col("ball") != NO_BALL).select(
            "id", "copies", "ball"
        )
        # Safe to broadcast: for each vector length, there are no more balls than sampled vectors.
        balls = broadcast(
            ball_members.groupBy("ball").agg(
                F.sum("copies").alias("crowd"), F.min("id").alias("root")
            )
        )
        ball_links = ball_members.join(balls, "ball").select(
            "id", col("crowd") - col("copies"), "root"
        )
        per_point = tile_links.union(ball_links).groupBy("id")
        return per_point.agg(
            F.sum("links").alias("links"), collect_set("root").alias("roots")
        )

    def audit(self, assigned_df: DataFrame, links_df: DataFrame) -> float | None:
        """Estimate recall separately for points inside and outside balls. Return the lower, or ``None`` if unknown.

        Links within a ball are never missed, so they do not reflect search quality and are excluded.
        """
        settings = self.settings
        in_ball = col("ball") != NO_BALL
        num_in_balls = assigned_df.filter(in_ball).count()
        recall, is_reliable = self._audit_among(
            ~in_ball,
            self.count - num_in_balls,
            settings.audit_limit,
            assigned_df,
            links_df,
        )
        recall = min(
            recall,
            self._audit_among(
                in_ball, num_in_balls, settings.audit_sample, assigned_df, links_df
            )[0],
        )
        return recall if is_reliable or recall < settings.min_recall else None

    def place(self, points: DataFrame, quantizer: CellQuantizer) -> DataFrame:
        """Add the ``cells`` and ``ball`` assignments for each point."""
        settings = self.settings
        model = points.sparkSession.sparkContext.broadcast(quantizer)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in _split_batches(batches):
                vectors, lengths = self._read(batch)
                cells = model.value.nearest(vectors, settings.overlap)
                yield {
                    **{name: batch[name] for name in batch.column_names},
                    "cells": to_list_array(
                        np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
                    ),
                    "ball": model.value.balls(vectors, lengths),
                }

        return map_batches(
            points,
            assign_cells,
            f"{points.schema.toDDL()}, cells array<bigint>, ball bigint",
        )

    def _audit_among(
        self,
        condition: Column,
        count: int,
        limit: int,
        assigned_df: DataFrame,
        links_df: DataFrame,
    ) -> tuple[float, bool]:
        """Return the lower of the micro- and macro-averaged recall for probes sampled where ``condition`` holds.

        Also return whether the estimate is reliable for all ``count`` points: either enough probes had a true link,
        or every point was probed.
        """
        bucket = pmod(xxhash64("id", lit("audit")), lit(count))
        link_counts = np.empty((2, 0))
        num_sampled = 0
        sample_size = max(self.settings.audit_sample, 1)
        while (
            num_sampled < min(count, limit)
            and link_counts.shape[1] < self.settings.audit_linked
        ):
            start = num_sampled
            num_sampled = min(num_sampled + sample_size, limit)
            probes = assigned_df.filter(
                condition & bucket.between(start, num_sampled - 1)
            ).join(links_df.drop("roots"), "id", "left")
            link_counts = np.hstack(
                [link_counts, self._tally(probes.toArrow(), assigned_df)]
            )
            sample_size = min(4 * sample_size, _MAX_SAMPLE_SIZE)
        found, expected = link_counts
        miss_rate = (
            max(1 - found.sum() / expected.sum(), 1 - (found / expected).mean())
            if len(expected)
            else 0
        )
        return (
            float(1 - miss_rate),
            num_sampled >= count or len(expected) >= self.settings.audit_linked,
        )

    def _tally(self, probes: pa.Table, assigned_df: DataFrame) -> np.ndarray:
        """Count the found and true links outside each probe's own ball, omitting probes with no such true link."""
        if not len(probes):
            return np.empty((2, 0))
        labels = (probes[name].to_numpy() for name in ("id", "ball"))
        broadcast_probes = assigned_df.sparkSession.sparkContext.broadcast(
            (*labels, *self._read(probes))
        )

        def count_links(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            probe_ids, probe_balls, probe_vectors, probe_lengths = (
                broadcast_probes.value
            )
            links = np.zeros((2, len(probe_ids)))
            for batch in _split_batches(batches):
                vectors, lengths = self._read(batch)
                ids, balls, copies = (
                    batch[name].to_numpy() for name in ("id", "ball", "copies")
                )
                for start in range(0, len(probe_ids), _PROBE_BATCH_SIZE):
                    is_similar = (
                        vectors @ probe_vectors[start : start + _PROBE_BATCH_SIZE].T
                        >= self.threshold
                    )
                    rows, probe_rows = np.divmod(
                        np.flatnonzero(is_similar), is_similar.shape[1]
                    )
                    probe_rows += start
                    weights = (
                        copies[rows]
                        * (lengths[rows] == probe_lengths[probe_rows])
                        * (ids[rows] != probe_ids[probe_rows])
                    )
                    same_ball = (balls[rows] == probe_balls[probe_rows]) & (
                        balls[rows] != NO_BALL
                    )
                    links += [
                        np.bincount(probe_rows, weights * mask, len(probe_ids))
                        for mask in (same_ball, ~same_ball)
                    ]
            return links

        within_ball, outside_ball = sum_over_partitions(
            assigned_df.drop("cells"), count_links, (2, len(probes))
        )
        broadcast_probes.unpersist()
        return np.array(
            [probes["links"].fill_null(0).to_numpy() - within_ball, outside_ball]
        )[:, outside_ball > 0]

    def _deal(self, assigned_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Explode to one row per point and ``cell``, and assign a ``block``. A cell's largest ball is its core."""
        members = assigned_df.withColumn("cell", explode("cells"))
        block_size = 2 * self.settings.shard_size
        ball_by_size = when(col("ball") != NO_BALL, struct("count", "ball"))
        cells = members.groupBy("cell", "ball").count().groupBy("cell")
        cells = cells.agg(
            F.sum("count").alias("size"), F.max(ball_by_size).alias("core")
        ).select(
            "cell",
            col("core.ball").alias("core_ball"),
            ceil((col("size") - zeroifnull("core.count")) / block_size).alias(
                "outer_blocks"
            ),
            ceil(zeroifnull("core.count") / self.settings.shard_size).alias(
                "core_blocks"
            ),
        )
        return assign_blocks(
            join_parent(members, scratch.stage(cells), "cell"),
            col("ball") == col("core_ball"),
        )

    def _build(self, shard: pa.Table) -> Iterator[Columns]:
        shard = shard.sort_by("id")
        settings = self.settings
        ids = shard["id"].to_numpy()
        vectors = self._read(shard)[0].astype(np.float32)
        graph = vector_graph.build_graph(
            vectors, settings.degree, settings.beam, settings.alpha
        )
        yield {
            "id": ids,
            "edges": to_list_array(
                np.arange(len(ids) + 1) * settings.degree, ids[graph].ravel()
            ),
        }

    def _search(self, tile: pa.Table) -> Iterator[Columns]:
        """Query a tile's two blocks against each other, or a single block against itself, and count verified links."""
        tile = tile.sort_by("id")
        ids, blocks, copies = (
            tile[name].to_numpy() for name in ("id", "block", "copies")
        )
        vectors, lengths = self._read(tile)
        vectors_f32 = vectors.astype(np.float32)
        search_threshold = self.threshold - _SEARCH_MARGIN
        graph = None if self.exhaustive else _build_local_graph(ids, tile["edges"])
        low, high = (tile[name][0].as_py() for name in TILE_KEYS)

        is_candidate = np.zeros((len(ids), len(ids)), bool)
        for query_block, target_block in {(low, high), (high, low)}:
            queries = np.flatnonzero(blocks == query_block)
            targets = np.flatnonzero(blocks == target_block)
            if self.exhaustive:
                is_candidate[np.ix_(queries, targets)] = (
                    vectors_f32[queries] @ vectors_f32[targets].T >= search_threshold
                )
            elif len(queries) and len(targets):
                medoid = np.full(
                    len(queries),
                    targets[vector_graph.find_medoid(vectors_f32[targets])],
                )
                entry_points = np.column_stack(
                    [medoid, queries] if low == high else [medoid]
                )
                in_range = vector_graph.range_search(
                    vectors_f32,
                    graph,
                    queries,
                    entry_points,
                    self.settings.beam,
                    search_threshold,
                )
                is_candidate[queries] = in_range & (blocks == target_block)

        a, b = np.nonzero(np.triu(is_candidate | is_candidate.T, 1))
        owned = _owned_pair_mask(tile, a, b) & (lengths[a] == lengths[b])
        a, b = a[owned], b[owned]
        verified = (
            vector_graph.cosine_similarities(vectors, a, b[:, None])[:, 0]
            >= self.threshold
        )
        a, b = a[verified], b[verified]
        links = (
            np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        ).astype(np.int64)
        yield {
            "id": ids[links > 0],
            "links": links[links > 0],
            "root": ids[find_component_roots(len(ids), a, b)][links > 0],
        }

    def _sample(self, points: DataFrame, size: int, salt: str) -> DataFrame:
        bucket = pmod(xxhash64("id", lit(salt)), lit(self.count))
        return points.filter(bucket < size).orderBy(bucket, "id").limit(size)

    def _read(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return (
            to_unit_vectors(rows["vector"], self.width),
            pc.list_value_length(rows["vector"]).to_numpy(),
        )


def _build_local_graph(ids: np.ndarray, edges: pa.ChunkedArray) -> np.ndarray:
    """Build the subgraph of the merged adjacency lists induced by ``ids``, which must be sorted."""
    sources = np.repeat(np.arange(len(ids)), pc.list_value_length(edges).to_numpy())
    target_ids = pc.list_flatten(edges).to_numpy()
    targets = np.searchsorted(ids, target_ids)
    is_present = ids.take(targets, mode="clip") == target_ids
    return vector_graph.build_adjacency(
        len(ids), sources[is_present], targets[is_present]
    )


def _owned_pair_mask(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs this tile counts: those that share neither a ball nor a lower-numbered cell."""
    balls = tile["ball"].to_numpy()
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    owned = (balls[a] != balls[b]) | (balls[a] == NO_BALL)
    for cells_a in cells.T:
        for cells_b in cells.T:
            owned &= (cells_a[a] != cells_b[b]) | (
                cells_a[a] >= tile["cell"][0].as_py()
            )
    return owned


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    )
