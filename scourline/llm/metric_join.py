"""Exact set similarity self-join that relies on the Jaccard distance being a metric.

Pivots partition a region into Voronoi regions. By the triangle inequality, a set can match a set in another region
only if it lies in a window along their boundary, so only those sets are replicated, and each new region is joined
recursively (Jacox and Samet, 2008; Silva and Reed, 2012). Spark splits regions until they fit in one task, which
continues the recursion locally. A region that pivots fail to shrink falls back to prefix filtering on its members'
rarest elements or to tiled all-pairs comparison, whichever replicates less data. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from scourline.functions.columns import is_true
from scourline.llm.frames import Columns, to_list_array, map_groups
from scourline.llm.tiles import TILE_KEYS, assign_blocks, pair_blocks
from scourline.llm.words import HashIndex, mix64, sizes_to_offsets, concat_ranges
from scourline.operators.frames import union_all
from scourline.operators.graph import find_component_roots
from scourline.operators.joins import join_parent
from scourline.sources.scratch import Scratch

_SET_COLUMNS = ["id", "size", "elements", "centrality"]
_SPLIT_SCHEMA = """
    region string, id bigint, size bigint, elements array<bigint>, centrality double, linked_pivot bigint,
    parent_weight bigint"""
_LINKS_SCHEMA = "a bigint, b bigint"
# A region key is a path in which a slash precedes a pivot index and this marker precedes an element.
_ELEMENT_SPLIT_MARKER = "#"

_PIVOT_SAMPLES = 16
# Sets farther than this from every pivot form an outlier region. Also the minimum distance between pivots.
_PIVOT_RADIUS = 0.5
_FLOAT_TOLERANCE = 1e-9
# A region larger than this fraction of its parent is not split by pivots again, which bounds the recursion depth.
_MAX_SHRINK_RATIO = 0.8
_SMALL_SET_COUNT = 32
# Per-set overhead added to the element count, which keeps a task's pairwise matrix small even when sets are tiny.
_SET_WEIGHT = 512
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SetBatch:
    """A batch of sets in compressed sparse row (CSR) layout.

    Set ``i`` has ``sizes[i]`` elements. Those shared with any other set are ``elements[bounds[i]:bounds[i + 1]]``.
    """

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    elements: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> SetBatch:
        """Build a batch from a table with ``id``, ``size`` and ``elements`` columns."""
        offsets = sizes_to_offsets(pc.list_value_length(rows["elements"]).to_numpy())
        return cls(
            rows["id"].to_numpy(),
            rows["size"].to_numpy(),
            offsets,
            pc.list_flatten(rows["elements"]).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, rows: np.ndarray) -> SetBatch:
        """Return the sets at the given row indices."""
        counts = np.diff(self.bounds)[rows]
        return SetBatch(
            self.ids[rows],
            self.sizes[rows],
            sizes_to_offsets(counts),
            self.elements[concat_ranges(self.bounds[rows], counts)],
        )

    def overlaps(self, pivots: SetBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of each set with each of a small number of pivots."""
        intersection = np.empty((len(self), len(pivots)), np.int64)
        for pivot_idx, elements in enumerate(
            np.split(pivots.elements, pivots.bounds[1:-1])
        ):
            in_pivot = HashIndex(np.sort(elements)).find(self.elements) >= 0
            intersection[:, pivot_idx] = np.diff(
                sizes_to_offsets(in_pivot)[self.bounds]
            )
        intersection = np.where(
            self.ids[:, None] == pivots.ids, pivots.sizes, intersection
        )
        return intersection, self.sizes[:, None] + pivots.sizes - intersection

    def mutual_overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of all pairs of distinct sets, via an incidence matrix product."""
        _, columns, frequencies = np.unique(
            self.elements, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[columns] > 1
        rows = np.repeat(np.arange(len(self)), np.diff(self.bounds))[is_shared]
        chunk_ids, columns = np.divmod(
            (np.cumsum(frequencies > 1) - 1)[columns[is_shared]], _MATRIX_COLUMNS
        )
        intersection = np.zeros((len(self), len(self)), np.int32)
        for chunk_id in range(chunk_ids.max(initial=-1) + 1):
            incidence = np.zeros((len(self), _MATRIX_COLUMNS), np.float32)
            in_chunk = chunk_ids == chunk_id
            incidence[rows[in_chunk], columns[in_chunk]] = 1
            intersection += (incidence @ incidence.T).astype(np.int32)
        return intersection, self.sizes[:, None] + self.sizes - intersection


@dataclass(frozen=True)
class MetricJoin:
    """Links sets with Jaccard similarity of at least ``threshold``, using about ``task_weight`` elements per task."""

    threshold: Fraction
    task_weight: int = 2**20

    def rarest(self) -> Column:
        """Return a prefix of ``elements`` long enough to overlap the prefix of any matching set (prefix filtering)."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        min_overlap = expr(
            f"int((size * {numerator} + {denominator - 1}) div {denominator})"
        )
        return F.slice(
            "elements", 1, greatest(size("elements") - min_overlap + 1, lit(0))
        )

    def links(self, members: DataFrame, scratch: Scratch) -> DataFrame:
        """Return edges ``(a, b)`` with the same connected components as all matching pairs within each ``region``.

        Not every matching pair is listed. ``members`` must have ``region``, ``id``, ``size``, ``elements`` and
        ``centrality`` columns. ``elements`` holds the elements shared with any other set, in a consistent global
        order, ideally rarest first. A higher ``centrality`` indicates a better pivot.
        """
        in_core = isnotnull("linked_pivot")
        null_bigint = lit(None).cast("bigint")
        members, edge_dfs = (
            members.withColumns(
                {"linked_pivot": null_bigint, "parent_weight": null_bigint}
            ),
            [],
        )
        while True:
            large_regions = scratch.stage(self._large_regions(members, in_core))
            members_by_step = {
                step: join_parent(
                    members,
                    large_regions.filter(col("step") == step),
                    "region",
                    "inner",
                )
                for (step,) in large_regions.select("step").distinct().collect()
            }
            small_regions = (
                join_parent(members, large_regions, "region", "left_anti")
                if members_by_step
                else members
            )
            split_dfs = []
            edge_dfs.append(
                map_groups(small_regions, ["region"], self._join_in_task, _LINKS_SCHEMA)
            )
            if "tiles" in members_by_step:
                tiles = pair_blocks(assign_blocks(members_by_step["tiles"], in_core))
                edge_dfs.append(
                    map_groups(
                        tiles, ["region", *TILE_KEYS], self._join_in_task, _LINKS_SCHEMA
                    )
                )
            if "pivots" in members_by_step:
                split_dfs.append(self._split(members_by_step["pivots"]))
            if "elements" in members_by_step:
                postings = members_by_step["elements"].withColumn(
                    "element", explode(self.rarest())
                )
                updates = {
                    "region": concat_ws(_ELEMENT_SPLIT_MARKER, "region", "element"),
                    "parent_weight": null_bigint,
                }
                split_dfs.append(postings.withColumns(updates).select(members.columns))
            if not split_dfs:
                return reduce(DataFrame.union, edge_dfs)
            members = scratch.stage(union_all(split_dfs))
            edge_dfs.append(members.filter(in_core).select("linked_pivot", "id"))

    def _large_regions(self, members: DataFrame, in_core: Column) -> DataFrame:
        """Return the regions too large for one task, with their block counts and next partitioning ``step``."""
        weight = (size("elements") + _SET_WEIGHT).cast("bigint")

        def count_blocks(condition: Column) -> Column:
            return least(
                count_if(condition),
                ceil(F.sum(when(condition, weight)) * 2 / self.task_weight),
            )

        is_stalled = is_true(F.sum(weight) > F.max("parent_weight") * _MAX_SHRINK_RATIO)
        prefix_replication = F.sum(weight.cast("double") * size(self.rarest())) / F.sum(
            weight
        )
        use_prefix_filter = (prefix_replication < count_blocks(~in_core)) & ~col(
            "region"
        ).contains(_ELEMENT_SPLIT_MARKER)
        regions = members.groupBy("region").agg(
            F.sum(weight).alias("weight"),
            when(~is_stalled, "pivots")
            .when(use_prefix_filter, "elements")
            .otherwise("tiles")
            .alias("step"),
            count_blocks(~in_core).alias("outer_blocks"),
            count_blocks(in_core).alias("core_blocks"),
        )
        return regions.filter(col("weight") > self.task_weight)

    def _split(self, members: DataFrame) -> DataFrame:
        """Split each region by sampling a bounded number of pivots and replicating them to each block of members."""
        n_blocks = col("outer_blocks") + col("core_blocks")
        member_hash = xxhash64("id", "region")
        member = struct(*_SET_COLUMNS)
        # High-centrality pivots group their near-duplicates into a large core; random pivots cover other clusters.
        candidates = array(
            max_by(member, struct("centrality", "id")),
            min_by(member, struct(member_hash, "id")),
        )
        pivots = (
            members.groupBy(
                "region",
                "weight",
                n_blocks.alias("blocks"),
                pmod(member_hash, lit(_PIVOT_SAMPLES)),
            )
            .agg(candidates.alias("drawn"))
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
            .select(
                "region",
                "weight",
                "block",
                inline("drawn"),
                lit(True).alias("is_pivot"),
            )
        )
        block_members = members.select(
            "region", "weight", pmod(member_hash, n_blocks), *_SET_COLUMNS, lit(False)
        )
        return map_groups(
            pivots.union(block_members),
            ["region", "block"],
            self._split_block,
            _SPLIT_SCHEMA,
        )

    def _split_block(self, rows: pa.Table) -> Iterator[Columns]:
        candidates = rows.filter(rows["is_pivot"]).sort_by(
            [("centrality", "descending"), ("id", "ascending")]
        )
        members = rows.filter(pc.invert(rows["is_pivot"]))
        if not members:
            return
        sets = SetBatch.of(members)
        pivots = self._far_apart(SetBatch.of(candidates))
        membership, matches_pivot = self._voronoi(sets, pivots)
        for region_idx, pivot_id in enumerate([*pivots.ids, 0]):
            indices = np.flatnonzero(membership[:, region_idx])
            region_sets = sets.take(indices)
            yield {
                "region": [f"{rows['region'][0]}/{region_idx}"] * len(region_sets),
                "id": region_sets.ids,
                "size": region_sets.sizes,
                "elements": to_list_array(region_sets.bounds, region_sets.elements),
                "centrality": members["centrality"].to_numpy()[indices],
                "linked_pivot": pa.array(
                    np.full(len(region_sets), pivot_id),
                    mask=~matches_pivot[indices, region_idx],
                ),
                "parent_weight": [rows["weight"][0].as_py()] * len(region_sets),
            }

    def _join_in_task(self, rows: pa.Table) -> Iterator[Columns]:
        regions = [SetBatch.of(rows)]
        while regions:
            sets = regions.pop()
            if len(sets) > _SMALL_SET_COUNT:
                sample_indices = np.argsort(
                    mix64(sets.ids.astype(np.uint64) + len(sets))
                )[:_PIVOT_SAMPLES]
                membership, _ = self._voronoi(
                    sets, self._far_apart(sets.take(sample_indices))
                )
                if (membership.sum(axis=0) ** 2).sum() <= _MAX_SHRINK_RATIO * len(
                    sets
                ) ** 2:
                    regions += [
                        sets.take(np.flatnonzero(mask))
                        for mask in membership.T
                        if mask.sum() > 1
                    ]
                    continue
            roots = find_component_roots(
                len(sets),
                *np.nonzero(np.triu(self._similar(*sets.mutual_overlaps()), 1)),
            )
            is_non_root = roots != np.arange(len(sets))
            yield {"a": sets.ids[roots[is_non_root]], "b": sets.ids[is_non_root]}

    def _voronoi(
        self, sets: SetBatch, pivots: SetBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the regions each set belongs to and the pivots it matches. The last region has no pivot.

        If x is nearest to pivot i and a matching set is nearest to pivot j, then x is at most twice the join
        radius farther from j than from i. The distance to the last (outlier) region is constant, which halves its
        window. Sets only need to be replicated in one direction, to the region with the higher index.
        """
        intersection, union = sets.overlaps(pivots)
        distances = np.column_stack(
            [1 - intersection / union, np.full(len(sets), _PIVOT_RADIUS)]
        )
        windows = (
            float(1 - self.threshold) * np.append(np.full(len(pivots), 2), 1)
            + _FLOAT_TOLERANCE
        )
        in_window = distances - distances.min(axis=1, keepdims=True) <= windows
        membership = in_window & (
            np.arange(len(windows)) >= distances.argmin(axis=1, keepdims=True)
        )
        return membership, np.column_stack(
            [self._similar(intersection, union), np.zeros(len(sets), bool)]
        )

    def _similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * np.int64(self.threshold.denominator)
            >= union * self.threshold.numerator
        )

    @staticmethod
    def _far_apart(candidates: SetBatch) -> SetBatch:
        """Drop pivot candidates close to an already selected one, as their windows would cover each other's regions."""
        intersection, union = candidates.overlaps(candidates)
        selected: list[int] = []
        for i, distances in enumerate(1 - intersection / union):
            if (distances[selected] > _PIVOT_RADIUS).all():
                selected.append(i)
        return candidates.take(np.array(selected))
