"""A flat proximity graph over one shard of unit vectors (Vamana; Subramanya et al., 2019).

A graph is stored as a matrix whose row ``i`` lists the neighbors of point ``i``, padded with ``i`` itself. All
searches in a shard run in lockstep, so each step is a single vectorized operation.
"""

from __future__ import annotations

import numpy as np

from scourline.llm.words import concat_ranges

# Number of gathered vector components to hold in memory at a time.
_COMPONENTS_PER_CHUNK = 2**19


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point nearest to the mean direction."""
    return int((points @ points.mean(axis=0)).argmax())


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Refine a random graph in two passes: search for each point from the medoid, prune and add reverse edges."""
    node_ids = np.arange(len(points))
    graph = np.random.default_rng(len(points)).integers(
        len(points), size=(len(points), degree)
    )
    entry_points = np.column_stack(
        [np.full(len(points), find_medoid(points)), node_ids]
    )
    for _ in range(2):
        candidates, _ = greedy_search(points, graph, node_ids, entry_points, beam_width)
        graph = robust_prune(points, np.hstack([candidates, graph]), degree, alpha)
        reverse_edges = build_adjacency(
            len(points), graph.ravel(), np.repeat(node_ids, degree)
        )[:, : 2 * degree]
        graph = robust_prune(points, np.hstack([graph, reverse_edges]), degree, alpha)
    return graph


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select each point's neighbors nearest first, skipping any that is ``alpha`` times closer to a selected one."""
    graph = np.empty((len(points), degree), np.int64)
    for node_ids in _chunk_row_indices(
        len(points), candidates.shape[1] * max(points.shape[1], candidates.shape[1])
    ):
        # For unit vectors, the squared Euclidean distance is twice the cosine distance.
        distances = 1 - cosine_similarities(points, node_ids, candidates[node_ids])
        order = np.argsort(distances, axis=1)
        nearest = np.take_along_axis(candidates[node_ids], order, 1)
        distances = np.take_along_axis(distances, order, 1)
        vectors = points[nearest]
        occludes = (
            alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
            <= distances[:, None, :]
        )
        occludes |= nearest[:, :, None] == nearest[:, None, :]
        selected = nearest != node_ids[:, None]
        for rank in range(nearest.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & selected[:, rank, None]
            )
        top_ranks = np.argsort(~selected, axis=1, kind="stable")[:, :degree]
        graph[node_ids] = np.take_along_axis(
            np.where(selected, nearest, node_ids[:, None]), top_ranks, 1
        )
    return graph


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest points found for each query, along with their cosine similarities.

    Each search starts from its entry points and expands the best unexpanded point in its beam until none remain.
    """
    visited = np.zeros((len(queries), len(points)), bool)
    beam = np.repeat(queries[:, None], beam_width, axis=1)
    scores = np.full((len(queries), beam_width), -np.inf, np.float32)
    unexpanded = np.zeros(beam.shape, bool)
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        merged = np.hstack(
            [
                scores[active],
                np.where(
                    is_new,
                    cosine_similarities(points, queries[active], candidates),
                    -np.inf,
                ),
            ]
        )
        top = (
            np.argsort(-merged, axis=1)[:, :beam_width]
            + np.arange(0, merged.size, merged.shape[1])[:, None]
        )
        scores[active] = merged.take(top)
        beam[active] = np.hstack([beam[active], candidates]).take(top)
        unexpanded[active] = np.hstack([unexpanded[active], is_new]).take(top)
        active = active[unexpanded[active].any(axis=1)]
        to_expand = unexpanded[active].argmax(axis=1)
        unexpanded[active, to_expand] = False
        candidates = graph[beam[active, to_expand]]
    return beam, scores


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the points found for each query with a cosine similarity of at least ``threshold``.

    After the greedy search, in-range points are expanded breadth-first along both incoming and outgoing edges, so
    the result is not limited by the beam width.
    """
    beam, scores = greedy_search(points, graph, queries, entry_points, beam_width)
    in_range = np.zeros((len(queries), len(points)), bool)
    rows, ranks = np.nonzero((scores >= threshold) & (beam != queries[:, None]))
    in_range[rows, beam[rows, ranks]] = True
    adjacency = np.zeros((len(points), len(points)), np.float32)
    adjacency[np.arange(len(points))[:, None], graph] = adjacency[
        graph, np.arange(len(points))[:, None]
    ] = 1
    visited = in_range.copy()
    frontier = in_range.copy()
    while len(active := np.flatnonzero(frontier.any(axis=1))):
        rows, neighbors = np.nonzero(
            (frontier[active].astype(np.float32) @ adjacency > 0) & ~visited[active]
        )
        rows = active[rows]
        visited[rows, neighbors], frontier[:] = True, False
        frontier[rows, neighbors] = (
            cosine_similarities(points, queries[rows], neighbors[:, None])[:, 0]
            >= threshold
        )
        in_range |= frontier
    return in_range


def build_adjacency(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build the padded neighbor matrix for ``num_nodes`` points from an edge list."""
    order = np.argsort(sources, kind="stable")
    order = order[sources[order] != targets[order]]
    degrees = np.bincount(sources[order], minlength=num_nodes)
    graph = np.repeat(np.arange(num_nodes)[:, None], degrees.max(initial=1), axis=1)
    graph[sources[order], concat_ranges(np.zeros_like(degrees), degrees)] = targets[
        order
    ]
    return graph


def cosine_similarities(
    points: np.ndarray, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of point ``queries[i]`` to each of ``candidates[i]``, in the dtype of ``points``."""
    result = np.empty(candidates.shape, points.dtype)
    for chunk in _chunk_row_indices(
        len(queries), candidates.shape[1] * points.shape[1]
    ):
        result[chunk] = np.einsum(
            "qnd,qd->qn",
            points.take(candidates[chunk], axis=0),
            points.take(queries[chunk], axis=0),
        )
    return result


def _chunk_row_indices(num_rows: int, components_per_row: int) -> list[np.ndarray]:
    step = max(_COMPONENTS_PER_CHUNK // components_per_row, 1)
    return [
        np.arange(start, min(start + step, num_rows))
        for start in range(0, num_rows, step)
    ]
