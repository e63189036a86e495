import math

import numpy as np
import pytest

from scourline.llm import embedding_dedup, queries, vector_graph
from scourline.llm.embedding_dedup import GraphSettings
from scourline.llm.vector_cells import CellQuantizer
from tests.llm.corpora import find_connected_components, write_corpus
from tests.support import assert_rows_equal, create_dataframe, records

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def sample_nearby_vectors(
    rng: np.random.Generator, centres: np.ndarray, noise_scale: float
) -> np.ndarray:
    return l2_normalize(
        centres + noise_scale * l2_normalize(rng.standard_normal(centres.shape))
    )


def search(
    spark, points: np.ndarray, settings: GraphSettings
) -> tuple[list[dict], np.ndarray]:
    vectors_df = create_dataframe(spark, EMBEDDING_SCHEMA, enumerate(points.tolist()))
    rows = records(
        embedding_dedup.find_near_duplicate_vectors(
            vectors_df, settings=settings
        ).orderBy("vec_id")
    )
    return rows, (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)


def test_recalls_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    points = l2_normalize(rng.standard_normal((3000, 64)))
    points = np.vstack(
        [
            points,
            sample_nearby_vectors(rng, points[:600], 0.31),
            sample_nearby_vectors(rng, points[600:900], 0.345),
        ]
    )
    rows, true_edges = search(spark, points, GraphSettings(shard_size=400))
    degrees = np.array([row["n_links"] for row in rows])
    true_degrees = true_edges.sum(axis=1)
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.95 * true_degrees.sum() > 1000
    assert abs(rows[0]["audit_recall"] - degrees.sum() / true_degrees.sum()) < 0.03
    assert all(
        row["kept"] or true_edges[row["vec_id"], row["component_id"]] for row in rows
    )


def test_counts_edges_in_dense_clusters_larger_than_a_shard(spark):
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.standard_normal((600, 32)))
    cluster_specs = [(0, 500, 0.08), (0, 30, 0.25), (1, 400, 0.2)]
    clusters = [
        sample_nearby_vectors(rng, points[[centre] * size], noise_scale)
        for centre, size, noise_scale in cluster_specs
    ]
    rows, true_edges = search(
        spark,
        np.vstack([points, *clusters, points[[2] * 300]]),
        GraphSettings(shard_size=128),
    )
    degrees = np.array([row["n_links"] for row in rows])
    true_degrees = true_edges.sum(axis=1)
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.995 * true_degrees.sum()
    expected = find_connected_components(range(len(rows)), np.argwhere(true_edges))
    assert {row["vec_id"]: row["component_id"] for row in rows} == expected


def test_failed_recall_audit_widens_search(spark):
    rng = np.random.default_rng(2)
    points = l2_normalize(rng.standard_normal((500, 32)))
    rows, true_edges = search(
        spark,
        np.vstack([points, sample_nearby_vectors(rng, points, 0.3)]),
        GraphSettings(shard_size=50, overlap=1),
    )
    assert sum(row["n_links"] for row in rows) >= 0.95 * true_edges.sum()


def test_dense_cluster_does_not_mask_missed_pairs(spark):
    rng = np.random.default_rng(4)
    points = l2_normalize(rng.standard_normal((301, 32)))
    dense_cluster = sample_nearby_vectors(rng, points[[300] * 3000], 0.05)
    points = np.vstack(
        [points[:300], sample_nearby_vectors(rng, points[:100], 0.3), dense_cluster]
    )
    rows, true_edges = search(spark, points, GraphSettings(shard_size=100, overlap=1))
    recall = sum(row["n_links"] for row in rows[:400]) / true_edges[:400].sum()
    assert recall >= 0.95 and rows[0]["audit_recall"] == pytest.approx(recall), (
        recall,
        rows[0]["audit_recall"],
    )


def test_finds_and_audits_rare_pairs_when_initial_sample_has_no_edges(spark):
    rng = np.random.default_rng(5)
    points = l2_normalize(rng.standard_normal((1500, 32)))
    settings = GraphSettings(shard_size=100, overlap=1, audit_sample=8)
    rows, true_edges = search(
        spark,
        np.vstack([points, sample_nearby_vectors(rng, points[:20], 0.3)]),
        settings,
    )
    recall = sum(row["n_links"] for row in rows) / true_edges.sum()
    assert recall >= 0.95 and rows[0]["audit_recall"] == pytest.approx(recall), (
        recall,
        rows[0]["audit_recall"],
    )


def test_audit_recall_is_null_when_audit_is_inconclusive(spark):
    points = l2_normalize(np.random.default_rng(6).standard_normal((300, 32)))
    rows, _ = search(spark, points, GraphSettings(audit_limit=50))
    assert {row["audit_recall"] for row in rows} == {None}


def test_falls_back_to_brute_force_when_wider_search_fails_audit(spark, caplog):
    rng = np.random.default_rng(7)
    points = l2_normalize(rng.standard_normal((301, 32)))
    points = np.vstack(
        [
            points,
            sample_nearby_vectors(rng, points[:100], 0.3),
            sample_nearby_vectors(rng, points[[300] * 600], 0.05),
        ]
    )
    rows, true_edges = search(
        spark,
        points,
        GraphSettings(shard_size=150, overlap=1, degree=1, beam=1, min_coverage=0),
    )
    assert caplog.text.count("is only") == 3
    assert [row["n_links"] for row in rows] == true_edges.sum(axis=1).tolist()


def test_overlap_increases_with_cell_count(spark):
    rng = np.random.default_rng(8)
    points = l2_normalize(rng.standard_normal((4000, 64)))
    vectors_df = create_dataframe(
        spark, "id bigint, vector array<double>", enumerate(points.tolist())
    )
    # Simulate a large table: many cells, with most vectors outside the quantizer's training sample.
    settings = GraphSettings(shard_size=2, fit_sample=1000)
    fitted_search, quantizer = embedding_dedup._GraphSearch(
        0.95, settings, *points.shape
    ).fit(vectors_df)
    neighbours = sample_nearby_vectors(rng, points, 0.31)

    def compute_colocation_rate(overlap: int) -> float:
        point_cells = quantizer.nearest(points, overlap)
        neighbour_cells = quantizer.nearest(neighbours, overlap)
        return (
            (point_cells[:, :, None] == neighbour_cells[:, None, :])
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_colocation_rate(3) < 0.95
        and compute_colocation_rate(fitted_search.settings.overlap) > 0.985
    )


def test_invalid_vectors_have_no_edges(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [3e38, 3e37],
        [1e-40, 0.0],
        [1.0, 0.0],
        [1.0, 0.4],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    source = write_corpus(
        tmp_path,
        embeddings=[
            (n, vector, n) for n, vector in enumerate(valid_vectors + invalid_vectors)
        ],
    )
    expected = [
        (0, 3, 0),
        (1, 4, 0),
        (2, 3, 0),
        (3, 3, 0),
        (4, 1, 0),
        *((n, 0, n) for n in range(5, 19)),
    ]
    result_df = queries.link_similar_embeddings(spark, source)
    assert_rows_equal(
        result_df,
        [
            (n, degree, component_id, n == component_id, 1.0)
            for n, degree, component_id in expected
        ],
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (2, [2e300, -1e301]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_dataframe(spark, EMBEDDING_SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS vector"
    )
    result_df = embedding_dedup.find_near_duplicate_vectors(vectors_df)
    assert_rows_equal(
        result_df.drop("audit_recall"),
        [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)],
    )


def test_robust_prune_drops_occluded_neighbour():
    angles = np.radians([0, 10, 12, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = vector_graph.robust_prune(
        points, np.tile([3, 2, 1, 1, 0], (4, 1)), degree=3, alpha=1.2
    )
    assert graph[0].tolist() == [1, 3, 0]


def test_small_codebooks_yield_many_cells_and_colocate_similar_vectors():
    rng = np.random.default_rng(3)
    points = l2_normalize(rng.standard_normal((4000, 32)))
    quantizer = CellQuantizer.fit(points, 1000, threshold=0.95, crowd_share=0.1)
    point_cells = quantizer.nearest(points, 3)
    neighbour_cells = quantizer.nearest(sample_nearby_vectors(rng, points, 0.1), 3)
    assert (
        sum(map(len, quantizer.codebooks)) == 64 and len(np.unique(point_cells)) > 900
    )
    assert (point_cells[:, :, None] == neighbour_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.99
