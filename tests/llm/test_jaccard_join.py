import random
from fractions import Fraction
from itertools import combinations

import pytest

from scourline.llm import jaccard_join, metric_join, queries, sql
from scourline.sources.scratch import Scratch
from tests.llm.corpora import (
    TEXT_SCHEMA,
    find_connected_components,
    mutate_text,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    source_rows,
)


def find_jaccard_components(sets: dict[int, set], threshold_pct: int) -> dict[int, int]:
    pairs = combinations([key for key in sets if sets[key]], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    )
    return find_connected_components(sets, edges)


def brute_force_clusters(
    docs: list[tuple[int, str | None]], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        }
    return [
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in find_jaccard_components(
            shingles, threshold_pct
        ).items()
    ]


def cluster_in_single_region(
    spark, sets: dict[int, set], task_weight: int
) -> dict[int, int]:
    rows = [
        ("all", n, len(elements), sorted(elements), n % 7)
        for n, elements in sets.items()
    ]
    members_df = create_dataframe(
        spark,
        "region string, id bigint, size bigint, elements array<bigint>, centrality double",
        rows,
    )
    with Scratch(spark) as scratch:
        edges = (
            metric_join.MetricJoin(Fraction(4, 5), task_weight)
            .links(members_df, scratch)
            .collect()
        )
    return find_connected_components(sets, edges)


def test_sample_corpus_matches_brute_force(spark, corpus):
    docs = [(row["doc_id"], row["text"]) for row in source_rows(corpus, "documents")]
    result_df = queries.link_similar_documents(spark, corpus)
    assert_rows_equal(result_df, brute_force_clusters(docs, 4, 85))
    assert_matches_sql(result_df, corpus, sql.NEAR_DUPLICATE_CLUSTERS_SQL)


@pytest.mark.parametrize("task_shingles", [2**20, 60_000])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, task_shingles
):
    rng = random.Random(4)
    base_text = generate_text(rng, 100)
    shared_passage = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(200):
        chain.append(mutate_text(rng, chain[-1], rng.randint(1, 3)))
    dense_cluster = [mutate_text(rng, base_text, rng.randint(0, 4)) for _ in range(700)]
    texts = [
        *chain,
        *dense_cluster,
        *(
            f"{shared_passage} {generate_text(rng, rng.randrange(30))}"
            for _ in range(80)
        ),
    ]
    docs = list(zip(rng.sample(range(5000), len(texts)), texts))
    clusters_df = jaccard_join.cluster_near_duplicates(
        create_dataframe(spark, TEXT_SCHEMA, docs), task_shingles=task_shingles
    )
    assert_rows_equal(clusters_df, brute_force_clusters(docs, 5, 80))


@pytest.mark.parametrize("task_weight", [2**20, 30_000])
def test_finds_edges_across_voronoi_region_boundaries(spark, task_weight):
    # Each interval matches only its two neighbours, so a single missed edge would split a component.
    sets = {n: set(range(3 * n, 3 * n + 30)) for n in range(400) if n % 97}
    assert cluster_in_single_region(
        spark, sets, task_weight
    ) == find_jaccard_components(sets, 80)


def test_large_sparse_region_avoids_blockwise_comparison(spark, monkeypatch):
    rng = random.Random(7)
    sets = {n: set(rng.sample(range(3000), 20)) for n in range(600)}
    sets |= {1000 + n: set(rng.sample(sorted(sets[n]), 15 + n % 4)) for n in range(200)}
    monkeypatch.delattr(metric_join, "pair_blocks")
    assert cluster_in_single_region(
        spark, sets, task_weight=30_000
    ) == find_jaccard_components(sets, 80)


def test_dense_cluster_without_centre_uses_blockwise_comparison(spark):
    # Each set has one exact duplicate; all other pairs fall slightly below the similarity threshold.
    sets = {
        n: {*range(1000, 1100), *range(20 * (n // 2) - 9000, 20 * (n // 2) - 8980)}
        for n in range(120)
    }
    assert cluster_in_single_region(spark, sets, task_weight=30_000) == {
        n: n - n % 2 for n in sets
    }


def test_threshold_is_inclusive_with_edge_case_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "a b c x"),
        (3, "z"),
        (1, "a b c d"),
        (None, "a b c d"),
        (4, None),
    ]
    docs_df = create_dataframe(spark, TEXT_SCHEMA, [*rows, (5, " ")]).selectExpr(
        "*", "'mine' AS component_id"
    )
    expected = [(1, 4, 1), (2, 5, 1), (3, 4, 3), (None, 4, None), (4, 0, 4), (5, 0, 5)]
    assert_rows_equal(
        jaccard_join.cluster_near_duplicates(docs_df, shingle_words=1), expected
    )
    deduplicated_rows = [
        (1, "a b c d"),
        (3, "a b c x"),
        (None, "a b c d"),
        (4, None),
        (5, " "),
    ]
    assert_rows_equal(
        jaccard_join.drop_near_duplicates(docs_df, shingle_words=1),
        [(*row, "mine") for row in deduplicated_rows],
    )
