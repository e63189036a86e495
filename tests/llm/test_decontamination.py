import random

import numpy as np
import pytest

from scourline.llm import decontamination, latent, queries
from scourline.llm.words import sizes_to_offsets
from tests.llm.corpora import SCHEMAS, TEXT_SCHEMA, mutate_text, generate_text
from tests.support import assert_rows_equal, create_dataframe, source_rows


def test_flags_exactly_the_contaminated_documents(spark, larger_source):
    items = [
        " ".join(row["text"].lower().split())
        for row in source_rows(larger_source, "benchmark")
    ]
    ngrams = {
        ngram
        for item in items
        for ngram in zip(*(item.split()[offset:] for offset in range(10)))
    }
    expected = []
    for row in source_rows(larger_source, "documents"):
        words = row["text"].lower().split()
        expected.append(
            (
                row["doc_id"],
                not ngrams.isdisjoint(zip(*(words[offset:] for offset in range(10)))),
            )
        )
    assert sum(flag for _, flag in expected) > 10
    assert_rows_equal(
        queries.flag_benchmark_leaks(spark, larger_source).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [2**19, 10_000])
def test_detects_copies_and_paraphrases_at_any_offset_but_not_reordered_words(
    spark, block_bytes
):
    rng = random.Random(5)
    items = [generate_text(rng, rng.randrange(15, 60)) for _ in range(60)] + [
        generate_text(rng, 400)
    ]
    snippets = [mutate_text(rng, item, item.count(" ") // 5) for item in items]
    snippets[1::2] = [f"{item.upper()}?" for item in items[1::2]]
    snippets[-1] = " ".join(items[-1].split()[150:270])
    docs = [
        (
            n,
            f"{generate_text(rng, n * n * 5)} {snippet} {generate_text(rng, n % 3 * 40)}",
        )
        for n, snippet in enumerate(snippets)
    ]
    docs += [
        (100 + n, " ".join(sorted(item.split())))
        for n, item in enumerate(items)
        if item.count(" ") > 30
    ]
    docs += [(200 + n, generate_text(rng, 300)) for n in range(100)]
    benchmark_df = create_dataframe(spark, SCHEMAS["benchmark"], enumerate(items))
    leaks_df = decontamination.find_leaks(
        create_dataframe(spark, TEXT_SCHEMA, docs),
        benchmark_df,
        block_bytes=block_bytes,
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"), [(n, n) for n in range(len(items))]
    )


def test_partial_match_requires_13_consecutive_words(spark):
    words = [f"w{n}" for n in range(60)]
    docs_df = create_dataframe(
        spark,
        TEXT_SCHEMA,
        [(size, " ".join(["so", *words[5 : 5 + size], "then"])) for size in (12, 13)],
    )
    leaks_df = decontamination.find_leaks(
        docs_df, create_dataframe(spark, SCHEMAS["benchmark"], [(1, " ".join(words))])
    )
    assert_rows_equal(leaks_df.select("doc_id"), [(13,)])


def test_detects_ngram_of_common_words_regardless_of_cosine_similarity(spark):
    rng = random.Random(6)
    common_words = [f"c{n}" for n in range(13)]
    items = [
        (n, " ".join([*(f"i{n}w{k}" for k in range(19 + 3 * n)), *common_words]))
        for n in range(4)
    ]
    docs = [
        (
            n,
            f"{generate_text(rng, 20 + n, 'bb')} {' '.join(common_words)} {generate_text(rng, n % 2 * 40, 'bb')}",
        )
        for n in range(16)
    ]
    docs += [(100 + n, " ".join(reversed(common_words))) for n in range(2000)]
    # An n-gram that spans two adjacent documents must not count as a leak.
    docs += [(50, " ".join(common_words[:7])), (51, " ".join(common_words[7:]))]
    leaks_df = decontamination.find_leaks(
        create_dataframe(spark, TEXT_SCHEMA, docs),
        create_dataframe(spark, SCHEMAS["benchmark"], items),
    )
    assert leaks_df.count() == 64
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"),
        [(doc_id, item_id) for doc_id in range(16) for item_id in range(4)],
    )


def test_matches_short_and_unsegmented_items_as_whole_phrases(spark):
    # The questions and documents in this test are synthetic.
    unsegmented = "小明有三个苹果又买了五个现在一共有几个"
    clauses = "甲一,乙二,丙三,丁四,戊五,己六,庚七,辛八"
    items = [
        (1, "Who wrote Blue Harbour?", "Ann Lee"),
        (2, unsegmented, None),
        (3, "Harbour", None),
        (4, "?!", None),
    ]
    docs = [
        (1, "Quiz: “WHO wrote blue harbour”? It was Ann Lee."),
        (2, "who wrote blue harbour " * 2),
    ]
    docs += [
        (3, "who wrote blue harbours"),
        (4, "who wrote"),
        (5, "blue harbour"),
        (6, f"请回答{unsegmented}谢谢"),
    ]
    docs += [
        (7, unsegmented[:-1]),
        (8, "harbour."),
        (9, f"先看{clauses}再说"),
        (10, clauses),
        (11, "?!"),
        (12, None),
    ]
    benchmark_df = create_dataframe(
        spark, "item_id bigint, text string, key string", [*items, (5, clauses, None)]
    )
    leaks_df = decontamination.find_leaks(
        create_dataframe(spark, TEXT_SCHEMA, docs).coalesce(1),
        benchmark_df,
        answer_col="key",
    )
    expected = [
        (1, 1, True),
        (2, 1, False),
        (6, 2, True),
        (8, 3, True),
        (9, 5, True),
        (10, 5, True),
    ]
    assert leaks_df.count() == len(expected)
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "answer_found"), expected)


def test_weak_match_requires_answer_with_edge_case_rows_and_column_name_collisions(
    spark,
):
    words = [f"w{n}" for n in range(20)]
    question = " ".join(words)
    partial_question = " other ".join(words[::2])
    items = [
        (8, question, "forty two"),
        (7, question, "forty two"),
        (None, None, None),
        (9, "", "x"),
        (10, "w0", None),
    ]
    rows = [
        (1, f"{partial_question} is Forty-two."),
        (1, f"{partial_question} is two forty"),
        (None, question),
        (None, question),
    ]
    rows += [(2, None), (3, ""), *[(4, " ".join(words[1::2]))] * 2]
    docs_df = create_dataframe(spark, TEXT_SCHEMA, rows).selectExpr(
        "*", "'old' AS item_id", "'mine' AS _leak"
    )
    benchmark_df = create_dataframe(
        spark, "item_id bigint, text string, key string", items
    )
    flagged_df = decontamination.flag_leaks(docs_df, benchmark_df, answer_col="key")
    expected = [
        (*row, item_id, "mine", item_id is not None)
        for row, item_id in zip(rows, [7, None, 7, 7, *[None] * 4])
    ]
    assert_rows_equal(flagged_df.drop("overlap"), expected)


def test_distributed_svd_matches_dense_svd(spark):
    rng, vocab_size = np.random.default_rng(0), 40
    lengths = (0, 1, 16, 33, 200, 500, 20, 31)
    texts = [
        (rng.zipf(1.5, length) % (vocab_size - 2) + 2).astype(latent.TERM_DTYPE)
        for length in lengths
    ]
    corpus_df = create_dataframe(
        spark, "terms binary", [(text.tobytes(),) for text in texts[:-2]]
    )
    query_passages = latent.Passages.of(
        sizes_to_offsets([20, 31]), np.concatenate(texts[-2:])
    )
    latent_space = latent.fit_latent_space(
        corpus_df, query_passages, vocab_size, rank=3, power_iterations=2
    )

    passages = [
        text[start : start + 32]
        for text in texts
        if len(text)
        for start in range(0, max(len(text) - 16, 1), 16)
    ]
    term_counts = np.array(
        [np.bincount(passage, minlength=vocab_size) for passage in passages]
    )
    tfidf = term_counts * np.log1p(
        len(term_counts) / np.maximum((term_counts > 0).sum(axis=0), 1)
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    tfidf[:-2] *= np.sqrt(2 / (len(term_counts) - 2))
    _, singular_values, right_vectors = np.linalg.svd(tfidf)
    assert latent_space.singular_values == pytest.approx(singular_values[:3], rel=1e-3)
    assert np.abs(latent_space.embed(query_passages)) == pytest.approx(
        np.abs(tfidf[-2:] @ right_vectors[:3].T), abs=0.01
    )


def test_weighted_lcs_respects_term_order():
    patterns = np.array([[2, 3, 4, 5]] * 2)
    texts = np.array([[5, 2, 9, 3, 3, 4]] * 2)
    weights = np.array([[1, 1, 1, 1], [1, 1, 1, 7]])
    assert decontamination.weighted_lcs(patterns, weights, texts).tolist() == [3, 7]
