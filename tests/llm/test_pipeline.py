import random

import pytest

import corpus_pipeline
from scourline.llm import queries
from tests.llm.corpora import SCHEMAS, mutate_text, generate_text, write_corpus
from tests.support import create_dataframe, records


@pytest.mark.parametrize(
    "query", [*queries.QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert not query(spark, empty_corpus).collect()


def test_handles_all_documents_filtered_before_decontamination(spark, tmp_path):
    source = write_corpus(
        tmp_path,
        documents=[(1, "123")],
        benchmark=[(1, generate_text(random.Random(0), 20))],
    )
    assert not corpus_pipeline.run(spark, source).collect()


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(6)
    benchmark_item = generate_text(rng, 30)
    footer = "\nfollow us for more"
    clean_texts = {
        n: generate_text(rng, 200, "aa" if n % 2 else "bb") for n in range(30)
    } | {30: generate_text(rng, 20_000, "bb")}
    rows = [
        (n, text + footer, "aa" if n % 2 else "bb", "web", len(text + footer))
        for n, text in clean_texts.items()
    ]
    rows += [(40, None), (41, ""), (42, "1 2 3"), (50, footer)]
    rows += [(60, clean_texts[1]), (61, mutate_text(rng, clean_texts[3], 2)), rows[5]]
    rows += [
        (70, f"{generate_text(rng, 99)} {benchmark_item}"),
        (None, generate_text(rng, 50)),
    ]
    source = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)])
    colliding_columns = ["'a' AS score", "'b' AS n_dropped", "'c' AS overlap"]
    docs_df = create_dataframe(spark, SCHEMAS["documents"], rows).selectExpr(
        "*", *colliding_columns
    )

    columns = docs_df.columns
    remaining_ids = {row[0] for row in rows}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41, 42}, {50}, {60, 61}, {70}]
    ):
        stage(spark, docs_df, source).write.parquet(str(tmp_path / name))
        docs_df, remaining_ids = (
            spark.read.parquet(str(tmp_path / name)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.columns == columns
            and {row["doc_id"] for row in records(docs_df)} == remaining_ids
        )
    output_rows = [row for row in records(docs_df) if row["doc_id"] is not None]
    assert {row["doc_id"]: row["text"] for row in output_rows} == clean_texts | {
        0: clean_texts[0] + footer
    } and len(output_rows) == len(clean_texts)
    assert all(row["n_chars"] == len(row["text"]) for row in output_rows)
    assert {
        (row["score"], row["n_dropped"], row["overlap"]) for row in output_rows
    } == {("a", "b", "c")}
    assert {
        row["doc_id"] for row in records(corpus_pipeline.run(spark, source))
    } == remaining_ids
