import random

from scourline.llm import line_dedup, queries
from scourline.llm.line_dedup import TemplateRules
from tests.llm.corpora import TEXT_SCHEMA, generate_text
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    records,
    source_rows,
)

RULES = TemplateRules(min_texts=4)


def test_templates_mask_numbers_and_names_and_preserve_body_text(spark, at_any_size):
    rng = random.Random(3)
    names = ["ann", "bob", "cy", "di", "ed"]
    bodies = [
        f"Posted by {generate_text(rng, 7)}\n\n  {generate_text(rng, 30)} \n{n} {n + 1}.5 x{n}"
        for n in range(40)
    ]
    docs = [
        (
            n,
            f"Posted by {names[n % 5]} in the forum on {generate_text(rng, 1)} today\n{body}\n Page {n} \t of 40\r",
        )
        for n, body in enumerate(bodies)
    ]
    docs_df = create_dataframe(spark, TEXT_SCHEMA, docs)
    expected = [(n, body, 6, 2) for n, body in enumerate(bodies)]
    assert_rows_equal(line_dedup.drop_recurring_lines(docs_df, RULES), expected)
    expected_templates = [
        ("Posted by <*> in the forum on <*> today", 40),
        ("Page <*> of <*>", 40),
    ]
    assert_rows_equal(
        line_dedup.find_recurring_templates(docs_df, RULES), expected_templates
    )


def test_threshold_counts_distinct_texts_and_is_inclusive(spark):
    duplicate_docs = [(n, "a whole text\nof two lines") for n in range(10)]
    repeated_line_docs = [(10, "\n".join(["again and again"] * 20_000))]
    below_threshold = [
        (20 + n, f"in three texts\n{word}") for n, word in enumerate("abc")
    ]
    at_threshold = [(30 + n, f"{word}\nin four texts") for n, word in enumerate("defg")]
    result_df = line_dedup.drop_recurring_lines(
        create_dataframe(
            spark,
            TEXT_SCHEMA,
            duplicate_docs + repeated_line_docs + below_threshold + at_threshold,
        ),
        RULES,
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [
            *duplicate_docs,
            *repeated_line_docs,
            *below_threshold,
            *zip(range(30, 34), "defg"),
        ],
    )


def test_keep_first_retains_line_in_first_document_with_edge_case_rows_and_column_name_collisions(
    spark,
):
    rows = [
        (None, "menu\nw"),
        (7, "x\nmenu"),
        (7, "x\nmenu"),
        (8, "menu\ny\nmenu"),
        (8, "menu"),
        (1, None),
        (2, ""),
    ]
    docs_df = create_dataframe(spark, TEXT_SCHEMA, rows).selectExpr(
        "*", "'old' AS n_lines", "'mine' AS _numbers"
    )
    expected = [
        (None, "w", 2, 1),
        *[(7, "x\nmenu", 2, 0)] * 2,
        (8, "y", 3, 2),
        (8, "", 1, 1),
    ]
    expected += [(1, None, 0, 0), (2, "", 1, 0)]
    result_df = line_dedup.drop_recurring_lines(docs_df, RULES, keep_first=True)
    assert_rows_equal(
        result_df,
        [
            (doc_id, text, n_lines, "mine", n_dropped)
            for doc_id, text, n_lines, n_dropped in expected
        ],
    )


def test_drops_lines_shared_by_at_least_ten_texts_without_python_udfs(spark, corpus):
    documents = {
        row["doc_id"]: row["text"]
        for row in source_rows(corpus, "documents")
        if row["text"]
    }
    line_sets = [set(text.split("\n")) for text in set(documents.values())]
    boilerplate = {
        line
        for lines in line_sets
        for line in lines
        if line.strip() and sum(line in x for x in line_sets) >= 10
    }
    result_df = queries.drop_boilerplate_lines(spark, corpus)
    actual = {
        row["doc_id"]: row["text"]
        for row in records(result_df)
        if row["doc_id"] in documents
    }
    expected = {
        doc_id: "\n".join(x for x in text.split("\n") if x not in boilerplate)
        for doc_id, text in documents.items()
    }
    assert boilerplate and actual == expected
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
