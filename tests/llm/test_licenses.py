import re
from itertools import product

import pytest

from scourline.llm import licenses, queries
from tests.llm.corpora import TEXT_SCHEMA, write_corpus
from tests.support import assert_rows_equal, create_dataframe, source_rows

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# The copyright holder in this license text is fictional.
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: * Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS LTD ``AS IS'' AND ANY
    EXPRESSED OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
NON_ENDORSEMENT_CLAUSE = """(c) Neither the name of Example Widgets nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""


def test_mentions_in_sample_corpus_match_brute_force(spark, corpus):
    expected = []
    for row in source_rows(corpus, "documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (row["text"] or "").encode().lower().decode(),
        )
        matches = [
            (start, label)
            for start, (phrase, label) in product(
                range(len(words)), LICENSE_PHRASES.items()
            )
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        expected.append(
            (row["doc_id"], len(words), len(matches), first_start, last_start, labels)
        )
    assert_rows_equal(
        queries.scan_document_licenses(spark, corpus).drop("labels", "score"), expected
    )


def test_full_texts_and_notices_require_all_mandatory_wording(spark, tmp_path):
    cases = {
        BSD_LICENSE_TEXT.format(""): "bsd-2-clause",
        BSD_LICENSE_TEXT.format(NON_ENDORSEMENT_CLAUSE): "bsd-3-clause",
        BSD_LICENSE_TEXT.format("").replace("must retain", "may retain"): "",
        BSD_LICENSE_TEXT.format("No commercial use."): "",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "licensed under the GNU General Public License, version 3. MIT-License": "gpl,gpl-3.0,mit",
        "Released under a MIT licence": "mit",
        "word " * 200_000 + "CC BY-NC 4.0": "cc-by-nc",
        "submit license, MIT": "",
        "license éMIT license": "",
    }
    result_df = queries.scan_document_licenses(
        spark, write_corpus(tmp_path, documents=enumerate(cases))
    )
    assert_rows_equal(result_df.select("doc_id", "labels"), enumerate(cases.values()))
    assert result_df.filter("score > 1 OR (score > 0) != (labels != '')").isEmpty()


def test_automaton_matches_equivalent_regex():
    markup = """<<var;name="title">> a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>
        <<var;name="x";match="b a|c">> a <<var;name="y";match=".+">> b"""
    automaton = licenses.Automaton(markup, free_words=2)
    pattern = re.compile("a(bc?)?(ba|c)a.{1,2}b")
    for letters in map("".join, product("abc", repeat=9)):
        expected_length = max(
            (size for size in range(10) if pattern.fullmatch(letters[:size])),
            default=None,
        )
        match = automaton.longest_match(letter.encode() for letter in letters)
        assert (match and match.words) == expected_length


@pytest.mark.parametrize(
    "markup",
    ["", "a<<endOptional>>", "a<<beginOptional>>", "<<beginOptional>>a<<endOptional>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        licenses.Automaton(markup)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, None), (1, ""), *[(2, "See: MIT license")] * 2]
    docs_df = create_dataframe(spark, TEXT_SCHEMA, rows).selectExpr(
        "*", "'x' AS n_words"
    )
    match = {
        "label": "mit",
        "kind": "mention",
        "first_word": 1,
        "n_words": 2,
        "score": 1.0,
    }
    assert_rows_equal(
        licenses.scan_licenses(docs_df).drop("text"),
        [(None, 0, []), (1, 0, []), *[(2, 3, [match])] * 2],
    )
