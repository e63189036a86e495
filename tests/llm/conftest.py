from __future__ import annotations

import random

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMAS, generate_text, write_corpus
from tests.support import source_rows


@pytest.fixture(scope="session")
def corpus(data_dir, tmp_path_factory) -> str:
    """Write the smallest sample corpus plus duplicated edge-case texts and one very long document."""
    tables = {name: source_rows(str(data_dir / "sf0.001"), name) for name in SCHEMAS}
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 30_000),
    ]
    tables["documents"] += [
        (-3 - index if index % 2 else 2**62 + index, text)
        for index, text in enumerate(extra_texts)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("empty_corpus"), **dict.fromkeys(SCHEMAS, [])
    )
