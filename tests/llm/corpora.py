"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from scourline.sources.tables import table_path
from tests.support import create_arrow_table

TEXT_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "aa": "ka ri to mu sen ya no shi ku ra mi ho".split(),
    "bb": "wel brö zich dorf lüg ent pfe vob gew ätz ulb erz".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 34 ... !!!",
    "ÀÉ İstanbul ΟΔΟΣ straße é ́ 日本語の文 😀 a b c\x1cd\x85e\0f",
    "one\vtwo\fthree\rfour  five\t\tsix ",
    "it's <|endoftext|>we're <|ENDOFTEXT|>",
    "y" * 5000 + " " + "y" * 4999 + "z",
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random words of one to four syllables, so that some words are frequent and most are rare."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1, "bb") + "q"
    return " ".join(words)


def write_corpus(output_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), table_path(str(output_dir), name)
        )
    return str(output_dir)


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, computed by merging sets."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
