"""License detection using word-level automata compiled from template markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scourline.llm.frames import Columns, add_text_features
from scourline.llm.license_templates import TEMPLATES, Template
from scourline.llm.words import NON_ALPHANUMERIC, HashIndex, Words, split_words

_SCAN_SCHEMA = """
    n_words bigint,
    matches array<struct<label: string, kind: string, first_word: bigint, n_words: bigint, score: double>>"""
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_MATCH_ATTRIBUTE = re.compile(r'match="(.*?)"', re.DOTALL)
_PHRASES = re.compile(r"[\w\s.,/|-]*\w[\w\s.,/|-]*")
_START_STATE = 0


class Match(NamedTuple):
    """The number of words a template matched, and how many of them matched literals rather than wildcards."""

    words: int
    literal_words: int


class Automaton:
    """A position (Glushkov) automaton in which each state is a literal or wildcard word with a list of successors.

    A replaceable region matches up to ``free_words`` words. Regions before the first required text cannot affect
    whether a document matches, so they are skipped and a match starts at the required text.
    """

    def __init__(self, markup: str, free_words: int = 20):
        self._words: list[bytes | None] = [None]
        self._successors: list[list[int]] = [[]]
        end_states, optional_stack = {_START_STATE}, []
        leading_text, *parts = _MARKUP.split(markup)
        end_states = self._extend(end_states, _tokenize_wording(leading_text))
        for tag, attributes, literal_text in zip(parts[::3], parts[1::3], parts[2::3]):
            if tag == "beginOptional":
                optional_stack.append(end_states)
            elif tag == "var":
                end_states = self._replaceable(end_states, attributes, free_words)
            elif optional_stack:
                end_states = end_states | optional_stack.pop()
            else:
                raise ValueError("An optional region ends that never began")
            if _START_STATE in end_states and not optional_stack:
                self._successors[_START_STATE], end_states = [], {_START_STATE}
            end_states = self._extend(end_states, _tokenize_wording(literal_text))
        if optional_stack or _START_STATE in end_states:
            raise ValueError(
                "A template closes its optional regions and has some mandatory wording"
            )
        self._accepting = end_states

    def openings(self) -> set[tuple[bytes, bytes | None]]:
        """Return the two-word prefixes of all possible matches. The second word is None if wildcard or optional."""
        return {
            (self._words[state], second)
            for state in self._successors[_START_STATE]
            for second in (
                [None]
                if state in self._accepting
                else [self._words[s] for s in self._successors[state]]
            )
        }

    def longest_match(self, words: Iterable[bytes]) -> Match | None:
        """Return the longest match starting at the first word, or None if there is no match."""
        active_states, longest = {_START_STATE: 0}, None
        for word_count, word in enumerate(words, 1):
            next_states: dict[int, int] = {}
            for state, n_literals in active_states.items():
                for successor in self._successors[state]:
                    if (expected := self._words[successor]) in (word, None):
                        next_states[successor] = max(
                            next_states.get(successor, 0),
                            n_literals + (expected is not None),
                        )
            if not (active_states := next_states):
                break
            if accepting_states := self._accepting & active_states.keys():
                longest = Match(
                    word_count, max(map(active_states.get, accepting_states))
                )
        return longest

    def _extend(self, end_states: set[int], words: Iterable[bytes | None]) -> set[int]:
        for word in words:
            for state in end_states:
                self._successors[state].append(len(self._words))
            end_states = {len(self._words)}
            self._words.append(word)
            self._successors.append([])
        return end_states

    def _replaceable(
        self, end_states: set[int], attributes: str, free_words: int
    ) -> set[int]:
        pattern = "".join(_MATCH_ATTRIBUTE.findall(attributes))
        if _PHRASES.fullmatch(pattern):
            return set().union(
                *(
                    self._extend(end_states, _tokenize_wording(phrase))
                    for phrase in pattern.split("|")
                )
            )
        exit_states = (
            set()
            if pattern == ".+" and _START_STATE not in end_states
            else set(end_states)
        )
        for _ in range(free_words):
            end_states = self._extend(end_states, [None])
            exit_states |= end_states
        return exit_states


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text_col: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words`` and its license ``matches`` in text order, without a shuffle.

    Each match has the template's ``label`` and ``kind``, a zero-based ``first_word``, ``n_words``, and a ``score``,
    the fraction of matched words that are template literals. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Matches may overlap; only the longest per template and start position is kept.
    Null and empty texts have no words and no matches. All rows are preserved. Existing ``n_words`` and ``matches``
    columns are overwritten, and all other columns pass through.
    """
    return add_text_features(
        docs, col(text_col), _Scanner(templates).scan, _SCAN_SCHEMA
    )


class _Scanner:
    """Runs automata only at candidate positions, found by a vectorized two-word prefix filter over all texts."""

    def __init__(self, templates: Sequence[Template]):
        self._opened_by: dict[bytes, list[tuple[Template, Automaton]]] = defaultdict(
            list
        )
        prefixes = set()
        for template in templates:
            automaton = Automaton(template.markup)
            prefixes |= automaton.openings()
            for first in {first for first, _ in automaton.openings()}:
                self._opened_by[first].append((template, automaton))
        self._firsts = _index(first for first, _ in prefixes)
        self._seconds = _index(second for _, second in prefixes if second)
        self._sufficient = _index(first for first, second in prefixes if not second)

    def scan(self, texts: pa.Array) -> Columns:
        words = _split(texts)
        hashes = words.hashes()
        positions = np.flatnonzero(self._firsts.find(hashes) >= 0)
        second_word_matches = (
            self._seconds.find(hashes.take(positions + 1, mode="clip")) >= 0
        )
        positions = positions[
            second_word_matches | (self._sufficient.find(hashes[positions]) >= 0)
        ]
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for position, text_idx, word in zip(
            positions.tolist(), text_indices.tolist(), words.spell(positions)
        ):
            for template, automaton in self._opened_by[word]:
                if match := automaton.longest_match(
                    _iter_words(words, position, words.bounds[text_idx + 1])
                ):
                    first_word = position - words.bounds[text_idx]
                    score = match.literal_words / match.words
                    matches[text_idx].append(
                        (template.label, template.kind, first_word, match.words, score)
                    )
        return {"n_words": words.counts, "matches": matches}


def _split(texts: pa.Array) -> Words:
    return split_words(texts, NON_ALPHANUMERIC, fold_case=True)


def _tokenize_wording(text: str) -> list[bytes]:
    return _split(pa.array([text])).spell(slice(None))


def _index(words: Iterable[bytes]) -> HashIndex:
    return HashIndex(np.sort(_split(pa.array(set(words), pa.binary())).hashes()))


def _iter_words(words: Words, start: int, stop: int) -> Iterator[bytes]:
    return (words.data[words.starts[i] : words.ends[i]] for i in range(start, stop))
