"""Whole-phrase matching that ignores case and punctuation and supports scripts written without spaces."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scourline.llm.words import (
    NON_ALPHANUMERIC,
    HashIndex,
    Words,
    ngram_hashes,
    split_words,
)

_UNSPACED_SCRIPTS = """
    Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese
    Balinese""".split()
# The last two are the Japanese prolonged sound marks, which Unicode does not assign to a specific script.
_UNSPACED_CHARACTER = (
    "[" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS) + "ーｰ]"
)


class PhraseIndex:
    """An index of phrases by prefix hash. Prefix lengths are powers of two, so few n-gram sizes need probing.

    A single word is too weak a signal within a longer text, so a one-word phrase matches only one-word texts.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, answers: pa.Array | pa.ChunkedArray
    ):
        self._phrases = _hashes_per_text(texts)
        self._answers = _hashes_per_text(answers)
        prefixes = defaultdict(dict)
        for phrase_idx, phrase in enumerate(self._phrases):
            if len(phrase):
                ngram_size = 2 ** (len(phrase).bit_length() - 1)
                prefixes[ngram_size].setdefault(
                    int(ngram_hashes(phrase[:ngram_size], ngram_size)[0]), []
                ).append(phrase_idx)
        self._openings = [
            (
                ngram_size,
                HashIndex(np.array(sorted(phrases_by_hash), np.uint64)),
                phrases_by_hash,
            )
            for ngram_size, phrases_by_hash in prefixes.items()
        ]

    def __bool__(self) -> bool:
        return bool(self._openings)

    def find(
        self, texts: pa.Array, max_answer_gap: int
    ) -> Iterator[tuple[int, int, int, bool]]:
        """Yield ``(text index, phrase index, word offset, is answered)`` for each phrase occurrence.

        An occurrence is answered if the phrase has no answer, or its answer follows within ``max_answer_gap`` words.
        After an answered occurrence, later occurrences of that phrase in the same text are skipped.
        """
        words = _words(texts)
        hashes = words.hashes()
        text_indices = words.owners()
        remaining = words.remaining()
        word_counts = words.counts
        for ngram_size, index, phrases_by_hash in self._openings:
            ngrams = ngram_hashes(hashes, ngram_size)
            text_idx = None
            answered_phrases = set()
            positions = np.flatnonzero(index.find(ngrams) >= 0)
            for position in positions[
                (ngram_size > 1) | (word_counts[text_indices[positions]] == 1)
            ].tolist():
                if text_indices[position] != text_idx:
                    text_idx = int(text_indices[position])
                    answered_phrases = set()
                suffix = hashes[position : position + remaining[position]]
                for phrase_idx in phrases_by_hash[int(ngrams[position])]:
                    phrase = self._phrases[phrase_idx]
                    if phrase_idx not in answered_phrases and np.array_equal(
                        suffix[: len(phrase)], phrase
                    ):
                        answer = self._answers[phrase_idx]
                        if (
                            is_answered := answer.tobytes()
                            in suffix[
                                : len(phrase) + max_answer_gap + len(answer)
                            ].tobytes()
                        ):
                            answered_phrases.add(phrase_idx)
                        yield text_idx, phrase_idx, position - int(
                            words.bounds[text_idx]
                        ), is_answered


def has_unspaced_script(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a boolean mask of the texts that contain a character from a script written without spaces."""
    return np.asarray(
        pc.match_substring_regex(texts, _UNSPACED_CHARACTER).fill_null(False), bool
    )


def _hashes_per_text(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    words = _words(texts)
    hashes = words.hashes()
    return [hashes[start:end] for start, end in pairwise(words.bounds.tolist())]


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase words, treating each character of a script without spaces as one word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\p{L}\p{M}\p{N}\p{S}]", " "
    )
    return split_words(
        pc.replace_substring_regex(normalized, _UNSPACED_CHARACTER, r" \0 "),
        NON_ALPHANUMERIC,
    )
