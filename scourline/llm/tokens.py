"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scourline.llm.words import sizes_to_offsets, concat_ranges, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
# The token count of each text, and all token ids concatenated.
_Encoded = tuple[np.ndarray, np.ndarray]

_MAX_CACHED_WORDS = 2**21
_MAX_CACHED_IDS = 2**24
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = '.,;:!?*&%$#")'
_PLAIN_WORD_PATTERN = f"^[A-Za-zß-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"
_PROBE_TEXT = " It's two  WORDS,\n\tthen 42 (naïve) Straße!? ones. "


class Encoder:
    """Caching encoder that returns exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that discards whitespace and case and uses an end-of-word suffix encodes each word independently of
    its context. If a probe text confirms this, words are looked up in fixed-size caches and only cache misses are
    tokenized. The caches are not pickled; a worker retains a broadcast encoder until it runs other work.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._spellings, self._stems = (
            _WordCache(np.min_scalar_type(len(self._ends_word))) for _ in range(2)
        )
        self._by_word = bool(suffix)
        self._by_word &= np.array_equal(
            self.encode(pa.array([_PROBE_TEXT]))[1],
            self._encode_texts([_PROBE_TEXT])[1],
        )

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, ids)``, where text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``. Nulls have no tokens."""
        if self._by_word:
            sizes, ids = self._spellings.encode(texts, self._encode_spellings)
        else:
            sizes, ids = self._encode_texts(texts.fill_null("").to_pylist())
        return sizes_to_offsets(sizes), ids.astype(TOKEN_ID_DTYPE)

    def _encode_texts(self, texts: list[str]) -> _Encoded:
        # Encode one text per call so that the tokenizer uses only this task's CPU core.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(map(len, ids), np.int64), np.fromiter(
            chain.from_iterable(ids), TOKEN_ID_DTYPE
        )

    def _encode_spellings(self, words: pa.Array) -> _Encoded:
        """Encode words, splitting plain ones into a lowercase stem and trailing punctuation for more cache hits."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        plain = pc.ascii_lower(pc.if_else(is_plain, words, ""))
        stems = pc.ascii_rtrim(plain, _TRAILING_PUNCTUATION)
        punctuation = pc.replace_substring_regex(plain, r"^\pL+", " ")
        sizes, ids = self._stems.encode(
            pc.binary_join_element_wise(stems, punctuation, ""), self._encode_stems
        )
        non_plain = np.flatnonzero(~is_plain.to_numpy(zero_copy_only=False))
        insert_offsets = sizes_to_offsets(sizes)[non_plain]
        sizes[non_plain], non_plain_ids = self._encode_words(words.take(non_plain))
        return sizes, np.insert(
            ids, np.repeat(insert_offsets, sizes[non_plain]), non_plain_ids
        )

    def _encode_stems(self, stems: pa.Array) -> _Encoded:
        """Fast path: encode stems as joined text and split on end-of-word tokens, if each stem has exactly one."""
        _, ids = self._encode_texts(
            list(map(" ".join, batched(stems.to_pylist(), _WORDS_PER_CALL)))
        )
        sizes = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (sizes, ids) if len(sizes) == len(stems) else self._encode_words(stems)

    def _encode_words(self, words: pa.Array) -> _Encoded:
        sizes, ids = [], []
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
            ids += encoding.ids
        return np.array(sizes, np.int64), np.array(ids, TOKEN_ID_DTYPE)


class _WordCache:
    """Direct-mapped cache from word hash to token ids, cleared when the id buffer is nearly full."""

    def __init__(self, id_dtype: np.dtype):
        self._id_type = id_dtype
        self._forget()

    def encode(
        self, texts: pa.Array, encode_misses: Callable[[pa.Array], _Encoded]
    ) -> _Encoded:
        if self._used > _MAX_CACHED_IDS * 0.9:
            self._forget()
        words = split_words(texts)
        hashes = words.hashes()
        slots = (hashes & (_MAX_CACHED_WORDS - 1)).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_entries = self._store(
            new_hashes,
            *encode_misses(pa.array(words.spell(misses[first_indices]), pa.string())),
        )
        self._entries[slots[misses[first_indices]]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return np.diff(sizes_to_offsets(entries["size"])[words.bounds]), self._ids.take(
            concat_ranges(entries["start"], entries["size"])
        )

    def _store(
        self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        entries = np.empty(len(hashes), self._entries.dtype)
        entries["hash"], entries["start"], entries["size"] = (
            hashes,
            self._used + sizes_to_offsets(sizes)[:-1],
            sizes,
        )
        self._used += len(ids)
        return entries

    def _forget(self) -> None:
        self._entries = np.zeros(
            _MAX_CACHED_WORDS,
            [("hash", np.uint64), ("start", np.int32), ("size", np.int32)],
        )
        self._ids, self._used = np.zeros(_MAX_CACHED_IDS, self._id_type), 0
