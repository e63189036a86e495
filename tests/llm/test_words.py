import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scourline.llm.frames import SLICE_BYTES, iter_text_slices
from scourline.llm.packets import RecordLayout, _reroute_packets
from scourline.llm.words import NON_ALPHANUMERIC, HashIndex, split_words

TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.text("aAb \t\n\v.é\0", max_size=200), max_size=5
)


@settings(database=None, deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_split_words_matches_reference_tokenization(texts):
    column = pa.array(texts, pa.string())
    encoded_texts = [(text or "").encode() for text in texts]
    for words, expected in (
        (split_words(column), [text.split() for text in encoded_texts]),
        (
            split_words(column, NON_ALPHANUMERIC, True),
            [re.findall(rb"[a-z0-9\x80-\xff]+", t.lower()) for t in encoded_texts],
        ),
    ):
        assert [
            words.spell(slice(start, end))
            for start, end in zip(words.bounds, words.bounds[1:])
        ] == expected


def test_word_hashes_are_equal_only_for_equal_words():
    distinct_words = [
        char * length + suffix
        for length in range(1, 90)
        for char in "ab"
        for suffix in ("", "\0", "c")
    ]
    hashes = split_words(pa.array([" ".join(distinct_words)])).hashes()
    assert len(set(hashes)) == len(distinct_words)
    assert list(split_words(pa.array(distinct_words[::-1])).hashes()) == list(
        hashes[::-1]
    )


def test_hash_index_finds_keys_with_colliding_low_bits():
    keys = np.array([5, 5 + 2**40, 5 + 2**41, 2**64 - 1], np.uint64)
    assert list(
        HashIndex(keys).find(np.append(keys, np.array([6, 5 + 2**42], np.uint64)))
    ) == [0, 1, 2, 3, -1, -1]
    assert list(HashIndex(keys[:0]).find(keys)) == [-1] * 4


def test_packet_round_trip_preserves_order():
    layout = RecordLayout(doc_id=np.int64, flag=bool)
    ids = np.array([-1, 2**62, 7, 7, 0])
    input_batch = pa.record_batch(
        layout.pack(
            np.array([70_000, 3, 70_000, 3, 3]), 70_001, doc_id=ids, flag=ids > 0
        )
    )
    # With this many buckets, packets need one rerouting pass to get their full address.
    (rerouted,) = map(pa.table, _reroute_packets([input_batch]))
    assert rerouted["address"].to_pylist() == [3, 70_000]
    assert layout.unpack(rerouted).tolist() == [
        (2**62, True),
        (7, True),
        (0, False),
        (-1, False),
        (7, True),
    ]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * (3 * SLICE_BYTES), None, "b", "c" * SLICE_BYTES, "d"])
    assert list(iter_text_slices(texts)) == [slice(0, 1), slice(1, 4), slice(4, 5)]
