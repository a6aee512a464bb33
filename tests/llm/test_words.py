"""The array helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrad.llm.blocks import pack, unpack
from tallygrad.llm.words import (
    NON_WHITESPACE_TABLE,
    Words,
    split_batches_by_size,
    ngram_hashes,
)


@settings(deadline=None)
@given(
    st.lists(st.text("aaaab\0é \n\v\x1c", max_size=40), min_size=1), st.integers(1, 4)
)
def test_ngrams_have_equal_hashes_exactly_if_they_are_equal(texts, n):
    split = [text.encode().split() for text in texts]
    words = Words.split([text.encode() for text in texts], NON_WHITESPACE_TABLE)
    assert words.counts.tolist() == list(map(len, split))
    grams = [
        tuple(text[max(0, i + 1 - n) : i + 1])
        for text in split
        for i in range(len(text))
    ]
    hashes = ngram_hashes(words.hashes(), words.counts, n).tolist()
    assert len(set(grams)) == len(set(hashes)) == len(set(zip(grams, hashes)))


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_numbers_come_back(numbers):
    assert unpack(pack(np.array(numbers, np.uint64)), np.uint64).tolist() == numbers


def test_batches_are_cut_by_size_and_lose_no_row():
    texts = ["x" * 30] * 10 + [None, "y" * 500, ""] + ["z" * 30] * 10
    pieces = [
        piece["text"].to_pylist()
        for piece in split_batches_by_size([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(pieces, []) == texts
    assert all(sum(len(text or "") for text in piece[:-1]) <= 100 for piece in pieces)
