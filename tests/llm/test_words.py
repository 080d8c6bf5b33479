"""Test the vectorised helpers against pure Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from scoreloom.llm.batches import iter_bounded_slices, rebatch_by_group
from scoreloom.llm.words import (
    ngram_hashes,
    cumulative_count,
    sliding_minimum,
    split_words,
)

ALPHABET = (
    "ab\x00é漢 \n\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{EM DASH}"
)
TEXTS = st.lists(
    st.text(ALPHABET, max_size=30) | st.text("ab", max_size=20), min_size=1
)
SMALL_NUMBERS = st.lists(st.integers(0, 5), max_size=30)


@given(TEXTS)
def test_split_words_matches_str_split(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    tokens = [
        str(words.data[start:end], "utf-8")
        for start, end in zip(words.start, words.end)
    ]
    assert [tokens[a:b] for a, b in pairwise(words.offsets)] == [
        text.split() for text in texts
    ]
    for ngrams, hashes in (tokens, words.hashes), (
        [*pairwise(tokens)],
        ngram_hashes(words.hashes, 2),
    ):
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


@given(SMALL_NUMBERS, st.integers(1, 9))
def test_sliding_minimum(values, window_size):
    expected = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert sliding_minimum(np.array(values), window_size).tolist() == expected


@given(SMALL_NUMBERS)
def test_cumulative_count(values):
    expected = [values[:i].count(value) for i, value in enumerate(values)]
    assert cumulative_count(np.array(values)).tolist() == expected


@given(TEXTS)
def test_slices_cover_every_text_once(texts):
    assert [
        text
        for chunk in iter_bounded_slices(pa.array(texts), 16)
        for text in texts[chunk]
    ] == texts


@given(SMALL_NUMBERS.map(sorted), st.integers(1, 9))
def test_rebatching_never_splits_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    actual = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, "key")
        for start, end in pairwise(offsets.tolist())
    ]
    assert actual == [[key] * keys.count(key) for key in sorted(set(keys))]
