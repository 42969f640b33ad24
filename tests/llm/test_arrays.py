"""Tests comparing the vectorised text helpers with pure Python implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from officepulse.llm import arrays
from tests.llm.support import windows, split_words

TEXTS = st.lists(st.text("aaab \n\0é😟", max_size=40), min_size=1, max_size=8)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def make_sliced_array(texts):
    return pa.array(["before", *texts, "after"])[1:-1]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = arrays.word_hashes(make_sliced_array(texts))
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert len({*zip(words, hashes)}) == len({*words}) == len({*hashes})


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 7))
def test_windows_do_not_cross_text_boundaries(texts, width):
    hashed = arrays.window_hashes(*arrays.code_points(make_sliced_array(texts)), width)
    assert arrays.distinct_counts(*hashed).tolist() == [
        len(windows(t, width)) for t in texts
    ]
    assert len({*hashed[0]}) == len(
        set().union(*(windows(text, width) for text in texts))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_features_are_counted_per_text(texts):
    row_indices, _, counts = arrays.count_features(
        [arrays.word_hashes(make_sliced_array(texts))], 30
    )
    expected = [
        (i, count)
        for i, text in enumerate(texts)
        for count in Counter(split_words(text)).values()
    ]
    assert sorted(zip(row_indices, counts)) == sorted(expected)


def test_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["", "a" * 5_000, *["b" * 100] * 50]})
    slices = list(arrays.slices([batch[:0], batch], size=1_000))
    assert pa.concat_batches(slices) == batch
    assert max(map(len, slices)) <= 7


def test_sigmoid_does_not_overflow():
    with np.errstate(over="raise"):
        assert arrays.sigmoid(np.array([-1e6, 0, 1e6])).tolist() == [0, 0.5, 1]
