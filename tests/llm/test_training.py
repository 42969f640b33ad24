"""Tests for training data sampling."""

from __future__ import annotations

from collections import Counter

import pytest

from officepulse.llm.training import training_sample, limit_sample_bytes
from tests.llm.support import documents, is_held_out, create_labels_df
from tests.support import create_df, collect_sorted_rows


def test_sample_respects_size_limit_with_duplicate_ids(spark):
    docs_df = documents(spark, [(n % 100, f"{n % 100} {n}") for n in range(1_000)])
    labels_df = create_labels_df(spark, "label", [(n, 1) for n in range(100)])
    texts = [
        text
        for (text,) in collect_sorted_rows(
            training_sample(docs_df, labels_df, 30), "text"
        )
    ]
    assert len(texts) == 30 and not any(
        is_held_out(int(text.split()[0])) for text in texts
    )


def test_balanced_sample_represents_minority_class_equally(spark):
    docs_df = documents(spark, [(n, str(n)) for n in range(5_000)])
    labels_df = create_labels_df(
        spark, "label", [(n, int(n % 20 == 0)) for n in range(5_000)]
    )
    sample_df = training_sample(docs_df, labels_df, 200, balanced=True)
    assert Counter(collect_sorted_rows(sample_df, "label"))[1,] == pytest.approx(
        100, abs=20
    )


def test_byte_limit_drops_longest_texts_first(spark):
    texts = ["long " * 1000, *(f"é{n:02}" for n in range(30))]
    sample_df = create_df(spark, "rank long, text string", list(enumerate(texts)))
    assert collect_sorted_rows(limit_sample_bytes(sample_df, 43), "rank") == [
        (n,) for n in range(1, 11)
    ]
    assert limit_sample_bytes(sample_df, 5120).count() == 31
