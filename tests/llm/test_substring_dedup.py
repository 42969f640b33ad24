"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import math
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from officepulse.llm.queries import repeated_passages
from officepulse.llm.stretches import find_shared_segments
from officepulse.llm.substring_dedup import ShardingConfig, dedup_substrings
from officepulse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import run_reference_sql, documents, prose, split_words
from tests.support import create_df, collect_sorted_rows

TEXTS = st.text("abc", max_size=14)


def reference_dedup(rows, width):
    def windows(words):
        return (
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    def sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: sort_key(row[0])):
        for window in windows(split_words(text)):
            first_seen.setdefault(window, sort_key(doc_id))
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start, window in enumerate(windows(words)):
            if first_seen[window] < sort_key(doc_id):
                removed.update(range(start, start + width))
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(words)), removed.__contains__)
            if is_dup
        ]
        retained = tuple(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, retained, len(words), len(removed), tuple(
            (run[0], run[-1] + 1) for run in runs
        )


def normalize_result(result_df):
    return Counter(
        (
            row.doc_id,
            tuple(split_words(row.text)),
            *row[2:4],
            tuple(map(tuple, row.spans)),
        )
        for row in result_df.collect()
    )


def make_corpus_with_duplicates(rng):
    """Generate exact duplicates, near-duplicates, shared passages and repetitive texts."""
    passages = [prose(rng, rng.randint(5, 40)) for _ in range(12)]
    texts = [
        " \n".join(rng.choices(passages, k=3)) + "\t" + prose(rng, 9)
        for _ in range(120)
    ]
    original = prose(rng, 90).split()
    for _ in range(80):
        texts.append(
            " ".join(w if rng.random() > 0.04 else prose(rng, 1) for w in original)
        )
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    texts += [
        None,
        "",
        " \n ",
        "a " * 300,
        "a b " * 90,
        "b a " * 7,
        "é\xa0😟 " * 30,
        "É\xa0😟 " * 30,
    ]
    texts += texts[::5]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *rows[:9],
        (None, texts[0]),
        (rows[1][0], texts[130]),
        (None, prose(rng, 30)),
    ]


@given(
    st.lists(st.tuples(st.integers(0, 4), TEXTS), max_size=6), TEXTS, st.integers(0, 5)
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    texts, query, before
):
    earlier = ["", *(text for doc_no, text in texts if doc_no < before)]
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(query[end - size : end] in t for t in earlier)
        )
        for end in range(1, len(query) + 1)
    ]
    automaton = SuffixAutomaton.of(texts)
    assert automaton.matching_statistics(query, before) == expected
    assert len(automaton.edges) <= 1 + 2 * sum(len(text) for _, text in texts)


def test_reports_only_maximal_matches_meeting_min_length():
    automaton = SuffixAutomaton.of(
        [(0, "abcde"), (0, "cdefg"), (0, "xy"), (1, "abcdefgxy")]
    )
    assert list(automaton.maximal_matches("abcdefgxy", before=1, shortest=3)) == [
        (0, 5),
        (2, 7),
    ]


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(anchor_words=3, max_variants=10**6, broadcast_anchors=10**5),
        ShardingConfig(
            anchor_words=4, max_variants=3, lane_stretches=5, broadcast_bytes=0
        ),
        ShardingConfig(broadcast_bytes=3000, shard_bytes=4000),
    ],
    ids=["all broadcast", "crowded anchors in many lanes", "windows as anchors"],
)
def test_dedup_matches_reference_on_edge_cases_regardless_of_sharding(spark, sharding):
    rows = make_corpus_with_duplicates(Random(5))
    result_df = dedup_substrings(documents(spark, rows), 12, sharding)
    assert normalize_result(result_df) == Counter(reference_dedup(rows, 12))


def test_fifty_word_threshold_applies_to_matches_at_end_of_long_text(spark):
    words = prose(Random(6), 150_000).split()
    last_50 = " ".join(words[-50:])
    last_49 = " ".join(words[-49:])
    rows = [
        (1, " ".join(words)),
        (2, f"one\n\ttwo {last_50}\n three "),
        (3, last_49),
        (4, last_50),
    ]
    actual = collect_sorted_rows(
        dedup_substrings(documents(spark, rows)), "doc_id", "text", "n_removed"
    )
    assert actual == [
        (*rows[0], 0),
        (2, "one\n\ttwo three ", 50),
        (3, last_49, 0),
        (4, "", 50),
    ]


def test_phrase_in_every_document_does_not_exceed_max_variants_per_anchor(spark):
    rng, phrase = Random(7), prose(Random(8), 60)
    rows = [(n, n, f"{prose(rng, 40)} {phrase} {prose(rng, 40)}") for n in range(400)]
    texts_df = create_df(spark, "doc_no long, fingerprint long, text string", rows)
    segments_df = find_shared_segments(
        texts_df, window_words=50, anchor_words=16, max_variants=8
    )
    assert segments_df.select("doc_no").distinct().count() == 400
    variant_counts_df = segments_df.groupBy("anchor").agg(count_distinct("content"))
    assert max(count for _, count in collect_sorted_rows(variant_counts_df)) <= 8


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_dedup_handles_corpus_without_words(spark, rows):
    result_df = dedup_substrings(documents(spark, rows))
    assert collect_sorted_rows(result_df) == [
        (doc_id, "", 0, 0, []) for doc_id, _ in rows
    ]


def test_dedup_matches_reference_sql_on_sample_corpus(spark, samples):
    expected = run_reference_sql("repeated_passages", samples / "sf0.01")
    assert collect_sorted_rows(
        repeated_passages(spark, samples / "sf0.01")
    ) == collect_sorted_rows(expected)
    assert (
        0
        < sum(expected["n_removed"].to_pylist())
        < sum(expected["n_words"].to_pylist())
    )
