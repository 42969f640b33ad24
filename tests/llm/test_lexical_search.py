"""Tests for ranked lexical search against a brute-force reference that scores every document."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from officepulse.llm.lexical_search import InvertedIndex, build_index, search
from officepulse.llm.postings import (
    PostingLists,
    compress_lists,
    decode_varbytes,
    encode_varbytes,
)
from officepulse.llm.queries import benchmark_matches
from officepulse.workspace import scratch_for_block
from tests.llm.support import run_reference_sql, documents, with_clashing_columns
from tests.support import create_df, collect_sorted_rows


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(rows, items, depth):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)

    def compute_bm25(term_freqs, query_terms):
        length_norm = 75 + 25 * term_freqs.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm))
            * query_terms[term]
            for term in term_freqs.keys() & query_terms.keys()
        )

    for item_id, text in items:
        query_terms = Counter(extract_terms(text))
        scored = [
            (doc_id, compute_bm25(term_freqs, query_terms))
            for doc_id, term_freqs in doc_terms
        ]
        ranked = sorted(
            scored, key=lambda entry: (-entry[1], entry[0] is None, entry[0] or 0)
        )
        yield from (
            (item_id, rank, *entry)
            for rank, entry in enumerate(ranked[:depth], 1)
            if entry[1]
        )


def create_items_df(spark, rows):
    return with_clashing_columns(create_df(spark, "item_id long, text string", rows))


def make_skewed_text(rng, num_words):
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(num_words))


def make_random_posting_lists(rng, num_docs, densities):
    """Return a random term-document matrix whose frequencies also serve as impact scores."""
    has_term = rng.random((len(densities), num_docs)) < np.array(densities)[:, None]
    has_term[:, -1] = True
    return has_term * rng.geometric(0.7, has_term.shape)


def build_posting_lists(matrix):
    term_ids, positions = np.nonzero(matrix)
    blocks = compress_lists(
        np.bincount(term_ids),
        positions,
        matrix[term_ids, positions],
        lambda _, freqs: freqs,
    )
    return PostingLists(blocks, matrix.shape[1], lambda _, freqs: freqs)


def reference_top_k(matrix, weights, depth):
    ranked = sorted(enumerate((weights @ matrix).tolist()), key=lambda entry: -entry[1])
    return [entry for entry in ranked[:depth] if entry[1]]


@given(
    st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 16383, 16384]))
)
def test_varbyte_encoding_round_trips(numbers):
    assert (
        decode_varbytes(encode_varbytes(np.array(numbers, np.int64))[0]).tolist()
        == numbers
    )


@pytest.mark.parametrize("seed", range(40))
def test_shard_returns_top_k_with_ties_broken_by_position(seed):
    rng = np.random.default_rng(seed)
    matrix = make_random_posting_lists(rng, rng.integers(1, 5000), rng.random(9) ** 4)
    term_ids = rng.permutation(9)[: rng.integers(1, 10)]
    weights = rng.integers(1, 4, len(term_ids))
    depth = rng.integers(1, 30)
    expected = reference_top_k(matrix[term_ids], weights, depth)
    for threshold in (0, expected[-1][1] - 1, expected[-1][1]):
        actual = build_posting_lists(matrix).best(
            term_ids, weights, matrix[term_ids].max(axis=1), depth, threshold
        )
        assert actual == [
            (position, score) for position, score in expected if score > threshold
        ]


def test_block_max_pruning_skips_blocks_that_global_bounds_cannot():
    matrix = np.zeros((2, 50_000), np.int64)
    matrix[0], matrix[1, ::10] = 1, 10
    matrix[0, 0], matrix[0, 49_990] = 5, 9
    posting_lists = build_posting_lists(matrix)
    weights = np.array([1, 1])
    assert posting_lists.best(np.arange(2), weights, matrix.max(axis=1), 1) == [
        (49_990, 19)
    ]
    # Given only the first list's global upper bound, any document in the second could exceed 15.
    assert 5_000 < posting_lists.postings_read < 6_000


@pytest.mark.parametrize(
    ("shard_bytes", "batch_terms"), [(9000, 200), (1 << 25, 10_000)]
)
def test_ranking_matches_reference_on_edge_case_rows(spark, shard_bytes, batch_terms):
    rng = Random(4)
    texts = [make_skewed_text(rng, rng.randrange(40)) for _ in range(1500)]
    texts += [
        None,
        "",
        "?!",
        "ÉCOLE École école_A-Z9 😟",
        make_skewed_text(rng, 60_000),
        *["tie"] * 30,
    ]
    rows = [
        *zip(rng.sample(range(10**6), len(texts)), texts),
        (None, "tie"),
        *[(-1, "tie")] * 2,
    ]
    queries = [
        None,
        "",
        "absent",
        "tie",
        "tie tie",
        "École a 😟",
        make_skewed_text(rng, 5000),
    ]
    queries += [make_skewed_text(rng, rng.randint(1, 20)) for _ in range(30)]
    items = [*enumerate(queries), (3, "tie"), (None, "w1")]
    index = build_index(documents(spark, rows).repartition(3), shard_bytes=shard_bytes)
    for depth in (5, 40):
        results_df = search(index, create_items_df(spark, items), depth, batch_terms)
        assert Counter(collect_sorted_rows(results_df)) == Counter(
            reference_search(rows, items, depth)
        )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_search_returns_no_rows_without_documents_terms_or_queries(spark, rows, items):
    results_df = search(
        build_index(documents(spark, rows)), create_items_df(spark, items)
    )
    assert (
        results_df.columns == ["item_id", "rank", "doc_id", "score"]
        and results_df.isEmpty()
    )


def test_term_with_very_high_document_frequency_scores_zero(spark):
    index = build_index(documents(spark, [(doc_id, "the") for doc_id in range(1000)]))
    assert search(index, create_items_df(spark, [(1, "the")])).isEmpty()


@pytest.mark.parametrize("count", [0, 300])
def test_saved_index_is_readable_after_scratch_cleanup_and_failed_save(
    spark, tmp_path, count
):
    rng = Random(5)
    index_dir = str(tmp_path / "index [1]")
    rows = [(doc_id, make_skewed_text(rng, 30)) for doc_id in range(count)]
    items = [(item_id, make_skewed_text(rng, 5)) for item_id in range(10)]
    with scratch_for_block(spark):
        index = build_index(documents(spark, rows).repartition(3), shard_bytes=3000)
        index.save(index_dir)
        failing_df = spark.range(1).select(raise_error("lost").cast("long"))
        with pytest.raises(Exception, match="lost"):
            replace(index, lists=index.lists.limit(0), shards=failing_df).save(
                index_dir
            )
    results_df = search(
        InvertedIndex.open(spark, index_dir), create_items_df(spark, items), depth=5
    )
    assert Counter(collect_sorted_rows(results_df)) == Counter(
        reference_search(rows, items, 5)
    )


def test_sample_benchmark_ranking_matches_reference_sql(spark, samples):
    actual = benchmark_matches(spark, samples / "sf0.01").toArrow()
    expected = run_reference_sql("benchmark_matches", samples / "sf0.01")
    assert actual.schema.types == expected.schema.types
    assert (
        collect_sorted_rows(actual) == collect_sorted_rows(expected)
        and len(actual) == 40 * 20
    )
