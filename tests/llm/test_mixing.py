"""Tests for mixing sources to target weights."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, count, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from officepulse.llm.corpus import document_key, read_table
from officepulse.llm.mixing import (
    MixConfig,
    capped_targets,
    assign_blocks_to_shards,
    mix_sources,
    compute_shard_allocation,
)
from officepulse.llm.queries import STANDARD_MIX_CONFIG, source_mix
from tests.llm.support import documents
from tests.support import collect_sorted_rows

RECIPE = MixConfig(weights=(5, 2, 1), block_words=100, min_shards=5)


def make_corpus():
    rng = Random(1)
    sources = ["B"] * 10 + ["a"] * 400 + ["é"] * 150 + [None] * 250
    return [
        (n, "w " * rng.randint(1, 60), None, source) for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, make_corpus()), RECIPE)


def test_capped_targets_redistributes_excess_to_uncapped_sources():
    assert capped_targets([10, 20, 170, 0], [5, 2, 1, 5], Fraction(200), 3) == [
        30,
        60,
        110,
        0,
    ]
    assert capped_targets([10, 90], [1, 0], Fraction(100), 3) == [30, 0]


def test_sources_approximate_targets_by_repeating_whole_documents_evenly(mix):
    ledger = mix.ledger().toArrow().to_pandas().fillna({"source": "null"})
    source_totals = ledger.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    capped_target = 3 * source_totals["size"]["B"]
    words_per_weight = (source_totals["size"].sum() - capped_target) / 8
    expected = {
        "B": capped_target,
        "a": 2 * words_per_weight,
        "é": words_per_weight,
        "null": 5 * words_per_weight,
    }
    assert source_totals["target"].to_dict() == pytest.approx(expected)
    assert (source_totals["taken"] - source_totals["target"]).abs().max() <= 3
    repeat_counts = (
        (ledger["taken"] / ledger["size"]).groupby(ledger["source"]).agg(set).to_dict()
    )
    assert (repeat_counts["B"], repeat_counts["a"], repeat_counts["é"]) == (
        {3},
        {0, 1},
        {0, 1},
    )


def test_mixed_corpus_matches_ledger_and_shards_interleave_sources(mix):
    mixed_corpus = mix.documents("part").toArrow()
    ledger_rows = collect_sorted_rows(mix.ledger(), "doc_id", "size", "taken")
    repeat_counts = {doc_id: taken // size for doc_id, size, taken in ledger_rows}
    assert mixed_corpus.column_names == [*mix.docs.columns, "part"]
    assert Counter(mixed_corpus["doc_id"].to_pylist()) == Counter(repeat_counts)
    assert {(part, "a") for part in range(5)} < {
        *collect_sorted_rows(mixed_corpus, "part", "source")
    }
    sources = mixed_corpus["source"].to_pylist()
    assert (
        sum(prev != curr for prev, curr in zip(sources, sources[1:])) > len(sources) / 2
    )


def reference_shards(quotas, num_shards, seed):
    """Map each block to a shard by recursively splitting explicit per-source block lists."""
    strides, offsets = np.random.default_rng(seed).integers([quotas, quotas]).tolist()

    def permute_blocks(source_id, quota):
        stride = next(n for n in count(strides[source_id]) if math.gcd(n, quota) == 1)
        return [
            (source_id, (stride * i + offsets[source_id]) % quota) for i in range(quota)
        ]

    def split(blocks, low, high):
        if high - low == 1:
            return {block: low for source_blocks in blocks for block in source_blocks}
        middle = (low + high) // 2
        sizes = [len(source_blocks) for source_blocks in blocks]
        left_capacity = (
            sum(quotas) * middle // num_shards - sum(quotas) * low // num_shards
        )
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(sizes, left_capacity)
        left, right = zip(
            *(
                (source_blocks[:n], source_blocks[n:])
                for source_blocks, n in zip(blocks, left_counts)
            )
        )
        return split(left, low, middle) | split(right, middle, high)

    return split(
        [permute_blocks(*source) for source in enumerate(quotas)], 0, num_shards
    )


def reference_blocks(ordered_docs, target, block_words):
    """Return one source's sampled ``(doc_id, block)`` assignments and its block quota."""
    offsets = list(accumulate((size for _, size in ordered_docs), initial=0))
    (epochs, remainder), blocks_per_epoch = divmod(round(target), offsets[-1]), -(
        -offsets[-1] // block_words
    )
    prefix_len = sum(end <= remainder for end in offsets[1:])
    quota = epochs * blocks_per_epoch - (-remainder // block_words)
    shortfall = remainder - offsets[prefix_len]
    assignments = [
        (doc_id, epoch * blocks_per_epoch + offset // block_words)
        for epoch, epoch_docs in enumerate(
            [ordered_docs] * epochs + [ordered_docs[:prefix_len]]
        )
        for (doc_id, _), offset in zip(epoch_docs, offsets)
    ]
    best_fit_id, size = min(
        ordered_docs[prefix_len:], key=lambda entry: abs(entry[1] - shortfall)
    )
    return (
        assignments + [(best_fit_id, quota - 1)] * (abs(size - shortfall) < shortfall),
        quota,
    )


def test_sample_corpus_shard_assignment_matches_reference(spark, samples):
    docs = read_table(spark, samples / "sf0.01", "documents")
    config = STANDARD_MIX_CONFIG
    seeded_hash = xxhash64(lit(config.seed), document_key("source"))
    sort_keys = dict(collect_sorted_rows(docs.select("doc_id", seeded_hash)))
    ledger = source_mix(spark, samples / "sf0.01").collect()
    sorted_rows = sorted(ledger, key=lambda row: (row.source, sort_keys[row.doc_id]))
    sources = [
        reference_blocks(
            [(row.doc_id, row.size) for row in rows], target, config.block_words
        )
        for (_, target), rows in groupby(
            sorted_rows, lambda row: (row.source, row.target)
        )
    ]
    shard_by_block = reference_shards(
        [quota for _, quota in sources], config.min_shards, config.seed
    )
    assert sorted(
        (row.doc_id, location.shard) for row in ledger for location in row.places
    ) == sorted(
        (doc_id, shard_by_block[source_id, block])
        for source_id, (assignments, _) in enumerate(sources)
        for doc_id, block in assignments
    )


def test_ledger_records_document_positions_in_mixed_corpus(mix):
    output_rows = mix.documents("part").select("part", "doc_id").collect()
    shards = groupby(output_rows, lambda row: row.part)
    ledger_positions = [
        (*location, row.doc_id)
        for row in mix.ledger().collect()
        for location in row.places
    ]
    assert sorted(ledger_positions) == sorted(
        (part, position, row.doc_id)
        for part, rows in shards
        for position, row in enumerate(rows)
    )


def test_sampling_is_independent_of_row_order_and_partitioning(spark, mix):
    reordered_mix = mix_sources(
        documents(spark, make_corpus()[::-1]).repartition(4), RECIPE
    )
    assert collect_sorted_rows(reordered_mix.draws) == collect_sorted_rows(mix.draws)


def test_each_block_is_assigned_once_and_shards_are_balanced(spark):
    quotas = np.array([90, 0, 1, 36])
    assignments = collect_sorted_rows(assign_blocks_to_shards(spark, quotas, 7, seed=3))
    assert [row[:2] for row in assignments] == [
        (n, b) for n, q in enumerate(quotas) for b in range(q)
    ]
    assert {*Counter(shard for *_, shard in assignments).values()} == {18, 19}


def test_shard_allocation_matches_global_shuffle_distribution():
    counts = [
        compute_shard_allocation(np.array([300, 700]), 10, 6, seed)[1][0]
        for seed in range(2_000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.3)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        *[(1, "x y", None, "a")] * 2,
        *((None, "x", None, "a"), (2, None, None, "a"), (3, "", None, "empty")),
        *((1, "x y", None, "unused"), (4, "w " * 200_000, None, "long")),
    ]
    config = MixConfig(weights={"a": 1, "empty": 1, "long": 1})
    assert collect_sorted_rows(
        mix_sources(documents(spark, rows), config).ledger().drop("places")
    ) == [
        (None, 1, 5, 15.0, 3, "a"),
        (1, 2, 2, 0.0, 0, "unused"),
        *[(1, 2, 5, 15.0, 6, "a")] * 2,
        (2, 0, 5, 15.0, 0, "a"),
        (3, 0, 0, 0.0, 0, "empty"),
        (4, 200_000, 200_000, 199_992.0, 200_000, "long"),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), RECIPE)
    assert mix.ledger().isEmpty() and mix.documents().isEmpty()


def test_raises_when_max_sources_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 sources"):
        mix_sources(
            documents(spark, make_corpus()), MixConfig(weights=(1,), max_sources=3)
        )
