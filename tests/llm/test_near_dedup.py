"""Tests for near-duplicate document detection against an all-pairs reference."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from officepulse.llm import linking
from officepulse.llm.families import narrow_groups
from officepulse.llm.line_dedup import LINE_MINHASH
from officepulse.llm.linking import link_groups, spanning_forest
from officepulse.llm.near_dedup import (
    DOCUMENT_MINHASH,
    drop_near_duplicates,
    find_near_copies,
)
from officepulse.llm.queries import near_duplicates
from officepulse.llm.similarity import cluster_similar_texts
from tests.llm.support import (
    run_reference_sql,
    documents,
    prose,
    reference_components,
    windows,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def changed(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = prose(rng, 1)
    return " ".join(words)


def shingles(text: str | None) -> set:
    return windows(split_words((text or "").encode().lower().decode()), 5)


def test_connected_components_match_all_pairs_reference(spark):
    rng = Random(1)
    base_text = prose(rng, 100)
    passage = prose(rng, 70)
    long_text = prose(rng, 40_000)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(changed(rng, edit_chain[-1], 2))
    texts = [
        *(changed(rng, base_text, rng.randrange(5)) for _ in range(300)),
        *(f"{passage} {prose(rng, rng.randrange(5, 60))}" for _ in range(150)),
        *edit_chain,
        *("a b c d e f g h", "a b c d e f g", "i j k l m n o", "i j k l m n"),
        *("One  two", "one\tTWO", "one two three", "É", "é", None, None, "", " \n"),
        *(
            long_text,
            changed(rng, long_text, 500),
            long_text[:100_000] + prose(rng, 20_000),
        ),
    ]
    rng.shuffle(texts)
    shingle_sets = dict(enumerate(map(shingles, texts)))
    canonical_ids = reference_components(shingle_sets, 75)
    results_df = find_near_copies(documents(spark, enumerate(texts)).repartition(3))
    assert collect_sorted_rows(results_df) == [
        (n, len(shingle_sets[n]), canonical_ids[n], canonical_ids[n] == n)
        for n in shingle_sets
    ]


EDGE_CASE_ROWS = [
    *((2, "a b", "y"), (2, "a b", "x"), (2, "other"), (None, "A b"), (5, "a b")),
    *((None, "alone"), (6, None), (7, None)),
]


def test_handles_null_and_duplicate_ids(spark):
    assert collect_sorted_rows(find_near_copies(documents(spark, EDGE_CASE_ROWS))) == [
        *((None, 1, None, True), (None, 1, 2, False), *[(2, 1, 2, True)] * 3),
        *((5, 1, 2, False), (6, 0, 6, True), (7, 0, 7, True)),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "lang") == [
        *((None, "alone", None), (2, "a b", "x"), (2, "other", None)),
        *((6, None, None), (7, None, None)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_copies(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, samples):
    actual = near_duplicates(spark, samples / "sf0.01").toArrow()
    expected = run_reference_sql("near_duplicates", samples / "sf0.01")
    assert (actual.column_names, collect_sorted_rows(actual)) == (
        expected.column_names,
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize(("shared", "own"), [(0, 200), (104, 50), (304, 50), (16, 2)])
def test_packed_signatures_give_unbiased_jaccard_estimates(shared, own):
    rng, minhash = Random(2), DOCUMENT_MINHASH
    prefixes = [prose(rng, shared) for _ in range(200)]
    texts_by_side = [
        [f"{prefix} {prose(rng, own)}" for prefix in prefixes] for _ in range(2)
    ]
    left, right = (
        minhash.packed(minhash.minima(pa.array(texts))) for texts in texts_by_side
    )
    a = shingles(texts_by_side[0][0])
    b = shingles(texts_by_side[1][0])
    assert left.shape == (200, 96)
    assert minhash.estimate(left, right).mean() == pytest.approx(
        len(a & b) / len(a | b), abs=0.01
    )


@pytest.mark.parametrize("size", [8, 40, 400])
def test_candidate_filters_have_no_false_negatives_at_similarity_threshold(size):
    rng = Random(3)
    minhash = DOCUMENT_MINHASH
    num_pairs = 1_000
    full_texts = [prose(rng, size + 4) for _ in range(num_pairs)]
    texts = pa.array(
        full_texts + [" ".join(text.split()[: -size // 4]) for text in full_texts]
    )
    signatures = minhash.minima(texts)
    pair_indices = np.arange(2 * num_pairs).reshape(2, -1)
    band_keys = minhash.band_keys(signatures)
    packed = [row.tobytes() for row in minhash.packed(signatures)]
    assert (band_keys[:num_pairs] == band_keys[num_pairs:]).any(axis=1).all()
    assert minhash.may_be_similar(pa.array(packed))(*pair_indices).all()
    assert minhash.are_similar(texts)(*pair_indices).all()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 25)), min_size=1, max_size=40)
)
def test_spanning_forest_uses_fewest_edges_within_each_tile(members):
    tiles, values = np.array(sorted(members, key=lambda member: member[0])).T

    def are_similar(left, right):
        return abs(values[left] - values[right]) <= 1

    left, right = spanning_forest(tiles, np.arange(len(tiles)), are_similar)
    run_starts = {
        (tile, value) for tile, value in members if (tile, value - 1) not in members
    }
    edges_by_node = {
        n: {(a, b) for a, b in zip(left, right) if n in (a, b)}
        for n in range(len(tiles))
    }
    assert are_similar(left, right).all() and (tiles[left] == tiles[right]).all()
    assert (
        len(tiles) - len(left)
        == len({*reference_components(edges_by_node, 1).values()})
        == len(run_starts)
    )


def test_group_split_across_tiles_preserves_connectivity(spark):
    def make_adjacency_predicate(payloads):
        values = np.array(payloads.to_pylist(), int)
        return lambda left, right: abs(values[left] - values[right]) == 1

    values = [value for value in range(600) if value % 150]
    rows = [([1], value, str(value)) for value in values]
    nodes_df = create_df(spark, "groups array<long>, node long, payload string", rows)
    components = dict(
        collect_sorted_rows(
            link_groups(nodes_df, make_adjacency_predicate, tile_bytes=20_000)
        )
    )
    assert sorted(components) == values
    assert (
        len({(v // 150, components[v]) for v in values})
        == len({*components.values()})
        == 4
    )


@pytest.fixture
def seats(monkeypatch):
    """Record, per call, how many rows are assigned to tiles after the anchor comparisons."""

    def record_row_count(*tables, original_fn=linking._stray_tiles):
        row_counts.append((tiles_df := original_fn(*tables)).count())
        return tiles_df

    row_counts = []
    monkeypatch.setattr(linking, "_stray_tiles", record_row_count)
    return row_counts


def compute_component_ids(spark, texts, minhash):
    """Map each text's index to the lowest index in its component, using very small tiles."""
    items_df = create_df(spark, "number long, text string", list(enumerate(texts)))
    components = dict(
        collect_sorted_rows(
            cluster_similar_texts(items_df, len(texts), minhash, tile_bytes=20_000)
        )
    )
    canonical_ids = {
        component: index for index, component in reversed(components.items())
    }
    return {
        index: canonical_ids.get(components.get(index), index)
        for index in range(len(texts))
    }


@pytest.mark.parametrize(
    "minhash", [DOCUMENT_MINHASH, LINE_MINHASH], ids=["documents", "lines"]
)
def test_skips_comparisons_between_clusters_with_similar_templates(
    spark, seats, minhash
):
    rng = Random(5)
    template = prose(rng, 80)
    parts = [prose(rng, 22) for _ in range(3)]
    # No part is unique to a variant: every pair of variants shares one.
    variants = [
        f"{prefix} {template} {suffix}" for prefix, suffix in combinations(parts, 2)
    ]
    texts = [f"{variant} {index}" for index in range(400) for variant in variants]
    assert compute_component_ids(spark, texts, minhash) == {
        n: n % 3 for n in range(len(texts))
    }
    assert sum(seats) < len(texts)


def test_finds_single_link_between_clusters_among_unmatched_rows(spark):
    rng = Random(6)
    template = prose(rng, 100)
    suffixes = [prose(rng, 18) for _ in range(3)]
    edit_counts = [0] * 60 + [1] * 30 + [3, 4] * 10
    texts = [
        changed(rng, f"{template} {suffix} {index}", num_edits)
        for index, num_edits in enumerate(edit_counts)
        for suffix in suffixes
    ]
    texts.append(f"{template} {suffixes[0]} {suffixes[1]}")
    expected = reference_components(dict(enumerate(map(shingles, texts))), 75)
    assert expected[1] == 0 and expected[2] == 2
    assert compute_component_ids(spark, texts, DOCUMENT_MINHASH) == expected


@pytest.mark.parametrize("seed", range(2))
def test_narrow_groups_preserves_similar_pairs_across_components(spark, seed):
    rng = Random(seed)
    words = prose(rng, 60).split()
    spans = [
        (3 * (n % 5) + rng.randrange(6), rng.randrange(45, 60)) for n in range(200)
    ]
    texts = [
        changed(rng, " ".join(words[start:end]), rng.randrange(2))
        for start, end in spans
    ]
    labels = [n % 5 if n < 150 else n for n in range(200)]
    nodes_df = create_df(spark, "node long, text string", list(enumerate(texts)))
    single_group_rows = [(node, label, 7) for node, label in enumerate(labels)]
    members_df = create_df(
        spark, "node long, label long, group long", single_group_rows
    )
    groups_by_node = defaultdict(set)
    shingle_sets = list(map(shingles, texts))
    for node, _, group in collect_sorted_rows(
        narrow_groups(nodes_df, DOCUMENT_MINHASH, members_df)
    ):
        groups_by_node[node].add(group)
    assert 20 < len(groups_by_node) < 200
    for a, b in combinations(range(200), 2):
        if labels[a] != labels[b] and 4 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 3 * len(shingle_sets[a] | shingle_sets[b]):
            assert groups_by_node[a] & groups_by_node[b]


def test_skips_comparisons_between_texts_sharing_only_a_passage(spark, seats):
    rng = Random(4)
    passage = prose(rng, 104)
    texts = [f"{passage} {prose(rng, 50)}" for _ in range(600)]
    texts += [f"{text} end" for text in texts[:3]]
    items_df = create_df(spark, "number long, text string", list(enumerate(texts)))
    components = dict(
        collect_sorted_rows(
            cluster_similar_texts(
                items_df, len(texts), DOCUMENT_MINHASH, tile_bytes=5_000
            )
        )
    )
    assert [components[n] for n in (0, 1, 2)] == [
        components[n] for n in (600, 601, 602)
    ]
    assert len({*components.values()}) == len(components) - 3
    assert sum(seats) < len(texts)
