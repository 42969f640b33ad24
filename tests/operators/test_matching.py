"""Tests for substring and fuzzy joins against brute-force pairwise comparison."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import pytest

from officepulse.operators.matching import (
    substring_join,
    fuzzy_join,
    generate_fuzzy_candidates,
)
from tests.support import create_df, collect_sorted_rows

ALPHABET = "ab 😟"


def texts(rng: Random, count: int, length_limit: int) -> list[str]:
    generated = (
        "".join(rng.choices(ALPHABET, k=rng.randrange(length_limit)))
        for _ in range(count)
    )
    return sorted({"", *generated})


def apply_random_edits(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def column(spark, name, values):
    return create_df(spark, f"{name} string", [(value,) for value in [*values, None]])


def test_substring_join_returns_each_pair_once(spark):
    rng = Random(1)
    names = texts(rng, 80, 14)
    substrings = texts(rng, 60, 6)
    matches_df = substring_join(
        column(spark, "n", names), "n", column(spark, "s", substrings), "s"
    )
    assert collect_sorted_rows(matches_df, "n", "s") == [
        (n, s) for n in names for s in substrings if s in n
    ]


def test_substring_join_matches_at_end_of_long_name(spark):
    name = "x" * 5_000 + "Oak"
    matches_df = substring_join(
        column(spark, "n", [name]), "n", column(spark, "s", ["Oak"]), "s"
    )
    assert collect_sorted_rows(matches_df, "s") == [("Oak",)]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, limit):
    rng = Random(limit)
    ref_names = texts(rng, 40, 45)
    names = sorted({apply_random_edits(rng, text) for text in ref_names * 3})
    matches_df = fuzzy_join(
        column(spark, "n", names), "n", column(spark, "k", ref_names), "k", limit
    )
    pairs = (
        (name, ref, edit_distance(name, ref)) for name in names for ref in ref_names
    )
    assert collect_sorted_rows(matches_df, "n", "k", "distance") == [
        pair for pair in pairs if pair[2] <= limit
    ]


@pytest.mark.parametrize("limit", [1, 2])
def test_fuzzy_join_finds_all_matches_with_skewed_signatures(spark, monkeypatch, limit):
    monkeypatch.setattr("officepulse.operators.matching.MAX_NAMES_PER_SIGNATURE", 1)
    rng = Random(limit)
    ref_names = [f"advice at {text} for all" for text in texts(rng, 40, 7)]
    names = sorted({apply_random_edits(rng, text) for text in ref_names * 2})
    matches_df = fuzzy_join(
        column(spark, "n", names), "n", column(spark, "k", ref_names), "k", limit
    )
    pairs = (
        (name, ref, edit_distance(name, ref)) for name in names for ref in ref_names
    )
    expected = sorted(pair for pair in pairs if pair[2] <= limit)
    assert collect_sorted_rows(matches_df, "n", "k", "distance") == expected


def test_candidate_count_scales_linearly_with_long_common_prefix(spark):
    def count_candidates(num_names: int) -> int:
        rng = Random(num_names)
        prefix = "national network of local advice offices, "
        ref_names = [
            prefix + "".join(rng.choices(ascii_lowercase, k=7))
            for _ in range(num_names)
        ]
        names_df = column(spark, "n", [name[:-1] + "?" for name in ref_names])
        return generate_fuzzy_candidates(
            names_df, "n", column(spark, "k", ref_names), "k", 2
        ).count()

    assert count_candidates(1_200) < 4.5 * count_candidates(300)
