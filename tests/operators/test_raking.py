"""Tests for in-memory and join-based raking (iterative proportional fitting)."""

from __future__ import annotations

import pytest

from officepulse.operators.raking import rake
from tests.support import create_df, collect_sorted_rows

SCHEMA = (
    "skill string, device string, sampled long, skill_total long, device_total long"
)
CELLS = [
    ("a", "x", 1, 30, 40),
    ("a", "y", 4, 30, 60),
    ("b", "x", 3, 70, 40),
    ("b", "y", 2, 70, 60),
]
TARGETS = {"skill": "skill_total", "device": "device_total"}


def weights(spark, iterations, **options):
    raked_df = rake(
        create_df(spark, SCHEMA, CELLS), "sampled", TARGETS, iterations, **options
    )
    return [
        weight
        for _, _, weight in collect_sorted_rows(raked_df, "skill", "device", "weight")
    ]


def test_weighted_counts_converge_to_both_marginal_totals(spark):
    ax, ay, bx, by = (
        weight * cell[2] for weight, cell in zip(weights(spark, 50), CELLS)
    )
    assert [ax + ay, bx + by, ax + bx, ay + by] == pytest.approx([30, 70, 40, 60])


def test_join_based_raking_matches_in_memory_weights(spark):
    assert weights(spark, 3, max_cells_in_memory=3) == pytest.approx(
        weights(spark, 3), rel=1e-12
    )
