"""Tests for connected components and hierarchy operators against naive graph traversal."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from officepulse.operators.components import connected_components
from officepulse.operators.hierarchy import subtree_totals, walk_to_roots
from tests.support import create_df, collect_sorted_rows


def make_parent_map() -> dict[int, int | None]:
    """Build a graph with a deep chain, a wide star, a long cycle with a tail, and random edges."""
    rng = Random(2)
    return {
        **{node: node - 1 for node in range(70)},
        **dict.fromkeys(range(100, 160), 100),
        **{node: 200 + (node - 199) % 37 for node in range(200, 237)},
        **{node: node + 1 for node in range(190, 200)},
        **{node: rng.choice([None, *range(300, 345)]) for node in range(300, 340)},
    }


def get_ancestor_path(parents: dict[int, int | None], node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("edges_per_block", [25, 1_000_000])
def test_components_are_independent_of_edge_partitioning(spark, edges_per_block):
    rng = Random(3)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    pairs = nodes[600:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    components_df = connected_components(
        create_df(spark, "left long, right long", edges * 2), edges_per_block
    )
    members = defaultdict(list)
    for node, component in collect_sorted_rows(components_df, "node", "component"):
        members[component].append(node)
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert sorted(members.values()) == sorted(map(sorted, expected))


def test_walk_to_roots_finds_roots_and_flags_cycles(spark):
    parents = make_parent_map()
    marks = {node: f"mark {node}" if node % 9 == 0 else None for node in parents}
    expected = []
    for node in sorted(parents):
        path = get_ancestor_path(parents, node)
        if parents[path[-1]] in path[:-1]:
            expected.append((node, None, None, None, True))
        else:
            inherited_mark = next(filter(None, map(marks.get, path)), None)
            expected.append((node, path[-1], len(path) - 1, inherited_mark, False))
    rows = [(node, parents[node], marks[node]) for node in parents]
    nodes_df = create_df(spark, "id long, parent long, mark string", rows)
    assert collect_sorted_rows(walk_to_roots(nodes_df, "mark")) == expected


@pytest.mark.parametrize(
    "parents", [make_parent_map(), {1: None, 2: 1, 3: 2}, {1: 2, 2: 1}]
)
def test_subtree_totals_count_each_node_once_per_ancestor(spark, parents):
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(get_ancestor_path(parents, node), node))
    nodes_df = create_df(
        spark,
        "id long, parent long, load long",
        [(n, p, n) for n, p in parents.items()],
    )
    assert collect_sorted_rows(
        subtree_totals(nodes_df, ["load"]), "id", "subtree_load"
    ) == sorted(totals.items())
