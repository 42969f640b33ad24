"""Connected components for graphs of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration rehashes the nodes
and maps every node to its lowest-ranked neighbour, shrinking the graph by a constant fraction. Each
task also merges the components of its local edges, so long chains collapse much faster than that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from officepulse.operators.joins import skew_aware_join
from officepulse.workspace import materialize, materialize_measured, release

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label every ``node`` in the non-null ``left`` and ``right`` columns with its ``component``.

    The label is an arbitrary node of the component. Each task processes ``edges_per_block`` edges
    at a time, and the edges of a high-degree node are split across several tasks.
    """
    remaining_edges = edges.select("left", "right").distinct()
    mappings = []
    stale_dfs = []
    for iteration in count():
        edges, metrics = materialize_measured(remaining_edges, edges=F.count("*"))
        release(*stale_dfs)
        mapping, converged = _contract(
            edges, iteration, metrics["edges"], edges_per_block
        )
        mappings.append(mapping)
        stale_dfs = [edges]
        if converged:
            break
        remaining_edges = _remap_edges(edges, mapping)
    release(*stale_dfs)
    labels = mappings.pop()
    while mappings:
        mapping = mappings.pop()
        contracted_labels = labels
        labels = materialize(
            skew_aware_join(
                mapping,
                contracted_labels.toDF("component", "final"),
                "component",
                "left",
            ).select("node", coalesce("final", "component").alias("component"))
        )
        release(mapping, contracted_labels)
    return labels


def with_component(
    members: DataFrame, edges: DataFrame, **aggregations: Column
) -> DataFrame:
    """Replace each member's ``node`` column with aggregates over its connected component.

    An isolated node forms its own component.
    """
    labelled = materialize(
        skew_aware_join(members, connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .drop("node")
    )
    component_stats = labelled.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return skew_aware_join(labelled, component_stats, "component").drop("component")


def _contract(
    edges: DataFrame, seed: int, edge_count: int, edges_per_block: int
) -> tuple[DataFrame, bool]:
    """Run one contraction step and return each node's representative and a convergence flag.

    The step has converged if all tasks pick the same representatives, which leaves no edges. Once
    the graph fits in a single block, no shuffle or conflict resolution is needed.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    is_single_block = edge_count <= edges_per_block
    symmetric_edges = edges.union(edges.select("right", "left")).hint(
        "rebalance", "left"
    )
    ranked = (edges.coalesce(1) if is_single_block else symmetric_edges).withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("left", "right")
        }
    )
    local_roots = ranked.mapInArrow(
        _make_block_merger(edges_per_block),
        f"node {node_type}, rank bigint, root {node_type}",
    )
    if is_single_block:
        return (
            materialize(local_roots.select("node", col("root").alias("component"))),
            True,
        )
    mapping = local_roots.groupBy("node").agg(
        F.min(struct("rank", "root"))["root"].alias("component"),
        (F.min("root") != F.max("root")).alias("disputed"),
    )
    observation = Observation()
    observed = mapping.observe(observation, count_if("disputed").alias("disputes"))
    return materialize(observed.drop("disputed")), not observation.get["disputes"]


def _remap_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = skew_aware_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    endpoints = ("new_left", "new_right")
    cross_edges = edges.filter(col("new_left") != col("new_right"))
    return cross_edges.select(
        least(*endpoints).alias("left"), greatest(*endpoints).alias("right")
    ).distinct()


def _make_block_merger(
    edges_per_block: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that maps each node to the lowest-ranked node reachable in its block."""

    def merge(block: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            block["left"].chunks + block["right"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([block["left_rank"], block["right_rank"]])
        rank_order = np.argsort(ranks)
        positions = np.argsort(rank_order)
        left, right = positions[codes].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            left, right = parent[left], parent[right]
        roots = rank_order[parent[positions]]
        return pa.record_batch(
            {"node": nodes, "rank": ranks[roots], "root": nodes.take(roots)}
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows > edges_per_block:
                yield merge(buffer.slice(0, edges_per_block))
                buffer = buffer.slice(edges_per_block)
        if buffer is not None and buffer.num_rows:
            yield merge(buffer)

    return merge_blocks
