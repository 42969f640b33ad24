"""Traversal and aggregation of parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer doubling: each iteration joins every node to the node it points to and
copies that node's pointer, so a chain of a million links takes twenty iterations. The state is
always one row per node; node-ancestor pairs are never enumerated.

``nodes`` has one row per ``id``, and a ``parent`` that may be null, unknown or the node itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    nullif,
    struct,
    when,
)

from officepulse.operators.joins import skew_aware_join
from officepulse.workspace import materialize_measured, release


def walk_to_roots(nodes: DataFrame, value_col: str) -> DataFrame:
    """Return each node's ``root``, ``depth`` and first non-null ``value_col`` towards the root.

    For a node that never reaches a root, all three are null and ``in_cycle`` is true.
    """
    paths = nodes.select(
        "id",
        nullif("parent", "id").alias("up"),
        col("id").alias("root"),
        lit(0).cast("bigint").alias("depth"),
        value_col,
    )
    prev_open_count = None
    while True:
        prev_paths = paths
        paths, metrics = materialize_measured(
            _pointer_jump(prev_paths, value_col), open=count("up")
        )
        release(prev_paths)
        # Depths are contiguous, so if an iteration completes no path, the rest all lead to cycles.
        if metrics["open"] in (0, prev_open_count):
            break
        prev_open_count = metrics["open"]
    reached_root = col("up").isNull()
    result_cols = (
        when(reached_root, col(name)).alias(name)
        for name in ("root", "depth", value_col)
    )
    return paths.select("id", *result_cols, (~reached_root).alias("in_cycle"))


def _pointer_jump(paths: DataFrame, value_col: str) -> DataFrame:
    ancestors = paths.select(col("id").alias("up"), struct("*").alias("onward"))
    extended_paths = skew_aware_join(
        paths.filter(col("up").isNotNull()), ancestors, "up", "left"
    ).select(
        "id",
        "onward.up",
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + coalesce(col("onward.depth") + 1, lit(0))).alias("depth"),
        coalesce(value_col, f"onward.{value_col}").alias(value_col),
    )
    return extended_paths.unionByName(paths.filter(col("up").isNull()))


def subtree_totals(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Return each weight per ``id``, and its sum over the node's subtree as ``subtree_<weight>``.

    The nodes of a cycle are all reachable from each other, so they share one subtree.
    """
    sums = nodes.select(
        "id",
        nullif("parent", "id").alias("up"),
        col("id").alias("lowest"),
        *weight_cols,
        *(col(weight).alias(f"subtree_{weight}") for weight in weight_cols),
    )
    prev_receiver_count = None
    while True:
        prev_sums = sums
        sums, metrics = materialize_measured(
            _propagate_subtree_sums(prev_sums, weight_cols),
            open=count("up"),
            fed=count_if("fed"),
            unsettled=count_if(col("fed") & col("unsettled")),
        )
        release(prev_sums)
        # Once the set of nodes receiving sums stops shrinking, it is exactly the nodes on cycles.
        if metrics["open"] == 0 or (
            metrics["fed"] == prev_receiver_count and metrics["unsettled"] == 0
        ):
            break
        prev_receiver_count = metrics["fed"]
    cycle_totals = sums.groupBy("cycle").agg(
        *(F.sum(w).alias(f"subtree_{w}") for w in weight_cols)
    )
    on_cycle = col("fed") & col("up").isNotNull()
    cycle_nodes = skew_aware_join(
        sums.filter(on_cycle).select("id", *weight_cols, "cycle"), cycle_totals, "cycle"
    )
    return (
        sums.filter(~on_cycle)
        .select(*cycle_nodes.columns)
        .union(cycle_nodes)
        .drop("cycle")
    )


def _propagate_subtree_sums(sums: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Add each node's sums to the node it points to. A cycle is identified by its lowest id."""
    subtree_cols = [f"subtree_{weight}" for weight in weight_cols]
    incoming_sums = sums.groupBy(col("up").alias("id")).agg(
        struct(*(F.sum(name).alias(name) for name in subtree_cols)).alias("inflow")
    )
    ancestors = sums.select(
        col("id").alias("up"), struct("up", "lowest").alias("onward")
    )
    return skew_aware_join(
        sums.join(incoming_sums, "id", "left"), ancestors, "up", "left"
    ).select(
        "id",
        "onward.up",
        least("lowest", "onward.lowest").alias("lowest"),
        *weight_cols,
        *(
            (col(name) + coalesce(f"inflow.{name}", lit(0))).alias(name)
            for name in subtree_cols
        ),
        col("inflow").isNotNull().alias("fed"),
        (col("lowest") != col("onward.lowest")).alias("unsettled"),
        col("onward.lowest").alias("cycle"),
    )
