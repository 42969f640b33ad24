"""Union-find over similar members of arbitrarily large groups, without enumerating all pairs.

Each task compares members within a tile of bounded size. It skips pairs that are already connected
and emits only a spanning forest. The forests of all tiles are merged into connected components.

First, each node is compared with its anchor, the smallest node across all its groups, in tiles that
share that anchor. This connects a group of near-duplicates in linear time, and each payload is
shuffled once regardless of how many groups its node belongs to. A large group that still has
multiple components may contain several clusters of near-duplicates. Sorting brings each cluster
together, and the group is then pruned to the members that could link two components. Finally,
members outside a group's main component are compared with all others, again in tiles. The resulting
components are identical to those of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from officepulse.llm.arrays import run_starts, slices
from officepulse.llm.corpus import (
    shuffle_hash_join,
    stored,
    materialize_with_cleanup,
    materialize_with_metrics,
    storing,
)
from officepulse.llm.minhash import PairTest
from officepulse.operators.components import connected_components
from officepulse.operators.joins import skew_aware_join
from officepulse.workspace import release

TILE_BYTES = 1 << 20

# Per-member overhead added to the payload size. Anchor tiles replicate only the anchor, so they are
# limited to few members; in later stages, smaller tiles replicate each member more often.
_ANCHORED_MEMBER_BYTES = 8192
_COPIED_MEMBER_BYTES = 256
_MIN_BLOCK_FRACTION = 1 / 8

# Sorted-neighbourhood window size, and the fraction of labels a pass must eliminate to run another.
_NEIGHBOURS = 128
_MIN_PROGRESS_FRACTION = 1 / 4


def link_groups(
    nodes: DataFrame,
    test_for: Callable[[pa.Array], PairTest],
    refine_groups: Callable[[DataFrame], DataFrame] | None = None,
    tile_bytes: int = TILE_BYTES,
    features_col: str = "groups",
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to another member of its groups.

    Args:
        nodes: materialized rows with a long ``node``, the long ids of its ``groups``, and a string
            or binary ``payload``.
        test_for: builds the pairwise similarity test for a set of rows from their payloads.
        refine_groups: regroups the materialized members of groups whose unconnected part exceeds
            one tile. Each member has its component as ``label``. Members that pass the test and
            have different labels must still share a group; all others may be dropped.
        features_col: column of ``nodes`` with an array of hashes that similar nodes often share.
    """

    def tiles_needed(overhead_bytes: int) -> Column:
        return F.sum(col("bytes") + overhead_bytes) / tile_bytes

    def build_forests(assignments: DataFrame, *sort_cols: str) -> DataFrame:
        with_payload = shuffle_hash_join(
            assignments, nodes.select("node", "payload"), "node"
        )
        tiled = with_payload.repartition("group", "tile").sortWithinPartitions(
            "group", "tile", *sort_cols
        )
        return tiled.mapInArrow(partial(_link_tiles, test_for), "left long, right long")

    spark = nodes.sparkSession
    members = stored(_get_non_singleton_members(nodes))
    with storing(spark):
        anchor_tiles = _assign_anchor_tiles(
            members, tiles_needed(_ANCHORED_MEMBER_BYTES)
        )
        components = connected_components(build_forests(anchor_tiles, "label"))
    labelled = _relabel_members(members.withColumn("label", col("node")), components)
    load = tiles_needed(_COPIED_MEMBER_BYTES)
    divided, metrics = materialize_with_metrics(
        _find_multi_label_groups(labelled, load), most=F.max("stray_blocks")
    )
    intermediates = [members, divided]
    edge_dfs = [components]
    if not metrics["most"]:
        release(*intermediates)
        return components
    if metrics["most"] > 1 and refine_groups:
        large_groups = divided.filter("stray_blocks > 1").select(
            "group", "stray_blocks"
        )
        small_group_members = skew_aware_join(
            labelled, divided.filter("stray_blocks = 1"), "group", "left_semi"
        )
        node_features = nodes.select(
            "node", "payload", col(features_col).alias("traits")
        )
        large_group_members, merges = _merge_families(
            skew_aware_join(labelled, large_groups, "group"), node_features, test_for
        )
        labelled = materialize_with_cleanup(
            spark,
            lambda: small_group_members.unionByName(
                refine_groups(large_group_members.drop("stray_blocks"))
            ),
        )
        divided = stored(_find_multi_label_groups(labelled, load))
        intermediates = [*intermediates, large_group_members, labelled, divided]
        edge_dfs = edge_dfs + merges
    with storing(spark):
        remaining_edges = build_forests(
            _stray_tiles(labelled, divided), "in_main", "label"
        )
        components = connected_components(
            reduce(DataFrame.union, edge_dfs, remaining_edges)
        )
    release(*intermediates, *edge_dfs)
    return components


def _relabel_members(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = shuffle_hash_join(
        members, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _merge_families(
    members: DataFrame, nodes: DataFrame, test_for: Callable[[pa.Array], PairTest]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return materialized members with one label per cluster, and each pass's label components.

    Each node's largest group is sorted by a feature hash, and neighbouring rows are compared. Each
    pass uses the next feature and a new tie-breaker, so a few passes connect a cluster of any size.
    """
    metric_exprs = {"labels": approx_count_distinct("label")}
    (members, metrics), merges = materialize_with_metrics(members, **metric_exprs), []
    while True:
        iteration = lit(len(merges))
        largest_group = F.max(struct("stray_blocks", "group"))["group"].alias("group")
        sort_keys = (
            "group",
            get("traits", iteration % size("traits")),
            xxhash64("node", iteration),
        )
        neighbour_edges = (
            shuffle_hash_join(
                members.groupBy("node", "label").agg(largest_group), nodes, "node"
            )
            .orderBy(*sort_keys)
            .select("group", "label", "payload")
            .mapInArrow(partial(_link_neighbours, test_for), "left long, right long")
        )
        with storing(members.sparkSession):
            merges.append(connected_components(neighbour_edges))
        prev_members = members
        prev_label_count = metrics["labels"]
        members, metrics = materialize_with_metrics(
            _relabel_members(prev_members, merges[-1]), **metric_exprs
        )
        release(prev_members)
        if metrics["labels"] >= (1 - _MIN_PROGRESS_FRACTION) * prev_label_count:
            return members, merges


def _link_neighbours(
    test_for: Callable[[pa.Array], PairTest], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in slices(batches, "payload", TILE_BYTES):
        tiled = chunk.append_column(
            "tile", pa.array(np.arange(len(chunk)) // _NEIGHBOURS)
        )
        sorted_batch = tiled.sort_by(
            [(name, "ascending") for name in ("group", "tile", "label")]
        )
        yield from _link_tiles(test_for, iter([sorted_batch]))


def _get_non_singleton_members(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton groups, with each group's smallest node as ``anchor``.

    Groups with identical membership are deduplicated.
    """
    members = nodes.select(
        "node", octet_length("payload").alias("bytes"), "groups"
    ).select("node", "bytes", explode("groups").alias("group"))
    groups = (
        members.groupBy("group")
        .agg(
            F.min("node").alias("anchor"),
            bit_xor(xxhash64("node")).alias("fingerprint"),
        )
        .filter(col("fingerprint") != xxhash64("anchor"))
        .groupBy("anchor", "fingerprint")
        .agg(F.min("group").alias("group"))
    )
    return shuffle_hash_join(members, groups.drop("fingerprint"), "group")


def _assign_anchor_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Assign each node to one tile of its smallest anchor; replicate anchors to all their tiles."""
    anchored_nodes = (
        members.filter("node != anchor")
        .groupBy("node", "bytes")
        .agg(F.min("anchor").alias("group"))
    )
    tile_counts = anchored_nodes.groupBy("group").agg(ceil(load).alias("tiles"))
    anchors = tile_counts.select("group", explode(_index_sequence("tiles")), "group")
    tile = _node_hash_bucket("tiles").alias("tile")
    assignments = skew_aware_join(anchored_nodes, tile_counts, "group").select(
        "group", tile, "node"
    )
    return assignments.union(anchors).withColumn("label", col("node"))


def _index_sequence(count: Column | str) -> Column:
    return sequence(lit(0), try_subtract(count, lit(1)))


def _node_hash_bucket(count: str) -> Column:
    return pmod(xxhash64("node"), count)


def _find_multi_label_groups(labelled: DataFrame, load: Column) -> DataFrame:
    """Return multi-label groups with their ``main`` label and main and non-main block counts.

    When non-main members are few, they are cheap to replicate, so the main component is split into
    many small blocks.
    """
    non_main_load = F.sum("load") - F.max("load")
    main_block_size = greatest(least(non_main_load, lit(1)), lit(_MIN_BLOCK_FRACTION))
    return (
        labelled.groupBy("group", "label")
        .agg(load.alias("load"))
        .groupBy("group")
        .agg(
            F.max(struct("load", "label"))["label"].alias("main"),
            ceil(F.max("load") / main_block_size).alias("main_blocks"),
            greatest(ceil(non_main_load), lit(1)).alias("stray_blocks"),
            F.count("*").alias("labels"),
        )
        .filter("labels > 1")
    )


def _stray_tiles(labelled: DataFrame, divided: DataFrame) -> DataFrame:
    """Create a tile for each pair of blocks in a group, unless both are in its main component."""
    in_main = col("label") == col("main")
    non_main_blocks = col("stray_blocks")
    own_block = when(
        in_main, non_main_blocks + _node_hash_bucket("main_blocks")
    ).otherwise(_node_hash_bucket("stray_blocks"))
    num_candidate_blocks = when(in_main, non_main_blocks).otherwise(
        non_main_blocks + col("main_blocks")
    )
    tile = shiftleft(least(own_block, "other"), 32) + greatest(own_block, "other")
    return (
        skew_aware_join(labelled, divided, "group")
        .withColumn("other", explode(_index_sequence(num_candidate_blocks)))
        .filter(col("other") != own_block)
        .select("group", tile.alias("tile"), "label", "node", in_main.alias("in_main"))
    )


def _link_tiles(
    test_for: Callable[[pa.Array], PairTest], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tile_ids = np.cumsum(_tile_starts(batch))
        labels = batch["label"].to_numpy()
        left, right = spanning_forest(tile_ids, labels, test_for(batch["payload"]))
        yield pa.record_batch({"left": labels[left], "right": labels[right]})


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(batch["group"].to_numpy()) | run_starts(batch["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted stream so that no tile spans two batches."""
    pending = []
    for chunk in slices(batches, "payload"):
        batch = pa.concat_batches([*pending, chunk])
        last_tile_start = np.flatnonzero(_tile_starts(batch))[-1]
        if last_tile_start:
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def spanning_forest(
    tile_ids: np.ndarray, labels: np.ndarray, is_similar: PairTest
) -> np.ndarray:
    """Return the edges, as row index pairs, of a forest connecting the similar rows of each tile.

    Rows must be sorted by tile; adjacent rows with equal labels are already connected. All tiles
    are processed together: the first remaining row is compared with the rows outside its set,
    unioned with the sets of those that match, and removed. A tile is done when its remaining rows
    form a single set.
    """
    rows = np.arange(len(tile_ids))
    set_ids = np.cumsum(run_starts(tile_ids) | run_starts(labels)) - 1
    parents = rows.copy()
    edges = [np.empty((2, 0), np.int64)]
    while True:
        is_pivot = run_starts(tile_ids[rows])
        pivots = rows[is_pivot][np.cumsum(is_pivot) - 1]
        is_disjoint = set_ids[rows] != set_ids[pivots]
        if not is_disjoint.any():
            return np.hstack(edges)
        pairs = np.stack([pivots[is_disjoint], rows[is_disjoint]])
        pairs = pairs[:, is_similar(*pairs)]
        pairs = pairs[:, np.unique(set_ids[pairs[1]], return_index=True)[1]]
        edges.append(pairs)
        parents[set_ids[pairs[1]]] = set_ids[pairs[0]]
        set_ids[rows] = parents[set_ids[rows]]
        is_tile_active = np.logical_or.reduceat(
            set_ids[rows] != set_ids[pivots], np.flatnonzero(is_pivot)
        )
        rows = rows[~is_pivot & is_tile_active[np.cumsum(is_pivot) - 1]]
