"""Cluster offices into peer segments with similar call patterns using k-means.

Shares are summed as fixed-point integers (millionths) and centroids are initialized from a sorted
summary, so results are deterministic regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    transform,
    try_divide,
    width_bucket,
    zeroifnull,
)

from officepulse.functions.literals import typed_literal
from officepulse.functions.statistics import sum_columns
from officepulse.plans.phone.calls import (
    CALL_MEASURES,
    OUTBOUND_MEASURES,
    PHONE_TABLES,
    bucket_columns,
    attribute_calls_to_offices,
)
from officepulse.sources.outputs import publish_metrics, publish_table
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize_measured, resolve_output_folder

SHARES = {
    "outbound_share": OUTBOUND_MEASURES,
    "outside_hours_share": bucket_columns(lambda bucket: not bucket.within_hours),
    "short_share": bucket_columns(lambda bucket: not bucket.long),
}

# Centroid initialization: grid bins per share, number of restarts and iterations per restart.
_GRID_STEPS, _STARTS, _START_PASSES = 24, 20, 30
# The fit has converged once no centroid moves by more than this fraction of the widest share range.
_CONVERGENCE_TOLERANCE = 1e-4
_MILLION = 1_000_000


def office_call_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    segments: int = 4,
    min_calls: int = 100,
    max_passes: int = 100,
) -> DataFrame:
    """Cluster offices by their shares of outbound, out-of-hours and short calls.

    Offices with fewer than ``min_calls`` calls are excluded because their shares are unreliable.
    Publishes each segment's centroid and size to ``<output>/segments``, and records in
    ``<output>/fit`` whether the fit converged within ``max_passes`` iterations.
    """
    total_calls = F.sum(sum_columns(CALL_MEASURES))
    shares = (
        try_divide(F.sum(sum_columns(cols)), total_calls).alias(name)
        for name, cols in SHARES.items()
    )
    offices_df, ranges = materialize_measured(
        attribute_calls_to_offices(open_tables(spark, source, *PHONE_TABLES))
        .groupBy("office_id")
        .agg(total_calls.alias("calls"), *shares)
        .filter(col("calls") >= min_calls),
        **{share: array(F.min(share), F.max(share)) for share in SHARES},
    )
    centroids, iterations, converged = _fit_centroids(
        offices_df, ranges, segments, max_passes
    )
    segmented_df = offices_df.withColumn("segment", _nearest_centroid(centroids))
    summary_df = segmented_df.groupBy("segment").agg(
        count("*").alias("offices"), *(avg(share).alias(share) for share in SHARES)
    )
    output_dir = resolve_output_folder(spark, output)
    publish_table(summary_df, f"{output_dir}/segments")
    publish_metrics(spark, f"{output_dir}/fit", passes=iterations, settled=converged)
    return segmented_df


def _fit_centroids(
    offices_df: DataFrame,
    ranges: Mapping[str, Sequence[float | None]],
    k: int,
    max_iterations: int,
) -> tuple[np.ndarray, int, bool]:
    """Run Lloyd's algorithm and return the centroids, iteration count and convergence flag.

    Centroids are initialized from the best fit to a grid over the share ``ranges``. An empty cluster
    is reseeded with the office farthest from its nearest centroid.
    """
    if any(None in bounds for bounds in ranges.values()):
        return np.empty((0, len(SHARES))), 0, True
    bins = (
        width_bucket(share, *map(lit, ranges[share]), _GRID_STEPS) for share in SHARES
    )
    centroids = _init_centroids(
        *_compute_group_means(offices_df, array(*map(zeroifnull, bins))), k
    )
    tolerance = _CONVERGENCE_TOLERANCE * max(
        high - low for low, high in ranges.values()
    )
    for iteration in range(1, max_iterations + 1):
        previous, (centroids, _) = centroids, _compute_group_means(
            offices_df, _nearest_centroid(centroids)
        )
        if len(centroids) < k:
            outlier = F.max(
                array(sqrt(array_min(_squared_distances(centroids))), *SHARES)
            )
            distance, *farthest_point = offices_df.agg(outlier).first()[0]
            if distance > len(SHARES) / _MILLION:
                centroids = np.vstack([centroids, farthest_point])
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() <= tolerance
        ):
            return centroids, iteration, True
    return centroids, max_iterations, False


def _compute_group_means(
    offices_df: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean shares and size, sorted by key. Key cardinality must be bounded."""
    sums = (F.sum((col(share) * _MILLION).cast("bigint")) for share in SHARES)
    rows = sorted(offices_df.groupBy(group_key).agg(count("*"), *sums).collect())
    aggregates = np.array([row[1:] for row in rows], float).reshape(
        len(rows), 1 + len(SHARES)
    )
    return aggregates[:, 1:] / aggregates[:, :1] / _MILLION, aggregates[:, 0]


def _squared_distances(centroids: np.ndarray) -> Column:
    return transform(
        typed_literal(centroids.tolist(), "array<array<double>>"),
        lambda centroid: sum(
            (col(share) - centroid[i]) ** 2 for i, share in enumerate(SHARES)
        ),
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return sorted centroids from the lowest-inertia weighted k-means++ run on the grid points."""
    rng = np.random.default_rng(0)

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit() -> np.ndarray:
        centroids = np.empty((0, points.shape[1]))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * compute_sq_distances(centroids).min(axis=1)
        for _ in range(_START_PASSES):
            labels = compute_sq_distances(centroids).argmin(axis=1)
            cluster_masks = (labels == label for label in np.unique(labels))
            centroids = np.array(
                [np.average(points[m], 0, weights[m]) for m in cluster_masks]
            )
        return centroids

    best = min(
        (fit() for _ in range(_STARTS)),
        key=lambda c: weights @ compute_sq_distances(c).min(axis=1),
    )
    return np.array(sorted(best.tolist()))
