"""Raking, or iterative proportional fitting: weights that make a sample match known totals."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from officepulse.operators.joins import skew_aware_join
from officepulse.workspace import materialize, materialize_measured, release

MAX_CELLS_IN_MEMORY = 100_000


def rake(
    cells: DataFrame,
    size: str,
    targets: Mapping[str, str],
    iterations: int,
    max_cells_in_memory: int = MAX_CELLS_IN_MEMORY,
) -> DataFrame:
    """Add each cell's per-member ``weight``, fitted in ``iterations`` passes over all margins.

    Contingency tables are usually small enough to fit in memory on the driver. Larger ones use
    the same algorithm, implemented with distributed joins.

    Args:
        cells: one row per combination of margin values, which must not be null.
        size: the column holding each cell's sample size.
        targets: maps each margin column, in fitting order, to the column holding its target total.
    """
    cells, metrics = materialize_measured(cells, cells=count("*"))
    if 0 < metrics["cells"] <= max_cells_in_memory:
        return _rake_in_memory(cells, size, targets, iterations)
    return _rake_by_joins(cells, size, targets, iterations if metrics["cells"] else 0)


def _rake_in_memory(
    cells: DataFrame, size: str, targets: Mapping[str, str], iterations: int
) -> DataFrame:
    table = cells.toArrow().sort_by([(margin, "ascending") for margin in targets])
    margins = [
        (
            table[margin].combine_chunks().dictionary_encode().indices.to_numpy(),
            table[target],
        )
        for margin, target in targets.items()
    ]
    sizes = table[size].to_numpy()
    weights = np.ones(table.num_rows)
    for _ in range(iterations):
        for codes, target_totals in margins:
            weights *= (
                target_totals.to_numpy() / np.bincount(codes, weights * sizes)[codes]
            )
    return cells.sparkSession.createDataFrame(
        table.append_column("weight", pa.array(weights))
    )


def _rake_by_joins(
    cells: DataFrame, size: str, targets: Mapping[str, str], iterations: int
) -> DataFrame:
    weighted_df = cells.withColumn("weight", lit(1.0))
    for _ in range(iterations):
        previous_df = weighted_df
        for margin, target in targets.items():
            totals_df = weighted_df.groupBy(margin).agg(
                F.sum(col("weight") * col(size)).alias("_reached")
            )
            rescaled = col("weight") * col(target) / col("_reached")
            weighted_df = skew_aware_join(weighted_df, totals_df, margin).withColumn(
                "weight", rescaled
            )
            weighted_df = weighted_df.drop("_reached")
        weighted_df = materialize(weighted_df)
        release(previous_df)
    return weighted_df
