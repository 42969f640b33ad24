"""Projections, filters, unions and row generators."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
)
from pyspark.sql.types import StructType

from officepulse.functions.literals import typed_literal, is_one_of
from officepulse.functions.statistics import totals
from officepulse.operators.joins import skew_aware_join
from officepulse.workspace import repartition_for_explode

_NUMBERS_PER_BLOCK = 10_000


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema``, filling missing columns with null and dropping extra columns."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        return rows
    return rows.select(
        *(
            (col(f.name) if f.name in actual_types else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def evaluate_once(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters.

    Use at most once per select.
    """
    return explode(array(expression))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def placeholder_key(name: str = "pk_id") -> Column:
    """Return an empty key column for the target database to populate on load."""
    return lit("").alias(name)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Duplicates are kept."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def exclude_values(rows: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Drop rows where ``column`` is in ``values``. Unlike ``NOT IN``, this keeps nulls."""
    return rows.filter(~is_one_of(col(column), values))


def zero_fill(rows: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Replace nulls in ``measures`` with 0, typically after an outer join."""
    return rows.withColumns({name: expr(f"coalesce(`{name}`, 0)") for name in measures})


def search(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return rows where ``column`` matches a regex, adding ``first_match`` and ``matches``."""
    matches = evaluate_once(regexp_extract_all(column, lit(pattern), 0))
    matched_df = rows.withColumn("_found", matches).filter(array_size("_found") > 0)
    match_columns = {
        "first_match": get("_found", 0),
        "matches": size("_found").cast("bigint"),
    }
    return matched_df.withColumns(match_columns).drop("_found")


def rows_before_marker(
    rows: DataFrame,
    sheet_keys: Sequence[str],
    position_col: str,
    is_marker: Column,
    gap: int = 1,
) -> DataFrame:
    """Return the rows before each sheet's first marker, excluding the last ``gap`` of them.

    Positions must be consecutive. A sheet without a marker returns no rows.
    """
    markers_df = (
        rows.filter(is_marker)
        .groupBy(*sheet_keys)
        .agg(F.min(position_col).alias("_marker"))
    )
    joined_df = skew_aware_join(rows, markers_df, sheet_keys)
    return joined_df.filter(col(position_col) < col("_marker") - gap).drop("_marker")


def explode_days(rows: DataFrame, days: Collection[date], name: str) -> DataFrame:
    """Repeat every row once per day by exploding an array literal, avoiding a join."""
    dates_array = typed_literal(sorted(days), "array<date>")
    return repartition_for_explode(rows).withColumn(name, explode(dates_array))


def densify_daily_totals(
    dimension_df: DataFrame, facts_df: DataFrame, days: Collection[date], date_col: str
) -> DataFrame:
    """Sum the measures in ``facts_df`` per dimension key and day, zero-filling missing days.

    ``facts_df`` must contain only the given keys and days. This takes one shuffle, by dimension
    key, which a downstream window partitioned by the same key reuses.
    """
    keys = dimension_df.columns
    measures = [name for name in facts_df.columns if name not in (*keys, date_col)]
    padded_df = union_by_name(explode_days(dimension_df, days, date_col), facts_df)
    return (
        repartition_for_explode(padded_df, *keys)
        .groupBy(*keys, date_col)
        .agg(*totals(measures))
    )


def explode_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Repeat every row once per integer from ``first`` to ``last``, inclusive.

    Rows with an empty range are dropped. Long ranges are split into blocks and repartitioned, so
    no single task has to generate an entire range.
    """
    block_starts = sequence(first, last, lit(_NUMBERS_PER_BLOCK))
    blocks_df = rows.filter(first <= last).withColumn("_block", explode(block_starts))
    numbers = sequence("_block", least(col("_block") + _NUMBERS_PER_BLOCK - 1, last))
    return (
        repartition_for_explode(blocks_df)
        .withColumn(name, explode(numbers))
        .drop("_block")
    )
