"""Wide tables with one column per distinct name in the data, with no limit on the column count.

Columns are stored in groups, as ``column_group=0``, ``column_group=1`` and so on. Every group
contains all rows and starts with the same key columns, which serve as join keys between groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from officepulse.functions.literals import STRING_ARRAY_TYPE, typed_literal
from officepulse.operators.shaping import union_by_name
from officepulse.sources.outputs import publish
from officepulse.sources.storage import StoragePath, escape_glob

COLUMNS_PER_GROUP = 500

_GROUP_FOLDER_PREFIX = "column_group="
_COLLISION_SUFFIX = " (cell)"


def publish_wide(
    df: DataFrame,
    names_df: DataFrame,
    folder: str,
    cast_value: Callable[[str, Column], Column] = lambda name, text: text,
    columns_per_group: int = COLUMNS_PER_GROUP,
) -> str:
    """Publish ``df`` with its ``cells`` pivoted into columns, and return the published path.

    Args:
        df: key columns, plus ``cells`` as an array of ``name`` and ``text`` structs.
        names_df: one ``name`` per output column, in order, fetched one partition at a time. A name
            that collides with a key column is stored with the suffix `` (cell)``.
        cast_value: builds a column's typed value from its name and text.
    """
    key_columns = df.drop("cells").columns
    reserved = {name.lower() for name in key_columns}

    def write_groups(staging_path: str) -> None:
        column_names = (row.name for row in names_df.toLocalIterator())
        for group_id, group in enumerate(
            _split_column_groups(column_names, columns_per_group)
        ):
            group_names = typed_literal(group, STRING_ARRAY_TYPE)
            positions = transform(
                "cells.name", lambda name: array_position(group_names, name)
            )
            text_sql = "get(cells, int(array_position(_places, {}L)) - 1).text".format
            values = (
                cast_value(name, expr(text_sql(pos)))
                for pos, name in enumerate(group, start=1)
            )
            headers = (
                name + _COLLISION_SUFFIX * (_normalize_header(name) in reserved)
                for name in group
            )
            group_df = df.withColumn("_places", positions).select(*key_columns, *values)
            group_df.toDF(*key_columns, *headers).write.parquet(
                f"{staging_path}/{_GROUP_FOLDER_PREFIX}{group_id}"
            )

    return publish(df.sparkSession, folder, write_groups)


def read_wide(spark: SparkSession, path: str, key_columns: Sequence[str]) -> DataFrame:
    """Read a wide table as ``key_columns`` plus ``names`` and ``texts`` arrays for the rest."""
    reserved = {name.lower() for name in key_columns}

    def read_group(group_id: int) -> DataFrame:
        group_df = spark.read.parquet(
            escape_glob(f"{path}/{_GROUP_FOLDER_PREFIX}{group_id}")
        )
        names = [
            header.removesuffix(
                _COLLISION_SUFFIX * (_normalize_header(header) in reserved)
            )
            for header in group_df.columns[len(key_columns) :]
        ]
        aliases = [f"_{index}" for index in range(len(names))]
        texts = expr(f"array({', '.join(f'string({name})' for name in aliases)})").cast(
            STRING_ARRAY_TYPE
        )
        part = struct(
            lit(group_id),
            typed_literal(names, STRING_ARRAY_TYPE).alias("names"),
            texts.alias("texts"),
        )
        return group_df.toDF(*key_columns, *aliases).select(
            *key_columns, part.alias("part")
        )

    group_ids = range(len(StoragePath(spark.sparkContext, path).subfolders()))
    parts = union_by_name(*map(read_group, group_ids))
    if len(group_ids) == 1:
        return parts.select(*key_columns, "part.names", "part.texts")
    sorted_parts = parts.groupBy(*key_columns).agg(
        sort_array(collect_list("part")).alias("parts")
    )
    array_columns = (
        flatten(f"parts.{name}").alias(name) for name in ("names", "texts")
    )
    return sorted_parts.select(*key_columns, *array_columns)


def _split_column_groups(names: Iterable[str], max_size: int) -> Iterator[list[str]]:
    """Yield groups of up to ``max_size`` names, splitting on Spark's case-insensitive collisions."""
    group: dict[str, str] = {}
    for name in names:
        if len(group) == max_size or name.lower() in group:
            yield list(group.values())
            group = {}
        group[name.lower()] = name
    yield list(group.values())


def _normalize_header(header: str) -> str:
    return header.lower().replace(_COLLISION_SUFFIX, "")
