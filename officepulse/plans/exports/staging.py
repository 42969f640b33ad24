"""Stage folders of delimited files as tables, before any content validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, posexplode, when

from officepulse.functions.literals import is_one_of
from officepulse.functions.text import parse_integer
from officepulse.operators.shaping import union_by_name
from officepulse.plans.directory.contacts import CONTACT_FOLDER
from officepulse.plans.exports.parsing import (
    EXPORT_FOLDER,
    EXPORT_TABLES,
    PREAMBLE_LINES,
)
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.records import Layout, read_sheets
from officepulse.sources.tables import Source, open_tables
from officepulse.sources.wide import publish_wide
from officepulse.workspace import materialize, resolve_output_folder, run_concurrently

# File layouts for the drop folders that receive regular deliveries.
DEFAULT_LAYOUTS = {
    CONTACT_FOLDER: Layout(
        "\t", skip_lines=2, header=False, names=("c1", "c2", "c3", "c4")
    ),
    EXPORT_FOLDER: Layout(
        ",", PREAMBLE_LINES, types={"MCS": "bigint", "Length (seconds)": "bigint"}
    ),
}


def publish_sheets(sheets_df: DataFrame, layout: Layout, output_dir: str) -> DataFrame:
    """Publish materialized sheets as one table, aligned by column name, and return the records."""
    headers_df = sheets_df.select(posexplode("header").alias("position", "name"))
    columns_df = (
        headers_df.groupBy("name")
        .agg(F.min("position").alias("first"))
        .orderBy("first", "name")
    )
    records_df = sheets_df.filter(col("record_no") > 0).select(
        "file_path", "record_no", "cells"
    )
    publish_wide(records_df, columns_df, output_dir, layout.typed)
    return records_df


def stage(
    files: DropFolder, layout: Layout, null_tokens: Sequence[str], output: str
) -> DataFrame:
    """Publish a folder's files as the table ``<output>/<folder>`` and return its populated cells.

    The table has ``file_path``, ``record_no`` and a typed column for each column name found in any
    file. No file or record is rejected.
    """
    sheets_df = materialize(read_sheets(files.read(), layout, null_tokens))
    records_df = publish_sheets(sheets_df, layout, f"{output}/{files.prefix}")
    int_columns = [name for name, dtype in layout.types.items() if dtype == "bigint"]
    int_value = when(
        is_one_of(col("column_name"), int_columns), parse_integer(col("text_value"))
    )
    cells = inline("cells").alias("column_name", "text_value")
    return records_df.select("file_path", "record_no", cells).withColumn(
        "integer_value", int_value
    )


def delimited_folder_read(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stage contact sheets and chat exports as typed tables and return their populated cells."""
    tables = open_tables(spark, source, *EXPORT_TABLES)
    output_dir = resolve_output_folder(spark, output)

    def stage_default_folder(folder_name: str) -> DataFrame:
        files = tables.drop_folder(folder_name)
        layout = DEFAULT_LAYOUTS[folder_name]
        return stage(files, layout, tables.rules.null_tokens, output_dir)

    return union_by_name(
        *run_concurrently(
            spark, *(partial(stage_default_folder, n) for n in DEFAULT_LAYOUTS)
        )
    )


def stage_folder(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    folder: str = EXPORT_FOLDER,
    separator: str = ",",
    skip_lines: int = 0,
    header: bool = True,
    names: str = "",
    types: str = "",
    anchor: str = "",
) -> DataFrame:
    """Stage a single folder of delimited files as the table ``<output>/<folder>``.

    ``names`` lists the columns by position, e.g. ``office,size``. ``types`` declares the non-string
    columns, e.g. ``size:bigint,opened:date``. If ``anchor`` is set, each file's header is the first
    record containing that column name, so the preamble length does not need to be known.
    """
    tables = open_tables(spark, source, *EXPORT_TABLES)
    column_types = dict(entry.rsplit(":", 1) for entry in types.split(",") if entry)
    column_names = names.split(",") if names else ()
    layout = Layout(
        separator, skip_lines, header, column_names, column_types, anchor or None
    )
    files = tables.drop_folder(folder)
    return stage(
        files, layout, tables.rules.null_tokens, resolve_output_folder(spark, output)
    )
