"""Classify the files in a mixed drop folder by content rather than by file name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, count_if, isnotnull, lit

from officepulse.operators.joins import skew_aware_join
from officepulse.operators.shaping import union_by_name
from officepulse.plans.directory.contacts import NAME_HEADER
from officepulse.plans.exports.staging import publish_sheets
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.outputs import publish_table
from officepulse.sources.records import Layout, read_sheets
from officepulse.sources.schemas import CHAT_CORE_HEADERS
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize, resolve_output_folder, release

UNKNOWN = "unknown"


def triage_files(
    folder: DropFolder, layouts: Mapping[str, Layout], output: str
) -> DataFrame:
    """Classify files, publish their records to ``<output>/<kind>`` and return a per-file report.

    A file is assigned the first kind whose anchor matches one of its cells, and the first record
    containing that cell is its header. The report lists each file's ``kind``, ``preamble_lines``,
    ``header_names``, ``records`` and ``anchor_values`` (populated cells in the anchor column).
    """
    if not layouts or not all(layout.anchor for layout in layouts.values()):
        raise ValueError("files are told apart by anchors, so every kind needs one")
    files, reports = folder.read(), []
    for kind, layout in layouts.items():
        candidates_df = read_sheets(files, layout).filter(isnotnull("preamble_lines"))
        for classified_df in reports:
            candidates_df = skew_aware_join(
                candidates_df,
                classified_df.select("file_path"),
                "file_path",
                "left_anti",
            )
        sheets_df = materialize(candidates_df)
        publish_sheets(sheets_df, layout, f"{output}/{kind}")
        reports.append(materialize(_summarize_files(sheets_df, kind, layout.anchor)))
        release(sheets_df)
    paths_df = folder.listing.select("file_path")
    return skew_aware_join(
        paths_df, union_by_name(*reports), "file_path", "left"
    ).fillna({"kind": UNKNOWN})


def _summarize_files(sheets_df: DataFrame, kind: str, anchor: str) -> DataFrame:
    return (
        sheets_df.withColumn("is_filled", array_contains("cells.name", anchor))
        .groupBy("file_path", lit(kind).alias("kind"), "preamble_lines")
        .agg(
            F.max("header").alias("header_names"),
            F.max("record_no").alias("records"),
            count_if("is_filled").alias("anchor_values"),
        )
    )


def landing_file_triage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    export_separator: str = ",",
    export_anchor: str = CHAT_CORE_HEADERS["start_utc"],
    sheet_separator: str = "\t",
    sheet_anchor: str = NAME_HEADER,
) -> DataFrame:
    """Recursively classify landing files as chat exports, contact sheets or unknown.

    Headers are located by their anchor, so preambles can be any length. Publishes the tables
    ``<output>/chat_export`` and ``contact_sheet``, aligned by column name, and the ``files`` report.
    """
    layouts = {
        "chat_export": Layout(export_separator, anchor=export_anchor),
        "contact_sheet": Layout(sheet_separator, anchor=sheet_anchor),
    }
    tables = open_tables(spark, source, "landing_files")
    output_dir = resolve_output_folder(spark, output)
    report_df = triage_files(
        tables.drop_folder(with_subfolders=True), layouts, output_dir
    )
    return publish_table(report_df, f"{output_dir}/files")
