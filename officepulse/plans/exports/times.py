"""Convert chat export timestamps to UTC and profile their formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    regexp_replace,
    when,
)

from officepulse.functions.time_layouts import OTHER_TIME_LAYOUTS, detect_layout
from officepulse.plans.exports.parsing import (
    EXPORT_FOLDER,
    EXPORT_TABLES,
    TIME_ERROR_REASONS,
    ParsedExports,
)
from officepulse.rules import ReportRules
from officepulse.sources.outputs import publish_table
from officepulse.sources.records import TextFiles
from officepulse.sources.tables import Source, open_tables


def convert_times_to_utc(
    files: TextFiles,
    rules: ReportRules,
    output: str,
    id_columns: Sequence[str] = ("engagement_id",),
) -> DataFrame:
    """Return each record's location, ``id_columns``, raw and UTC timestamps, and quarantine flag.

    Raw values are kept in ``written``. Each is parsed with the first matching time layout in
    ``rules``, so layouts may vary within a file. A record with an unparseable timestamp or too many
    cells is ``quarantined``: both UTC timestamps are null and its cells are published to
    ``<output>/quarantine``.
    """
    exports = ParsedExports.from_files(files, rules, keep_written_times=True).stored()
    publish_table(exports.quarantine(), f"{output}/quarantine")
    is_quarantined = isnotnull("reason")
    return exports.records.filter(col("record_no") > 0).select(
        "file_path",
        "record_no",
        *id_columns,
        "written",
        *(when(~is_quarantined, col(name)).alias(name) for name in TIME_ERROR_REASONS),
        is_quarantined.alias("quarantined"),
    )


def export_time_layouts(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the exports' timestamp formats and identify layouts missing from the rules.

    Returns one row per time column, ``shape`` and ``layout``. The shape masks each digit as ``9``
    and each word as ``a``. The status is ``read`` if a configured layout matches, ``readable`` if a
    common layout matches and could be added as a ``time_layout`` rule, or else ``unreadable``.
    """
    tables = open_tables(spark, source, *EXPORT_TABLES)
    files = tables.drop_folder(EXPORT_FOLDER).read()
    configured_layouts = tables.rules.time_layouts
    records_df = ParsedExports.from_files(
        files, tables.rules, keep_written_times=True
    ).records
    raw_times_df = records_df.select("file_path", "written.*")
    cells_df = raw_times_df.unpivot(
        "file_path", list(TIME_ERROR_REASONS), "time_column", "text"
    )
    shape = regexp_replace(regexp_replace("text", r"\p{L}+", "a"), r"\d", "9")
    layout = detect_layout(col("text"), [*configured_layouts, *OTHER_TIME_LAYOUTS])
    status = (
        when(isnull("layout"), "unreadable")
        .when(col("layout").isin(*configured_layouts), "read")
        .otherwise("readable")
    )
    return (
        cells_df.filter(isnotnull("text"))
        .groupBy("time_column", shape.alias("shape"), layout.alias("layout"))
        .agg(
            count_distinct("file_path").alias("files"),
            count("*").alias("cells"),
            F.min("text").alias("example"),
        )
        .withColumn("status", status)
    )
