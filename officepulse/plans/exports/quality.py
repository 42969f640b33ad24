"""Data quality reports for export files: audit, coverage, duplicates, rejections and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    when,
)

from officepulse.functions.literals import is_one_of
from officepulse.functions.statistics import total
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.ordering import with_running_total
from officepulse.operators.ranking import first_per_key
from officepulse.operators.shaping import union_by_name, zero_fill
from officepulse.plans.exports.parsing import (
    DECLARED_HEADERS,
    EXPORT_FOLDER,
    EXPORT_TABLES,
    ParsedExports,
    date_coverage,
    mapped_questions,
)
from officepulse.sources.drop_folder import is_upload_in_progress
from officepulse.sources.outputs import publish_table
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize, resolve_output_folder


def export_file_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report record counts, running total and time range per export file, including empty files.

    The audit is based on the folder listing, so it covers every file: in-progress uploads are
    ``skipped``, and files removed since listing are ``missing``. Overwrites ``<output>/file_audit``.
    """
    tables = open_tables(spark, source, *EXPORT_TABLES)
    folder = tables.drop_folder(EXPORT_FOLDER)
    file_stats = ParsedExports.from_files(folder.read(), tables.rules).files()
    unread_status = when(
        is_upload_in_progress(col("stored_name")), "skipped"
    ).otherwise("missing")
    listed_files = skew_aware_join(folder.entries, file_stats, "file_path", "left")
    count_columns = ["header_columns", "accepted", "quarantined"]
    files = zero_fill(listed_files, count_columns).withColumn(
        "status", coalesce("status", unread_status)
    )
    audit = with_running_total(
        files, ["file_path"], "accepted", "running_total"
    ).select(
        "file_path",
        "status",
        "header_columns",
        "accepted",
        "quarantined",
        "running_total",
        "earliest_start",
        "latest_start",
    )
    return publish_table(audit, f"{resolve_output_folder(spark, output)}/file_audit")


def export_date_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the export folder in one row: file count, accepted chats and start time range."""
    return date_coverage(
        ParsedExports.of(open_tables(spark, source, *EXPORT_TABLES)).files()
    )


def export_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count each export file's new chats and those already seen in an earlier file.

    Ingestion keeps duplicates, so ``surplus_records`` is each file's contribution to overcounting.
    A file with no ``new_chats`` is a duplicate. Files are ordered by arrival time, then by path.
    """
    tables = open_tables(spark, source, *EXPORT_TABLES)
    folder = tables.drop_folder(EXPORT_FOLDER)
    accepted = ParsedExports.from_files(folder.read(), tables.rules).accepted()
    record_counts = materialize(
        accepted.groupBy("file_path", "engagement_id").count().dropna()
    )
    with_arrival_time = skew_aware_join(
        record_counts, folder.listing.select("file_path", "modified_at"), "file_path"
    )
    first_occurrences = first_per_key(
        with_arrival_time.drop("count"), ["engagement_id"], "modified_at", "file_path"
    )
    return (
        union_by_name(record_counts, first_occurrences)
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("records"),
            count("count").alias("chats"),
            count("modified_at").alias("new_chats"),
        )
        .withColumn("surplus_records", col("records") - col("new_chats"))
    )


def export_rejected_records(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return every file and record that fails validation, with its path, record number and reason.

    ``<output>/quarantine`` also stores each invalid record's header and cells so it can be repaired.
    """
    invalid_records = ParsedExports.of(
        open_tables(spark, source, *EXPORT_TABLES)
    ).quarantine()
    published = publish_table(
        invalid_records, f"{resolve_output_folder(spark, output)}/quarantine"
    )
    return published.drop("header", "cells")


def export_header_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report each export column's file count, non-empty cell count, and first and last seen times.

    A populated ``unmapped`` header means answers are being dropped. A ``mapped`` header that
    appears in no files indicates an unused rule.
    """
    tables = open_tables(spark, source, *EXPORT_TABLES)
    folder = tables.drop_folder(EXPORT_FOLDER)
    questions = list(tables.rules.answer_fields)
    records = ParsedExports.from_files(folder.read(), tables.rules).records
    declared_headers = (
        when(isnotnull(name), header) for name, header in DECLARED_HEADERS.items()
    )
    populated_headers = array_union(array(*declared_headers), "answers.question")
    header_name = explode_outer(coalesce("header", populated_headers)).alias(
        "header_name"
    )
    per_file = (
        records.filter(isnull("reason"))
        .select("file_path", "record_no", header_name)
        .dropna()
        .groupBy("file_path", "header_name")
        .agg(count_if(col("record_no") > 0).alias("filled_cells"))
    )
    with_arrival_time = skew_aware_join(
        per_file, folder.listing.select("file_path", "modified_at"), "file_path"
    )
    expected_headers = mapped_questions(spark, tables.rules).toDF("header_name")
    header_kind = (
        when(is_one_of(col("header_name"), DECLARED_HEADERS.values()), "core")
        .when(is_one_of(col("header_name"), questions), "mapped")
        .otherwise("unmapped")
    )
    return (
        union_by_name(with_arrival_time, expected_headers)
        .groupBy("header_name", header_kind.alias("header_kind"))
        .agg(
            count("file_path").alias("files"),
            total("filled_cells").alias("filled_cells"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
