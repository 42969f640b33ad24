"""Parse chat export files with varying columns into a single declared schema."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from officepulse.functions.answers import ANSWER_WIDTHS, clean_answers
from officepulse.functions.delimited import quoted, unquoted
from officepulse.functions.literals import STRING_ARRAY_TYPE, typed_literal
from officepulse.functions.statistics import total
from officepulse.functions.time_layouts import parse_timestamp
from officepulse.operators.shaping import placeholder_key, evaluate_once
from officepulse.rules import ReportRules
from officepulse.sources.records import TextFiles, cell_at, position_of, read_records
from officepulse.sources.schemas import CHAT_CORE_HEADERS
from officepulse.sources.tables import Tables
from officepulse.workspace import materialize

EXPORT_FOLDER = "exports"
EXPORT_TABLES = ("landing_files", "report_rules")
PREAMBLE_LINES = 8

DECLARED_HEADERS = {**CHAT_CORE_HEADERS, "transcript": "Transcript"}

# Maps each timestamp column to the quarantine reason used when it cannot be parsed.
TIME_ERROR_REASONS = {
    "start_utc": "bad_start_time",
    "chat_requested_time_utc": "bad_requested_time",
}


@dataclass(frozen=True)
class ParsedExports:
    """Parsed export records, with views for downstream jobs.

    ``records`` has one row per record, plus one per file with ``record_no`` 0. ``reason`` says why
    a record was quarantined or a file rejected, and is null otherwise. Core column names match the
    chat archive and, as in the archive, ``answers`` holds the remaining non-empty cells.
    """

    records: DataFrame
    rules: ReportRules

    @classmethod
    def of(cls, tables: Tables) -> ParsedExports:
        """Parse the deployment's export folder, excluding subfolders."""
        return cls.from_files(tables.drop_folder(EXPORT_FOLDER).read(), tables.rules)

    @classmethod
    def from_files(
        cls, files: TextFiles, rules: ReportRules, keep_written_times: bool = False
    ) -> ParsedExports:
        """Parse and validate ``files``, using each file's own header.

        Args:
            keep_written_times: whether to keep the raw timestamp strings in a ``written`` column.
        """
        skip_lines = PREAMBLE_LINES if rules.export_anchor is None else 0
        records = read_records(
            files, ",", skip_lines, rules.export_anchor, **_header_positions(rules)
        )
        extra_columns = (
            {"written": struct(*TIME_ERROR_REASONS)} if keep_written_times else {}
        )
        return cls(
            _validate_records(
                _map_cells_to_columns(records, rules), rules, **extra_columns
            ),
            rules,
        )

    @classmethod
    def from_quarantine(
        cls, quarantine: DataFrame, rules: ReportRules
    ) -> ParsedExports:
        """Revalidate stored :meth:`quarantine` records without rereading their source files."""
        cells = transform("cells", quoted).alias("cells")
        invalid_records = quarantine.filter("record_no > 0").select(
            "file_path", "record_no", "header", cells
        )
        records = invalid_records.withColumns(_header_positions(rules))
        return cls(
            _validate_records(_map_cells_to_columns(records, rules), rules), rules
        )

    def cleaned(self) -> CleanedExports:
        """Return the records with the eight cleaned fields in place of answers and transcript."""
        records = self.records.select("*", *clean_answers(self.rules))
        return CleanedExports(records.drop("answers", "transcript"), self.rules)

    def stored(self) -> Self:
        """Materialize the parsed records for reuse across multiple views."""
        return replace(self, records=materialize(self.records))

    def accepted(self) -> DataFrame:
        """Return the records that passed validation, including duplicates."""
        return self.records.filter(_is_accepted())

    def core(self) -> DataFrame:
        """Return a placeholder key and the 30 core columns for each accepted record."""
        return self.accepted().select(placeholder_key(), *CHAT_CORE_HEADERS)

    def quarantine(self) -> DataFrame:
        """Return rejected files and invalid records with their position, reason, header and cells."""
        invalid_records = self.records.filter(col("reason").isNotNull())
        return invalid_records.select(
            "file_path", "record_no", "reason", "bad_value", "header", "cells"
        )

    def files(self) -> DataFrame:
        """Summarize each file's status, column count, record counts and start time range."""
        is_record = col("record_no") > 0
        start_time = when(_is_accepted(), col("start_utc"))
        column_count = F.max(when(~is_record & isnull("reason"), size("header")))
        return self.records.groupBy("file_path").agg(
            when(column_count.isNull(), "rejected").otherwise("read").alias("status"),
            coalesce(column_count, lit(0)).cast("bigint").alias("header_columns"),
            count_if(_is_accepted()).alias("accepted"),
            count_if(is_record & col("reason").isNotNull()).alias("quarantined"),
            F.min(start_time).alias("earliest_start"),
            F.max(start_time).alias("latest_start"),
        )


class CleanedExports(ParsedExports):
    """Parsed exports whose answers have been cleaned into the eight standard fields."""

    def chats(self, *leading_columns: Column | str) -> DataFrame:
        """Return accepted records with ``leading_columns``, the :meth:`core` columns and eight answers."""
        return self.accepted().select(
            *leading_columns, placeholder_key(), *CHAT_CORE_HEADERS, *ANSWER_WIDTHS
        )


def date_coverage(file_stats: DataFrame) -> DataFrame:
    """Aggregate per-file statistics into one row with file count, chat count and start time range."""
    return file_stats.agg(
        count("*").alias("files"),
        total("accepted").alias("chats"),
        F.min("earliest_start").alias("earliest_start"),
        F.max("latest_start").alias("latest_start"),
    )


def mapped_questions(spark: SparkSession, rules: ReportRules) -> DataFrame:
    """Return one row per ``question`` that the rules expect in the exports."""
    return spark.tvf.explode(
        typed_literal(list(rules.answer_fields), STRING_ARRAY_TYPE)
    ).toDF("question")


def _is_accepted() -> Column:
    return (col("record_no") > 0) & isnull("reason")


def _header_positions(rules: ReportRules) -> dict[str, Column]:
    """Build expressions that detect an export ``header`` and locate its declared and other columns."""
    non_answer_headers = typed_literal(
        sorted({*DECLARED_HEADERS.values()} - {*rules.answer_fields}), STRING_ARRAY_TYPE
    )
    answer_positions = transform(
        "header", lambda name, i: when(~array_contains(non_answer_headers, name), i)
    )
    return {
        "recognised": coalesce(
            position_of(CHAT_CORE_HEADERS["start_utc"]) >= 0, lit(False)
        ),
        "core_at": transform(
            typed_literal(list(CHAT_CORE_HEADERS.values()), STRING_ARRAY_TYPE),
            position_of,
        ),
        "transcript_at": position_of(DECLARED_HEADERS["transcript"]),
        "others_at": array_compact(answer_positions),
    }


def _map_cells_to_columns(records: DataFrame, rules: ReportRules) -> DataFrame:
    """Add the declared columns as strings, and the remaining non-empty cells as ``answers``."""
    is_record = col("record_no") > 0

    def get_value(position: Column) -> Column:
        return cell_at(position, rules.null_tokens)

    def build_answer(position: Column) -> Column:
        question = get("header", position)
        return struct(question.alias("question"), get_value(position).alias("answer"))

    non_empty_positions = F.filter(
        "others_at", lambda position: get("cells", position) != ""
    )
    answers = F.filter(
        transform(non_empty_positions, build_answer),
        lambda entry: entry["answer"].isNotNull(),
    )
    non_core_columns = {
        "transcript": get_value(col("transcript_at")),
        "answers": answers,
    }
    return (
        records.filter(col("recognised") | ~is_record)
        .withColumn(
            "core", evaluate_once(when(is_record, transform("core_at", get_value)))
        )
        .withColumns(
            {name: when(is_record, expr) for name, expr in non_core_columns.items()}
        )
        .selectExpr(
            "*", *(f"core[{i}] AS {name}" for i, name in enumerate(CHAT_CORE_HEADERS))
        )
    )


def _validate_records(
    records: DataFrame, rules: ReportRules, **extra_columns: Column
) -> DataFrame:
    """Parse timestamps and flag each row's first error. Invalid rows keep their header and cells."""

    def build_error(reason: str, bad_value: Column | None = None) -> Column:
        bad_value_str = lit(bad_value).cast("string")
        return struct(lit(reason).alias("reason"), bad_value_str.alias("bad_value"))

    timestamps = {
        name: parse_timestamp(col(name), rules.time_layouts)
        for name in TIME_ERROR_REASONS
    }
    first_error = when(~col("recognised"), build_error("no_header"))
    first_error = first_error.when(
        size("cells") > size("header"), build_error("too_many_cells")
    )
    for name, reason in TIME_ERROR_REASONS.items():
        first_error = first_error.when(
            isnotnull(name) & timestamps[name].isNull(), build_error(reason, col(name))
        )
    audit_columns = {
        "header": when((col("record_no") == 0) | isnotnull("fault"), col("header")),
        "cells": when(isnotnull("fault"), transform("cells", unquoted)),
        **extra_columns,
    }
    metadata_columns = ("file_path", "record_no", "fault.reason", "fault.bad_value")
    validated = records.withColumn("fault", first_error).withColumns(
        {**timestamps, **audit_columns}
    )
    return validated.selectExpr(
        *metadata_columns, *audit_columns, *DECLARED_HEADERS, "answers"
    )
