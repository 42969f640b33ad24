"""Parse delimited files, each with its own preamble and header, into rows of cells.

A regular file is split into records by the task that reads it, without a shuffle. A file too
large for one task is read in parallel and yields exactly the same records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    struct,
    transform,
    when,
)

from officepulse.functions.delimited import (
    file_body,
    contains_cell,
    lines_before,
    may_contain_cell,
    deduplicate_header_names,
    cell_quoting_variants,
    split_cells,
    split_records,
    unquoted,
)
from officepulse.functions.literals import STRING_ARRAY_TYPE, typed_literal
from officepulse.functions.text import parse_integer
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.shaping import evaluate_once
from officepulse.sources.byte_ranges import LargeFiles
from officepulse.sources.large_files import LargeFileRecords


class TextFiles(NamedTuple):
    """The contents of a set of text files.

    Attributes:
        whole: ``file_path`` and ``file_text`` of the files that are read by a single task.
        large: the files that are too large for one task, if any.
    """

    whole: DataFrame
    large: LargeFiles | None = None


def read_records(
    files: TextFiles,
    separator: str,
    skip_lines: int = 0,
    anchor: str | None = None,
    **per_file_exprs: Column,
) -> DataFrame:
    """Split files into records and attach each file's header to its records.

    The result has ``file_path``, ``header`` (duplicate names numbered), ``preamble_lines``,
    ``record_no`` and the ``cells`` that :func:`cell_at` reads. Record 0 is the header itself; a
    file without a header still has that row, with nulls.

    Args:
        skip_lines: number of leading lines to drop before parsing, so their quotes are ignored.
        anchor: if given, the header is the first record that contains this cell value.
        per_file_exprs: additional columns derived from ``header``, evaluated once per file.
    """
    file_columns = ["file_path", "header", "preamble_lines", *per_file_exprs]

    def with_header(files_df: DataFrame, header_record: Column) -> DataFrame:
        names = evaluate_once(
            transform(split_cells(header_record, separator), unquoted)
        )
        line_count = (
            lit(skip_lines) if anchor is None else col("lines_before") + skip_lines
        )
        header_exprs = {
            "header": deduplicate_header_names(col("header")),
            "preamble_lines": when(isnotnull("header"), line_count.cast("bigint")),
        }
        return (
            files_df.withColumn("header", names)
            .withColumns(header_exprs)
            .withColumns(per_file_exprs)
        )

    split_files = _skip_preamble(files.whole, separator, skip_lines, anchor)
    records = with_header(split_files, get("records", 0)).select(
        *file_columns, posexplode_outer("records").alias("position", "record")
    )
    if files.large is not None:
        large_records = LargeFileRecords(files.large, separator, skip_lines)
        header_records = (
            large_records.firsts()
            if anchor is None
            else large_records.firsts_holding(anchor)
        )
        large_files = skew_aware_join(
            files.large.listing.select("file_path"), header_records, "file_path", "left"
        )
        headers = with_header(large_files, col("record")).withColumnRenamed(
            "position", "header_at"
        )
        joined = skew_aware_join(
            large_records.all(), headers.drop("record"), "file_path"
        )
        data_records = joined.filter(col("position") > col("header_at"))
        records = records.union(headers.select(*file_columns, lit(0), "record")).union(
            data_records.select(
                *file_columns, col("position") - col("header_at"), "record"
            )
        )
    return records.select(
        *file_columns,
        coalesce("position", lit(0)).cast("bigint").alias("record_no"),
        evaluate_once(split_cells(col("record"), separator)).alias("cells"),
    )


def _skip_preamble(
    files_df: DataFrame, separator: str, skip_lines: int, anchor: str | None
) -> DataFrame:
    """Add each file's ``records`` from the header onward, plus ``lines_before`` if anchored."""
    body = file_body(col("file_text"), skip_lines)
    if anchor is None:
        return files_df.withColumn(
            "records", evaluate_once(split_records(body, separator))
        )
    has_anchor = transform(
        "records", lambda record: contains_cell(record, separator, anchor)
    )
    header_position = nullif(array_position(has_anchor, True), lit(0)).cast("int")
    records = split_records(
        when(may_contain_cell(col("file_text"), anchor), body), separator
    )
    return (
        files_df.withColumn("records", evaluate_once(records))
        .withColumn("first", evaluate_once(header_position))
        .withColumn("records", F.slice("records", col("first"), array_size("records")))
        .withColumn("lines_before", lines_before(body, separator, col("first") - 1))
    )


def position_of(header_name: Column | str) -> Column:
    """Return the zero-based index of a name in ``header``, or -1 if it is not found."""
    return (array_position("header", header_name) - 1).cast("int")


def cell_at(position: Column, null_tokens: Iterable[str] = ()) -> Column:
    """Return a cell's unquoted text, or null if it is absent, empty or one of ``null_tokens``."""
    cell = get("cells", position)
    null_values = typed_literal(
        cell_quoting_variants(["", *null_tokens]), STRING_ARRAY_TYPE
    )
    return when(~array_contains(null_values, cell), unquoted(cell))


@dataclass(frozen=True)
class Layout:
    """Format options for the delimited files in a folder.

    Attributes:
        skip_lines: number of lines before the first record, including empty ones.
        header: whether the first record of each file contains the column names.
        names: column names by position. Required without a header; otherwise they override it.
        types: the SQL type of each non-string column.
        anchor: a column name used to locate the header after a variable-length preamble.
    """

    separator: str = ","
    skip_lines: int = 0
    header: bool = True
    names: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    anchor: str | None = None

    def __post_init__(self) -> None:
        if not (self.header or self.names):
            raise ValueError("files without a header need column names")
        if self.anchor is not None and (not self.header or "\n" in self.anchor):
            raise ValueError(
                "an anchor is the name of a column in a header, on one line"
            )

    def typed(self, name: str, text: Column) -> Column:
        """Cast ``text`` to the declared type of column ``name``; invalid values become null."""
        data_type = self.types.get(name)
        if data_type is None:
            return text
        return (
            parse_integer(text) if data_type == "bigint" else text.try_cast(data_type)
        )


def read_sheets(
    files: TextFiles, layout: Layout, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``file_path`` and ``record_no``, with ``cells`` as (name, text) structs.

    Cells that are empty, match a null token or fall beyond the last column are dropped. Data
    records are numbered from 1. Every file also has a record 0, which has no cells but holds its
    ``header`` and ``preamble_lines``.
    """
    declared_names = deduplicate_header_names(
        typed_literal(list(layout.names), STRING_ARRAY_TYPE)
    )
    column_names = declared_names if layout.names else col("header")
    records = read_records(
        files, layout.separator, layout.skip_lines, layout.anchor, names=column_names
    )
    record_no = col("record_no")
    if not layout.header:
        record_numbers = array(
            when(record_no == 0, record_no), when(isnotnull("cells"), record_no + 1)
        )
        records = records.withColumn(
            "record_no", explode(array_compact(record_numbers))
        )

    def build_cell(name: Column, position: Column) -> Column:
        return struct(name.alias("name"), cell_at(position, null_tokens).alias("text"))

    non_null_cells = F.filter(
        transform("names", build_cell), lambda cell: cell["text"].isNotNull()
    )
    return records.select(
        "file_path",
        "record_no",
        "preamble_lines",
        when(record_no == 0, col("names")).alias("header"),
        when(record_no > 0, non_null_cells).alias("cells"),
    )
