"""Parse records from files too large for one task, using the same grammar as for small files.

Tasks read chunks of a file's lines in parallel. A task cannot tell whether its chunk starts inside
a quoted field or whether an open quote is closed later, so it counts records for all four cases.
The actual case is then resolved from one summary row per chunk. Records are split within their
partition, and only the first and last of each chunk are shuffled to be merged across boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lag,
    last,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from officepulse.functions.delimited import (
    count_lines,
    contains_cell,
    lines_before,
    may_contain_cell,
    split_records,
    normalize_line_endings,
)
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.shaping import evaluate_once
from officepulse.sources.byte_ranges import LargeFiles
from officepulse.workspace import materialize

_CHUNK_KEY = ["file_path", "offset"]


class LargeFileRecords:
    """Records parsed from large files, each with its ``file_path`` and 0-based ``position``."""

    def __init__(self, files: LargeFiles, separator: str, skip_lines: int):
        chunks_df = materialize(_with_chunk_counts(files.chunks(skip_lines), separator))
        padded_text = _pad_chunk_quotes(col("begins_quoted"), col("ends_quoted"))
        self._separator = separator
        self._states = materialize(_states(chunks_df.drop("text")))
        self._chunks = skew_aware_join(chunks_df, self._states, _CHUNK_KEY).withColumn(
            "text", padded_text
        )
        self._at_borders = materialize(
            _merge_boundary_records(self._split(self._chunks))
        )

    def all(self) -> DataFrame:
        """Return every ``record``."""
        return self._at_borders.unionByName(
            _extract_interior_records(self._split(self._chunks))
        )

    def firsts(self) -> DataFrame:
        """Return the first ``record`` of each file that has one."""
        return self._at_borders.filter(col("position") == 0)

    def firsts_holding(self, anchor: str) -> DataFrame:
        """Return each file's first ``record`` with the cell ``anchor``, and its ``lines_before``.

        Only chunks that may contain the anchor are searched, and lines are counted in just one
        chunk per file.
        """
        candidates_df = self._chunks.filter(may_contain_cell(col("text"), anchor))
        matches_df = (
            self._at_borders.unionByName(
                _extract_interior_records(self._split(candidates_df))
            )
            .filter(contains_cell(col("record"), self._separator, anchor))
            .groupBy("file_path")
            .agg(F.min(struct("position", "record")).alias("found"))
            .select("file_path", "found.*")
        )
        starts_in_chunk = (
            "position >= first + int(begins_quoted) AND position < records_so_far"
        )
        matched_chunks_df = materialize(
            skew_aware_join(self._states, matches_df, "file_path").filter(
                starts_in_chunk
            )
        )
        with_text_df = skew_aware_join(
            self._chunks.select(*_CHUNK_KEY, "text"), matched_chunks_df, _CHUNK_KEY
        )
        chunk_line_offset = lines_before(
            col("text"), self._separator, expr("int(position - first)")
        )
        file_line_offset = (col("earlier_lines") + chunk_line_offset).alias(
            "lines_before"
        )
        return materialize(
            with_text_df.select("file_path", "position", "record", file_line_offset)
        )

    def _split(self, chunks_df: DataFrame) -> DataFrame:
        records = split_records(col("text"), self._separator)
        return chunks_df.withColumn("records", evaluate_once(records))


def _pad_chunk_quotes(begins_quoted: Column, closes_later: Column) -> Column:
    """Pad a chunk's text with placeholders for quotes that open or close in other chunks."""
    return concat_ws("", when(begins_quoted, '"'), "text", when(closes_later, '"'))


def _with_chunk_counts(chunks_df: DataFrame, separator: str) -> DataFrame:
    """Add each chunk's ``lines``, ``has_quote`` and record ``counts`` for all four quote states."""

    def count_records(begins_quoted: bool, closes_later: bool) -> Column:
        return size(
            split_records(
                _pad_chunk_quotes(lit(begins_quoted), lit(closes_later)), separator
            )
        )

    text = col("text")
    counts = (
        struct(
            count_records(quoted, False).alias("unclosed"),
            count_records(quoted, True).alias("closed"),
        )
        for quoted in (False, True)
    )
    return chunks_df.withColumn(
        "text", normalize_line_endings(text.cast("string"))
    ).withColumns(
        {
            "lines": count_lines(text),
            "has_quote": text.contains('"'),
            "counts": array(*counts),
        }
    )


def _states(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's start and end quote states and the position of its ``first`` record.

    A chunk either preserves the incoming state, toggles it, or resets it to a fixed value. The
    state at any point is therefore that of the last reset, with all later toggles applied.
    """
    file_window = Window.partitionBy("file_path").orderBy("offset")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = Window.partitionBy("file_path").orderBy(desc("offset"))

    def has_open_quote(counts: Column) -> Column:
        # A trailing quote adds an extra record unless it closes an open quote.
        return counts["closed"] <= counts["unclosed"]

    has_later_quote = count_if("has_quote").over(reverse_window) > col(
        "has_quote"
    ).cast("int")
    open_if_unquoted, open_if_quoted = (
        col("closable") & has_open_quote(get("counts", n)) for n in (0, 1)
    )
    flipped = col("flipped")
    last_reset = last(
        when(open_if_unquoted == open_if_quoted, open_if_unquoted != flipped), True
    ).over(running_window)
    is_continuation = col("begins_quoted").cast("int")
    chunk_counts = get("counts", is_continuation)
    records_started = (
        when(col("ends_quoted"), chunk_counts["closed"]).otherwise(
            chunk_counts["unclosed"]
        )
        - is_continuation
    )
    return (
        chunks_df.withColumn("closable", has_later_quote)
        .withColumn(
            "flipped",
            count_if(open_if_unquoted & ~open_if_quoted).over(running_window) % 2 == 1,
        )
        .withColumn("ends_quoted", coalesce(last_reset, lit(False)) != flipped)
        .withColumn(
            "begins_quoted", lag("ends_quoted", default=False).over(file_window)
        )
        .withColumn("records_so_far", F.sum(records_started).over(running_window))
        .withColumn("earlier_lines", F.sum("lines").over(running_window) - col("lines"))
        .withColumn("first", col("records_so_far") - records_started - is_continuation)
        .select(
            *_CHUNK_KEY,
            "begins_quoted",
            "ends_quoted",
            "first",
            "records_so_far",
            "earlier_lines",
        )
    )


def _extract_interior_records(split_df: DataFrame) -> DataFrame:
    interior_records = F.slice("records", 2, greatest(size("records") - 2, lit(0)))
    exploded_df = split_df.select(
        "file_path", "first", posexplode(interior_records).alias("number", "record")
    )
    return exploded_df.selectExpr(
        "file_path", "first + number + 1 AS position", "record"
    )


def _merge_boundary_records(split_df: DataFrame) -> DataFrame:
    index = col("number")
    last_index = size("records") - 1
    boundary_indices = when(last_index >= 0, array_distinct(array(lit(0), last_index)))
    fragment = get("records", index)
    left_pad = (col("begins_quoted") & (index == 0)).cast("int")
    right_pad = (col("ends_quoted") & (index == last_index)).cast("int")
    unpadded = substr(
        fragment, 1 + left_pad, length(fragment) - left_pad - right_pad
    ).alias("piece")
    sorted_fragments = sort_array(collect_list(struct("offset", unpadded)))
    return (
        split_df.withColumn("number", explode(boundary_indices))
        .groupBy("file_path", (col("first") + index).alias("position"))
        .agg(concat_ws("", sorted_fragments["piece"]).alias("record"))
    )
