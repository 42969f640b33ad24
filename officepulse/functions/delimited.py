"""Parsing of delimited text whose schema is not known in advance.

Spark's CSV reader needs one schema for all files and cannot skip a preamble. These expressions
return variable-length arrays instead. A quoted cell may contain separators, line breaks and doubled
quotes. Every repeated regex group is possessive, so long cells cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    arrays_overlap,
    concat,
    concat_ws,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

_BYTE_ORDER_MARK = r"\A\x{feff}"


def _delimited_patterns(separator: str) -> tuple[str, str]:
    """Return regexes for the separator and for a cell (quoted segments, then unquoted text)."""
    sep_re = rf"\x{{{ord(separator):x}}}"
    return sep_re, rf'(?:"[^"]*")*+[^{sep_re}\n]*'


def _record_pattern(separator: str) -> str:
    sep_re, cell_re = _delimited_patterns(separator)
    return rf"(?=[^\n]){cell_re}(?:{sep_re}{cell_re})*+"


def normalize_line_endings(text: Column) -> Column:
    """Append a trailing LF and convert CRLF line endings to LF."""
    return replace(concat(text, lit("\n")), lit("\r\n"), lit("\n"))


def file_body(text: Column, skip_lines: int = 0) -> Column:
    """Apply :func:`normalize_line_endings`, then drop the BOM and first ``skip_lines`` lines."""
    if skip_lines:
        return get(
            split(normalize_line_endings(text), "\n", skip_lines + 1), skip_lines
        )
    return regexp_replace(normalize_line_endings(text), _BYTE_ORDER_MARK, "")


def split_records(body: Column, separator: str) -> Column:
    """Split text into records, skipping empty lines.

    A quote opens a quoted segment only at the start of a cell or directly after another segment,
    and only if it has a closing quote. Any other quote is treated as a literal character.
    """
    return regexp_extract_all(body, lit(_record_pattern(separator)), 0)


def count_lines(text: Column) -> Column:
    """Count the line feeds in a string."""
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def lines_before(body: Column, separator: str, record_index: Column) -> Column:
    """Count the lines, including empty ones, before ``record_index`` in :func:`split_records`."""
    raw_records = regexp_extract_all(body, lit(rf"{_record_pattern(separator)}\n*+"), 0)
    remaining_records = F.filter(raw_records, lambda _, i: i >= record_index)
    return count_lines(body) - count_lines(array_join(remaining_records, ""))


def split_cells(record: Column, separator: str) -> Column:
    """Split a record into raw cells. Most are empty, so :func:`unquoted` is deferred."""
    sep_re, cell_re = _delimited_patterns(separator)
    return regexp_extract_all(
        concat(record, lit(separator)), lit(f"({cell_re}){sep_re}"), 1
    )


def unquoted(cell: Column) -> Column:
    """Remove a cell's quoting, leaving its content otherwise unchanged."""
    # Drop the opening quote, unescape doubled quotes and drop any unpaired ones.
    unescaped = regexp_replace(cell, r'"(?:(?<=\A")|("?))', "$1")
    return when(cell.startswith('"'), unescaped).otherwise(cell)


def quoted(text: Column) -> Column:
    """Quote and escape ``text`` so that it round-trips through :func:`unquoted`."""
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def cell_quoting_variants(values: Iterable[str]) -> list[str]:
    """Return the unquoted and quoted representations of each of ``values``."""
    return [
        cell for text in values for cell in (text, '"' + text.replace('"', '""') + '"')
    ]


def may_contain_cell(text: Column, cell: str) -> Column:
    """Cheaply prefilter text for ``cell``, quoted or unquoted, with no false negatives."""
    return text.contains(cell.partition('"')[0])


def contains_cell(record: Column, separator: str, cell: str) -> Column:
    """Check whether any cell in a record exactly matches ``cell``."""
    has_match = arrays_overlap(
        split_cells(record, separator), lit(cell_quoting_variants([cell]))
    )
    return may_contain_cell(record, cell) & has_match


def deduplicate_header_names(names: Column) -> Column:
    """Add numeric suffixes to duplicate header names: ``Q, Q, Q`` becomes ``Q, Q.1, Q.2``.

    A suffixed name can itself collide, so ``Q, Q, Q.1`` becomes ``Q, Q.1, Q.1.1``. Duplicates are
    resolved one name at a time in sorted order, which puts each name before those derived from it.
    """

    def all_unique(headers: Column) -> Column:
        return size(array_distinct(headers)) == size(headers)

    def resolve_next(acc: Column, _: Column) -> Column:
        def suffix_duplicates(target_name: Column) -> Column:
            def add_suffix(name: Column, i: Column) -> Column:
                prior_count = i - size(array_remove(F.slice(acc, 1, i), name))
                suffixed = concat_ws(".", name, prior_count.cast("string"))
                return when(
                    (name == target_name) & (prior_count > 0), suffixed
                ).otherwise(name)

            return transform(acc, add_suffix)

        duplicates = F.filter(acc, lambda name, i: array_position(acc, name) <= i)
        resolved = transform(array(array_min(duplicates)), suffix_duplicates)[0]
        return when(all_unique(acc), acc).otherwise(resolved)

    # Bound the iterations: only duplicates and names with a numeric suffix can need renaming.
    suffixed_count = size(F.filter(names, lambda name: name.rlike(r"\.\d+\z")))
    iterations = F.slice(
        names, 1, size(names) - size(array_distinct(names)) + suffixed_count
    )
    return when(all_unique(names), names).otherwise(
        aggregate(iterations, names, resolve_next)
    )
