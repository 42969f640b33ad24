"""Database-specific SQL that Spark's JDBC dialects do not cover."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, raise_error, substr, when

from officepulse.periods import ONE_DAY, merge_consecutive_days

# Most databases space-pad strings when comparing; an end marker keeps trailing spaces significant.
_END_MARKER = "|"
_QUALIFIED_NAME = re.compile(
    r'(.*?\.)??("(?:[^"]|"")+"|\[[^\]]+\]|[^."\[\]]+)', re.DOTALL
)


@dataclass(frozen=True)
class Dialect:
    """SQL templates that default to standard SQL. The last three have no standard equivalent.

    Attributes:
        count: Row count expression that does not overflow at 32 bits.
        rename: Statement that renames table ``old`` to ``new`` within its ``schema``.
        numbered: Query that selects ``key`` from ``rows`` as ``cut``, with its row number in sort
            order as ``place``.
        sortable_text: Converts any text column to a type that can be compared and sorted.
        text_literal: String literal, with the characters in ``doubled`` escaped by doubling.
        bytes_literal: Binary literal, given in hexadecimal.
        exact_text: Concatenates ``text`` and ``mark`` for comparison and grouping by code point.
        day_number: Number of days from a fixed epoch Sunday to a timestamp's date.
        exact_session: Session initialization statement required by ``exact_text``.
    """

    count: str = "COUNT(*)"
    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    numbered: str = (
        "SELECT {key} AS cut, ROW_NUMBER() OVER (ORDER BY {key}) AS place FROM {rows}"
    )
    sortable_text: str = "{}"
    text_literal: str = "'{}'"
    doubled: str = "'"
    bytes_literal: str = "X'{}'"
    exact_text: str | None = None
    day_number: str | None = None
    exact_session: str | None = None

    def literal(self, value: object) -> str:
        """Format a string, bytes, boolean, number, date or naive datetime as a SQL literal."""
        match value:
            case str():
                escapes = {ord(character): 2 * character for character in self.doubled}
                return self.text_literal.format(value.translate(escapes))
            case bytes() | bytearray():
                return self.bytes_literal.format(value.hex())
            case datetime():
                return f"{{ts '{value.replace(tzinfo=None)}'}}"
            case date():
                return f"{{d '{value}'}}"
            case Decimal():
                return f"{value:f}"
            case int() | float():
                return str(value).upper()
        raise TypeError(f"a {type(value).__name__} cannot be written in SQL")

    def exact(self, expr: str) -> str:
        """Wrap a string expression so comparisons respect case, accents and trailing spaces."""
        return _require_template(self.exact_text).format(
            text=expr, mark=self.literal(_END_MARKER)
        )

    def working_days(self, start: str, end: str) -> str:
        """Build SQL for the working days between two timestamps.

        This counts calendar days, minus two for each Saturday-to-Sunday boundary.
        """
        start_day, end_day = (
            _require_template(self.day_number).format(expr) for expr in (start, end)
        )
        return f"({end_day} - {start_day} - 2 * ({end_day} / 7 - {start_day} / 7))"


_DIALECTS = {
    # Spark stores strings in Derby as CLOBs, which must be cast to be compared. A cast inherits
    # the current schema's collation, and the SYS schema always collates by code point.
    "derby": Dialect(
        rename="RENAME TABLE {old} TO {new}",
        numbered="SELECT cut, ROW_NUMBER() OVER () AS place "
        "FROM (SELECT {key} AS cut FROM {rows} ORDER BY cut) sorted",
        sortable_text="CAST({} AS VARCHAR(32672))",
        exact_text="CAST({text} || {mark} AS VARCHAR(32672))",
        day_number="{{fn TIMESTAMPDIFF(SQL_TSI_DAY, TIMESTAMP('0001-01-02 00:00:00'), "
        "TIMESTAMP(DATE({}), '12:00:00'))}}",
        exact_session="SET SCHEMA SYS",
    ),
    **dict.fromkeys(
        ("mysql", "mariadb"),
        Dialect(rename="RENAME TABLE {old} TO {schema}{new}", doubled="'\\"),
    ),
    "postgresql": Dialect(
        bytes_literal="DECODE('{}', 'hex')",
        exact_text='(CAST({text} AS TEXT) || {mark}) COLLATE "C"',
        day_number="(CAST({} AS DATE) - DATE '0001-01-01' + 1)",
    ),
    "sqlserver": Dialect(
        count="COUNT_BIG(*)",
        rename="EXEC sp_rename '{old}', {new}",
        text_literal="N'{}'",
        bytes_literal="0x{}",
        exact_text="({text} + {mark}) COLLATE Latin1_General_100_BIN2",
        day_number="(DATEDIFF(DAY, CAST('0001-01-01' AS DATE), {}) + 1)",
    ),
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL, falling back to standard SQL."""
    return _DIALECTS.get(url.split(":")[1], Dialect())


def build_date_predicate(
    column: str, days: Collection[date | None], is_date: bool = False
) -> str:
    """Build an index-friendly range predicate matching a date or timestamp column to ``days``.

    Include ``None`` in ``days`` to match nulls.
    """
    start_of = ("{{d '{}'}}" if is_date else "{{ts '{} 00:00:00'}}").format
    predicates = [f"{column} IS NULL"] if None in days else []
    for span in merge_consecutive_days(filter(None, days)):
        upper_bound = (
            f" AND {column} < {start_of(span.end + ONE_DAY)}"
            if span.end < date.max
            else ""
        )
        predicates.append(f"{column} >= {start_of(span.start)}{upper_bound}")
    return f"({' OR '.join(predicates) or '1 = 0'})"


def decode_fetched_text(encoded: Column) -> Column:
    """Strip the marker added by :meth:`Dialect.exact`; fail if the database truncated the value."""
    decoded = substr(encoded, lit(1), length(encoded) - 1)
    truncation_error = raise_error("a text is too long for the database to group by")
    return when(~encoded.endswith(_END_MARKER), truncation_error).otherwise(decoded)


def split_table_name(table: str) -> tuple[str, str]:
    """Return the schema prefix (with its dot, or empty) and the table name, preserving quotes."""
    parts = _QUALIFIED_NAME.fullmatch(table)
    if parts is None:
        raise ValueError(f"{table!r} is not the name of a table")
    return parts[1] or "", parts[2]


def normalize_table_identifiers(
    table: str, fold_case: Callable[[str], str]
) -> list[str]:
    """Split a table name into identifiers, unquoting quoted ones and case-folding the rest."""
    schema, name = split_table_name(table)
    identifier = name[1:-1].replace('""', '"') if name[0] in '"[' else fold_case(name)
    return (
        [*normalize_table_identifiers(schema[:-1], fold_case), identifier]
        if schema
        else [identifier]
    )


def _require_template(template: str | None) -> str:
    if template is None:
        raise NotImplementedError("this needs Derby, PostgreSQL or SQL Server")
    return template
