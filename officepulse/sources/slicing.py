"""Split a database table into evenly sized range partitions on any sortable column.

Spark's JDBC source splits a numeric range into equal strides, which sends a skewed table to one
task and does not support string keys. Here the database sorts the key and returns only its
quantiles. Because the ordering is the database's own, each row matches exactly one predicate
regardless of collation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import TYPE_CHECKING

from pyspark.sql.types import StringType

if TYPE_CHECKING:
    from officepulse.sources.database import Database

ALL_ROWS_PREDICATE = "1 = 1"


def get_sort_expressions(
    database: Database, table: str, columns: Sequence[str]
) -> list[str]:
    """Return the SQL expression used to sort and compare each of the given columns."""
    schema = database.read_table(table).schema
    as_text = database.dialect.sortable_text.format
    return [
        (as_text if isinstance(schema[name].dataType, StringType) else str)(
            database.quote(name)
        )
        for name in columns
    ]


def build_partition_predicates(
    database: Database,
    table: str,
    keys: Sequence[str],
    num_partitions: int,
    base_filter: str = ALL_ROWS_PREDICATE,
) -> list[str]:
    """Build up to ``num_partitions`` disjoint predicates covering the rows in ``base_filter``.

    Rows with equal keys, including null, share a partition. No partition exceeds the target size by
    more than one key's rows. A hot key that spans several quantiles gets its own partition, or is
    split by the next column in ``keys`` if there is one.
    """
    if num_partitions < 2 or not keys:
        return [base_filter]
    key, *remaining_keys = keys
    predicates, remaining_filter = [], base_filter
    for bound, occurrences in groupby(
        _fetch_partition_bounds(database, table, key, num_partitions, base_filter)
    ):
        if bound is None:
            below = "1 = 0"
            equal = f"{key} IS NULL"
            above = f"{key} IS NOT NULL"
        else:
            value = database.dialect.literal(bound)
            below = f"{key} IS NULL OR {key} < {value}"
            equal = f"{key} = {value}"
            above = f"{key} > {value}"
        num_quantiles = len(list(occurrences))
        if num_quantiles == 1:
            predicates.append(f"{remaining_filter} AND ({below} OR {equal})")
        else:
            predicates.append(f"{remaining_filter} AND ({below})")
            hot_key_filter = f"{remaining_filter} AND {equal}"
            predicates += build_partition_predicates(
                database, table, remaining_keys, num_quantiles - 1, hot_key_filter
            )
        remaining_filter = f"{base_filter} AND {above}"
    return [*predicates, remaining_filter]


def _fetch_partition_bounds(
    database: Database, table: str, key: str, num_partitions: int, base_filter: str
) -> list:
    """Fetch the upper bound of each equal-sized partition except the last, with nulls first."""
    row_count = database.count(table, base_filter)
    null_count = database.count(table, f"{base_filter} AND {key} IS NULL")
    row_numbers = [
        -(-row_count * i // num_partitions) - null_count
        for i in range(1, num_partitions)
    ]
    non_null_source = f"{table} WHERE {base_filter} AND {key} IS NOT NULL"
    numbered_query = database.dialect.numbered.format(key=key, rows=non_null_source)
    in_list = ", ".join(map(str, row_numbers))
    bounds = dict(
        database.fetch(
            f"SELECT place, cut FROM ({numbered_query}) n WHERE place IN ({in_list})"
        )
    )
    return [
        bounds.get(row_number)
        for row_number in row_numbers
        if row_number < 1 or row_number in bounds
    ]
