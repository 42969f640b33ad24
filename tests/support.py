"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from officepulse import Tables
from officepulse.definitions import definition
from officepulse.sources.schemas import SCHEMAS

PREAMBLE = 'Chat history\r\n\r\nFilters,"all, with an odd quote\r\n' + "\r\n" * 5

# Options that give an in-process database a case- and accent-insensitive collation.
CASE_INSENSITIVE_OPTIONS = ("territory=en_GB", "collation=TERRITORY_BASED:PRIMARY")

# Config that makes Spark plan a few thousand rows as it would a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named source schema from dicts; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def write_tables(folder: Path, **rows: Sequence[dict]) -> Path:
    """Write every source table to a folder as Parquet; unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def make_tables(spark: SparkSession, **rows: Sequence[dict]) -> Tables:
    """Build in-memory source tables; unspecified tables are empty."""

    def load_table(name: str) -> DataFrame:
        return spark.createDataFrame(
            make_arrow_table(name, rows.get(name, [])), SCHEMAS[name]
        )

    return Tables(spark, load_table)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession, expression: Column, schema_ddl: str, rows: Sequence
) -> list:
    """Evaluate an expression for each row, in order. Non-tuple values become one-column rows."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        create_df(spark, schema_ddl, tuples).select(expression).toArrow()[0].to_pylist()
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result's rows as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_reference_sql(df: DataFrame, report_name: str, folder: Path) -> int:
    """Assert that columns, types and rows match a report's reference SQL; return the row count."""
    actual = df.toArrow()
    expected = run_sql(folder, definition(report_name))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert collect_sorted_rows(actual) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in collect_sorted_rows(expected)
    ]
    return expected.num_rows


def to_delimited_text(
    records: Sequence[Sequence], delimiter: str = ",", line_end: str = "\r\n"
) -> str:
    """Serialize records as delimited text."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(records)
    return buffer.getvalue().replace("\n", line_end)


def read_delivered_records(folder: Path, delimiter: str = ",") -> list[dict[str, str]]:
    """Read a folder's current delimited output in file order, without Spark."""
    records = []
    for path in sorted((folder / "current").glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file, delimiter=delimiter))
    return records


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under a folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_all_plans(report: Callable[..., DataFrame], *args: object) -> str:
    """Return a report's final plan, followed by those of its materialized intermediate results."""
    intermediate_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        intermediate_plans.append(get_final_plan(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        return "\n".join([get_final_plan(report(*args)), *intermediate_plans])


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
