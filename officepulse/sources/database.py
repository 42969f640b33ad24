"""Read and write SQL databases through Spark's JDBC data source."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DateType, StringType

from officepulse.operators.shaping import conform_to_schema
from officepulse.sources.dialects import (
    Dialect,
    get_dialect,
    build_date_predicate,
    normalize_table_identifiers,
)
from officepulse.sources.slicing import (
    ALL_ROWS_PREDICATE,
    build_partition_predicates,
    get_sort_expressions,
)
from officepulse.sources.table_load import TableLoad
from officepulse.workspace import default_setting, materialize_measured, is_local_mode

SETTINGS_PREFIX = "spark.officepulse.database"

# Predicate pushdown is disabled because many databases ignore case and trailing spaces, whereas
# Spark compares strings exactly. To filter in the database, put the predicate in the SQL query.
_READ_DEFAULTS = {
    "fetchsize": "10000",
    "pushDownPredicate": "false",
    "preferTimestampNTZ": "true",
}

_SPARK_JDBC = "org.apache.spark.sql.execution.datasources.jdbc"
_SPARK_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_PUSHDOWNS = (
    "pushDownPredicate",
    "pushDownAggregate",
    "pushDownLimit",
    "pushDownOffset",
)

# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_CONNECTION_FAILURE_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """Connection settings for one database.

    Attributes:
        options: Spark JDBC options; ``url`` is required. They are kept out of logs and messages.
        connections: Maximum number of connections per read or write.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, name: str) -> Database | None:
        """Return the database configured under ``spark.officepulse.database.<name>.*``, if any."""
        prefix = f"{SETTINGS_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, options, connections) if "url" in options else None

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect of this database."""
        return get_dialect(self.options["url"])

    def read_table(
        self,
        table: str,
        split_by: str | Sequence[str] = (),
        slices: int | None = None,
        slice_column: str | None = None,
    ) -> DataFrame:
        """Read a table or view in similarly sized partitions, with one query per partition.

        Args:
            table: Table or view name, optionally schema-qualified.
            split_by: Partition columns of any sortable type. Each additional column subdivides
                skewed values of the previous one. If empty, a single task reads the whole table.
            slices: Maximum number of partitions. Defaults to the connection limit.
            slice_column: If given, the column to add with each row's 1-based partition number.
        """
        columns = [split_by] if isinstance(split_by, str) else split_by
        sort_keys = get_sort_expressions(self, table, columns) if columns else []
        predicates = build_partition_predicates(
            self, table, sort_keys, slices or self.connections
        )
        df = self._reader().jdbc(self.options["url"], table, predicates=predicates)
        if slice_column is not None:
            df = df.withColumn(slice_column, spark_partition_id() + 1)
        return (
            df.coalesce(self.connections) if len(predicates) > self.connections else df
        )

    def read_query(self, query: str, split_by: str | Sequence[str] = ()) -> DataFrame:
        """Read the result of a database query, partitioned as in :meth:`read_table`."""
        return self.read_table(f"({query}) queried", split_by)

    def in_place(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns with filter and aggregate pushdown enabled.

        A single task fetches the result, so use this for low-cardinality aggregations. Database
        collations may not compare strings exactly, so if any column is a string, this falls back
        to a read partitioned by the first column, and Spark does the filtering and aggregation.
        """
        schema = self.read_table(table).schema
        if any(isinstance(schema[name].dataType, StringType) for name in columns):
            return self.read_table(table, columns[0]).select(*columns)
        identifiers = (
            f"`{name.replace('`', '``')}`"
            for name in normalize_table_identifiers(table, self._folded)
        )
        return self.spark.table(".".join([self._catalog, *identifiers])).select(
            *columns
        )

    def fetch(self, query: str) -> list[Row]:
        """Collect a query's result to the driver. Use only for small results."""
        return self.read_query(query).collect()

    def count(self, table: str, predicate: str = ALL_ROWS_PREDICATE) -> int:
        """Count the rows matching ``predicate``, running the count in the database."""
        with self._connection() as connection:
            count_query = f"SELECT {self.dialect.count} FROM {table} WHERE {predicate}"
            result = connection.createStatement().executeQuery(count_query)
            result.next()
            return result.getLong(1)

    def has_table(self, table: str) -> bool:
        """Return whether the table or view exists and is readable."""
        with self._connection() as connection:
            jdbc_utils = getattr(self.spark._jvm, f"{_SPARK_JDBC}.JdbcUtils")
            return jdbc_utils.tableExists(connection, self._spark_options(table))

    def create_table(
        self, df: DataFrame, table: str, index_columns: Sequence[str] = ()
    ) -> None:
        """Atomically create a table from ``df``, failing if it already exists."""
        with TableLoad(self, df, table) as load:
            load.finish(indexed=index_columns)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows in one transaction per task, creating the table if needed."""
        options = {
            "batchsize": "10000",
            "numPartitions": self.connections,
            **self.options,
        }
        df.write.format("jdbc").options(**options, dbtable=table).mode("append").save()

    def execute(self, statement: str) -> None:
        """Run and commit one statement."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def default_schema(self) -> str:
        """Return the quoted name of the schema used for unqualified table names."""
        with self._connection() as connection:
            return self.quote(connection.getSchema())

    def comparing_exactly(self) -> Database:
        """Return this database with the session settings required by :meth:`Dialect.exact`.

        Queries against it must use schema-qualified table names.
        """
        if self.dialect.exact_session is None:
            return self
        session_options = {"sessionInitStatement": self.dialect.exact_session}
        return replace(self, options={**self.options, **session_options})

    def quote(self, identifier: str) -> str:
        """Quote an identifier for this database's dialect."""
        return self._spark_dialect.quoteIdentifier(identifier)

    def _folded(self, name: str) -> str:
        """Apply the database's case folding to an unquoted identifier."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                return name.upper()
            return name.lower() if metadata.storesLowerCaseIdentifiers() else name

    @cached_property
    def _catalog(self) -> str:
        """The name of a Spark JDBC catalog for this database. Its config is unset once loaded."""
        name = f"officepulse_{uuid.uuid4().hex}"
        prefix = f"spark.sql.catalog.{name}"
        options = {
            **_READ_DEFAULTS,
            **dict.fromkeys(_PUSHDOWNS, "true"),
            **self.options,
        }
        with ExitStack() as stack:
            stack.enter_context(default_setting(self.spark, prefix, _SPARK_CATALOG))
            for key, value in options.items():
                stack.enter_context(
                    default_setting(self.spark, f"{prefix}.{key}", value)
                )
            self.spark.sql(f"SHOW NAMESPACES IN {name}")
        return name

    @cached_property
    def _spark_dialect(self) -> JavaObject:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"])

    def _spark_options(self, table: str) -> JavaObject:
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": table}
        )
        return getattr(self.spark._jvm, f"{_SPARK_JDBC}.JdbcOptionsInWrite")(
            scala_options
        )

    def _connection(self) -> closing[JavaObject]:
        """Open a JDBC connection with the same connection factory that Spark tasks use."""
        factory = self._spark_dialect.createConnectionFactory(
            self._spark_options("none")
        )
        return closing(self.spark._jvm.scala.Option.apply(-1).map(factory).get())

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{**_READ_DEFAULTS, **self.options}
        )


@dataclass
class DatabaseView:
    """A database source table, materialized as a snapshot so every scan sees the same rows.

    Attributes:
        split_by: Columns used to partition the JDBC read.
        unused: Columns that are pruned from the read and set to null in the snapshot.
    """

    database: Database
    name: str
    split_by: str | Sequence[str] = ()
    unused: Sequence[str] = ()
    rows_fetched: int = field(default=0, init=False)

    def without_rows(self) -> DataFrame:
        """Return an empty DataFrame with the view's schema, without fetching any rows."""
        return self.database.read_table(self.name).limit(0)

    @cached_property
    def all_rows(self) -> DataFrame:
        """A snapshot of the full view, fetched at most once."""
        return self._copied(self.database.read_table(self.name, self.split_by))

    def fetch_days(self, column: str, days: Collection[date | None]) -> DataFrame:
        """Fetch the rows whose ``column`` falls on one of ``days``, filtering in the database.

        Include ``None`` in ``days`` to match nulls.
        """
        is_date = self.without_rows().schema[column].dataType == DateType()
        predicate = build_date_predicate(self.database.quote(column), days, is_date)
        query = f"SELECT * FROM {self.name} WHERE {predicate}"
        return self._copied(self.database.read_query(query, self.split_by))

    def _copied(self, df: DataFrame) -> DataFrame:
        snapshot_df, metrics = materialize_measured(
            df.drop(*self.unused), fetched=F.count("*")
        )
        self.rows_fetched += metrics["fetched"]
        return conform_to_schema(snapshot_df, df.schema)


@contextmanager
def connect(spark: SparkSession, name: str) -> Iterator[Database]:
    """Yield the configured database ``name``, falling back to an embedded one in local mode."""
    configured_db = Database.configured(spark, name)
    if configured_db is None and not is_local_mode(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}.{name}.url to a database all executors reach"
        )
    db_context = (
        in_process_database(spark)
        if configured_db is None
        else nullcontext(configured_db)
    )
    with _jvm_utc_timezone(spark), db_context as database:
        yield database


@contextmanager
def _jvm_utc_timezone(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the JVM's default time zone to UTC.

    JDBC converts naive timestamps through the default zone, so any other zone shifts them.
    """
    timezone_class = spark._jvm.java.util.TimeZone
    original_zone = timezone_class.getDefault()
    utc = timezone_class.getTimeZone("UTC")
    if not original_zone.hasSameRules(utc) and not is_local_mode(spark):
        raise RuntimeError(
            "start Spark's processes with -Duser.timezone=UTC to use a database"
        )
    timezone_class.setDefault(utc)
    try:
        yield
    finally:
        timezone_class.setDefault(original_zone)


@contextmanager
def in_process_database(spark: SparkSession, *attributes: str) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database with the given connection URL attributes.

    The database opens no network port and is dropped on exit.
    """
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(
        ";".join([url, "create=true", *attributes])
    ).close()
    try:
        yield Database(spark, {"url": url}, connections=4)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _CONNECTION_FAILURE_SQLSTATE:
                raise
