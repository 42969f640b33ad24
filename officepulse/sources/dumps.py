"""Dump full tables to CSV and restore them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from officepulse.sources.delimited import read_delimited, write_delimited
from officepulse.sources.outputs import get_published_path, publish
from officepulse.sources.storage import StoragePath

DUMP_NULL = "NULL"

_LAYOUT_FILE = "_layout.json"


def dump_rows(df: DataFrame, folder: str, header: bool = True) -> DataFrame:
    """Publish a DataFrame as CSV, with ``NULL`` for nulls, and read it back.

    Nested values are serialized as JSON, which preserves every string in them. Elsewhere, the
    format has two ambiguities: the string ``NULL`` is indistinguishable from a null, and a leading
    U+FEFF in a headerless file from a byte order mark. The schema is stored in a sidecar file.
    """
    spark = df.sparkSession

    def write_dump(staging_path: str) -> None:
        write_delimited(df, staging_path, header=header, null_text=DUMP_NULL)
        layout = {"header": header, "schema": df.schema.jsonValue()}
        StoragePath(spark.sparkContext, f"{staging_path}/{_LAYOUT_FILE}").create_json(
            layout
        )

    publish(spark, folder, write_dump)
    return restore_rows(spark, folder)


def restore_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest dump in ``folder``, failing on values that do not match the schema."""
    path = get_published_path(folder)
    layout = StoragePath(spark.sparkContext, f"{path}/{_LAYOUT_FILE}").read_json()
    schema = StructType.fromJson(layout["schema"])
    return read_delimited(
        spark, path, schema, header=layout["header"], null_text=DUMP_NULL
    )
