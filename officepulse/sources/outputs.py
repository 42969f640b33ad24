"""Publish a job's output to a stable path, fully replacing the previous version.

Consumers always read ``<folder>/current``. Output is written to a sibling staging folder and
renamed into place only when complete, so a failed job leaves the previous version intact. Nothing
is deleted: previous versions are archived under ``<folder>/_earlier`` for auditing or rollback.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from officepulse.sources.delimited import write_delimited
from officepulse.sources.storage import StoragePath, escape_glob


def get_published_path(folder: str) -> str:
    """Return the path of the latest complete output published to ``folder``."""
    return f"{folder}/current"


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Call ``write`` on a staging folder, promote it to current, and return the published path.

    The swap takes two renames. If the second fails, the previous version is restored immediately.
    If the process dies between them, the next job that publishes here restores it first.
    """
    recover_published_output(spark, folder)
    root = StoragePath(spark.sparkContext, folder)
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    staging_path = root / f"_draft-{version_id}"
    write(str(staging_path))
    current_path = StoragePath(spark.sparkContext, get_published_path(folder))
    if current_path.exists():
        current_path.rename(root / f"_earlier/until-{version_id}")
    try:
        staging_path.rename(current_path)
    except Exception:
        recover_published_output(spark, folder)
        raise
    return str(current_path)


def recover_published_output(spark: SparkSession, folder: str) -> None:
    """Restore the latest archived version if an interrupted job left no current output."""
    current_path = StoragePath(spark.sparkContext, get_published_path(folder))
    if not current_path.exists():
        latest_archive = StoragePath(
            spark.sparkContext, f"{folder}/_earlier"
        ).last_matching("until-*")
        if latest_archive is not None:
            latest_archive.rename(current_path)


def publish_text(
    df: DataFrame,
    folder: str,
    separator: str = ",",
    header: bool = True,
    null_text: str = "",
) -> str:
    """Publish a DataFrame as delimited text, preserving sort order across files by file name."""
    return publish(
        df.sparkSession,
        folder,
        lambda staging_path: write_delimited(
            df, staging_path, separator, header, null_text
        ),
    )


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish a DataFrame as Parquet and read it back."""
    path = publish(df.sparkSession, folder, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def publish_metrics(spark: SparkSession, folder: str, **metrics: object) -> None:
    """Publish a small set of named metrics as ``figures.json``."""
    publish(
        spark,
        folder,
        lambda staging_path: StoragePath(
            spark.sparkContext, f"{staging_path}/figures.json"
        ).create_json(metrics),
    )
