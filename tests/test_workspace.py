"""Tests for materializing intermediate results and cleaning up scratch space."""

from __future__ import annotations

from pathlib import Path

import pytest

from officepulse import workspace
from officepulse.operators.components import connected_components
from officepulse.operators.hierarchy import walk_to_roots
from officepulse.workspace import materialize, release, scratch_for_block
from tests.support import get_file_mtimes


@pytest.fixture
def shared(spark):
    return Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))


def test_materialize_writes_to_shared_folder(spark, shared):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(shared) in file for file in files)


def test_scratch_context_deletes_only_its_own_files(spark, shared):
    outer_df = materialize(spark.range(3))
    mtimes_before = get_file_mtimes(shared)
    with scratch_for_block(spark):
        assert materialize(outer_df).count() == 3
    assert get_file_mtimes(shared) == mtimes_before


def test_release_deletes_only_scratch_copies(spark, shared, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    mtimes_before = get_file_mtimes(shared)
    release(input_df, materialize(input_df))
    assert get_file_mtimes(shared) == mtimes_before
    assert input_df.count() == 3


@pytest.mark.parametrize(
    "loop",
    [
        lambda edges_df: connected_components(
            edges_df.toDF("left", "right"), edges_per_block=4
        ),
        lambda edges_df: walk_to_roots(
            edges_df.withColumn("value", edges_df.id), "value"
        ),
    ],
)
def test_iterative_operator_retains_only_final_iteration(spark, shared, loop):
    files_before = get_file_mtimes(shared).keys()
    assert loop(spark.range(12).selectExpr("id", "id + 1 AS parent")).count() >= 12
    assert (
        len({path.parent for path in get_file_mtimes(shared).keys() - files_before})
        == 1
    )


def test_materialize_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.officepulse.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert materialize(spark.range(3)).count() == 3
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        materialize(spark.range(3))
