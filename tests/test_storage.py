"""Tests for stored tables, the SQL sink and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from filmloom import workspace
from filmloom.session import run_concurrently
from filmloom.sources.stored import BatchId, StoredTable
from tests.support import assert_same_rows, list_scratch_paths


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.create(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(FileExistsError):
        table.create(spark.range(9))
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(
            spark.range(90).selectExpr("if(id < 89, id, raise_error('lost')) AS id")
        )
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))
    assert table.read().count() == 3

    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    history_df = table.history().selectExpr("version", "rows_loaded", "seconds > 0")
    assert_same_rows(history_df, [(1, 3, True), (2, 5, True)])


def test_reads_latest_version_after_old_log_entries_are_deleted(spark, tmp_path):
    reader = StoredTable(spark, str(tmp_path))
    reader.create(spark.range(1))
    for n_rows in (2, 3):
        StoredTable(spark, str(tmp_path)).replace(spark.range(n_rows))
    for entry in sorted((tmp_path / "log").glob("[0-9]*.json"))[:2]:
        entry.unlink()
    assert (
        reader.read().count() == StoredTable(spark, str(tmp_path)).read().count() == 3
    )
    assert reader.replace(spark.range(4)).version == 4


def test_batch_append_is_idempotent_across_restarts(spark, tmp_path):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("b"),
        BatchId("b"),
    ):
        StoredTable(spark, str(tmp_path)).append(spark.range(1), batch_id)
    assert StoredTable(spark, str(tmp_path)).read().count() == 3


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(shared_dir) for path in files)


def test_job_releases_only_its_own_intermediate_tables(spark):
    @workspace.frees_its_steps
    def run_job(df, expression):
        intermediate_dfs = run_concurrently(
            spark, *[lambda: workspace.materialize(df)] * 2
        )
        return intermediate_dfs[0].selectExpr(f"{expression} AS value")

    input_df = workspace.materialize(spark.range(3))
    initial_paths = list_scratch_paths(spark)
    with workspace.scratch_scope(spark):
        result_df = run_job(input_df, "id")
        assert (
            result_df.count() == 3
            and len(list_scratch_paths(spark) - initial_paths) == 1
        )
        workspace.release(result_df, input_df)
        assert list_scratch_paths(spark) == initial_paths
        with pytest.raises(SparkRuntimeException):
            run_job(input_df, "if(id = 0, id, raise_error('lost'))")
    assert list_scratch_paths(spark) == initial_paths and input_df.count() == 3


def test_local_session_requires_explicit_fallback_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    monkeypatch.setattr(workspace, "_offered_folders", [])
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)
    workspace.set_local_fallback_dir(SimpleNamespace(name="/offered"))
    assert workspace.get_shared_dir(session) == "file:/offered"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
