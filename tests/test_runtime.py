"""Tests for scratch directories, staging and concurrent execution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from playtally import runtime


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(spark, "store").startswith("hdfs:///shared/store-")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_fake_session("yarn", {}))


def test_local_mode_reuses_one_temp_dir():
    spark = make_fake_session("local[2]", {})
    assert runtime.get_shared_folder(spark) == runtime.get_shared_folder(spark)


def test_staged_files_are_deleted_on_context_exit(spark):
    with runtime.staging(spark) as stage:
        staged_df = stage(spark.range(3))
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(5).count, spark.range(2).count
    ) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
