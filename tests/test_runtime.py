import threading
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from threshery.runtime import files, scratch
from threshery.runtime.concurrency import run_concurrently


def make_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = Path(scratch.create_scratch_folder(spark))
    second = Path(scratch.create_scratch_folder(spark))
    assert first != second
    assert first.parent == Path(scratch.get_checkpoint_dir(spark))


def test_checkpoint_dir_is_read_from_session_config():
    session = make_session_without_shared_dir("yarn")
    session.conf.get.return_value = "hdfs:///shared"
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"
    session.conf.get.assert_called_with("spark.checkpoint.dir", None)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session_without_shared_dir("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = make_session_without_shared_dir("local[2]")
    checkpoint_dir = scratch.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


@pytest.mark.parametrize("keep", [scratch.checkpoint, scratch.stage])
def test_materialised_result_is_not_recomputed(spark, keep):
    materialised_df = keep(
        spark.range(3).select("id", F.current_timestamp().alias("computed_at"))
    )
    assert sorted(rows(materialised_df.where("id >= 0"))) == sorted(
        rows(materialised_df)
    )


def test_checkpoint_with_metrics_returns_aggregates(spark):
    _, metrics = scratch.checkpoint_with_metrics(
        spark.range(5), total=F.sum("id"), n=F.count("*")
    )
    _, empty_metrics = scratch.checkpoint_with_metrics(
        spark.range(0), total=F.sum("id"), n=F.count("*")
    )
    assert (metrics.total, metrics.n, empty_metrics.total, empty_metrics.n) == (
        10,
        5,
        None,
        0,
    )


def test_list_names_handles_glob_characters_in_path(spark, tmp_path):
    directory = str(tmp_path / "run [1]")
    for name in ("b.txt", "a.txt", "c.log"):
        files.write_text(spark, files.join_path(directory, name), "é")
    assert files.list_names(spark, directory, "*.txt") == ["a.txt", "b.txt"]
    assert files.read_text(spark, files.join_path(directory, "a.txt")) == "é"
    assert files.list_names(spark, str(tmp_path / "absent"), "*") == []


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_return(name):
        barrier.wait()
        return name

    assert run_concurrently(
        spark, [lambda: wait_and_return("a"), lambda: wait_and_return("b")]
    ) == ["a", "b"]


def test_step_failure_propagates_and_cancels_pending_steps(spark):
    slow_step = Mock(side_effect=lambda: time.sleep(2))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, *[slow_step] * 30])
    assert slow_step.call_count < 30
