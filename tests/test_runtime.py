"""Tests for the shared scratch directory and concurrent job execution."""

import threading
from pathlib import Path

import pytest

from starloom.errors import ConfigurationError
from starloom.runtime import scratch
from starloom.runtime.concurrency import map_concurrently


class SessionStub:
    """SparkSession stub with only the members that `get_shared_dir` uses."""

    def __init__(self, master, conf):
        self.master, self.conf, self.sparkContext = master, conf, self

    def getCheckpointDir(self):
        return None


def test_shared_dir_uses_configured_checkpoint_dir():
    session = SessionStub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.get_shared_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SessionStub(master, {}))


def test_materialized_df_is_read_from_shared_dir(spark):
    df = scratch.materialize(spark.range(5))
    assert df.count() == 5
    assert all(scratch.get_shared_dir(spark) in file for file in df.inputFiles())


def test_materialize_and_clean_up_deletes_only_intermediate_files(spark):
    input_df = scratch.materialize(spark.range(5))
    intermediate_dfs = []

    def transform(df):
        intermediate_dfs.append(scratch.materialize(df.filter("id > 1")))
        return intermediate_dfs[0]

    result_df = scratch.materialize_and_clean_up(transform, input_df)
    assert (input_df.count(), result_df.count()) == (5, 3)
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_job_failure_does_not_interrupt_concurrent_jobs(spark):
    start_barrier = threading.Barrier(3, timeout=30)
    results = []

    def run_job(divisor):
        start_barrier.wait()
        results.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(results) == [0.5, 1]
