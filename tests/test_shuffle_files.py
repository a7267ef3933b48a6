"""Shuffle files are cleaned up after a result is saved."""

import time
from pathlib import Path

import pytest

from reelwise.session import materialize
from reelwise.sources.sinks import saved

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize("save", [materialize, saved])
def test_saving_cleans_up_shuffle_files(spark, save):
    files_before = list_shuffle_files(spark)
    counts = spark.range(1000).selectExpr("id % 10 AS digit").groupBy("digit").count()
    result = save(counts)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert sorted(result.collect()) == [(digit, 100) for digit in range(10)]
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def test_materialize_preserves_session_cleanup_config(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    materialize(session.range(3))
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) == "false"
