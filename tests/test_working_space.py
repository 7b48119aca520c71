"""Tests that long-running jobs release disk space incrementally."""

import time
from pathlib import Path
from reelwise.session import run_concurrently
from reelwise.sources.files import materialize


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path for local_dir in local_dirs for path in Path(local_dir).glob("*/shuffle_*")
    }


def test_materialize_deletes_shuffle_files_and_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    initial_files = list_shuffle_files(spark)
    original_value = spark.conf.get(config_key)
    materialized_dfs = run_concurrently(
        spark, *[lambda: materialize(spark.range(100).repartition(3))] * 3
    )
    deadline = time.monotonic() + 20
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files(spark) - initial_files
        and spark.conf.get(config_key) == original_value
    )
    assert [df.count() for df in materialized_dfs] == [100] * 3
