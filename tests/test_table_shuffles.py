"""Tests that table writes clean up their shuffle files."""

import time

from reelwise.sources.tables import publish, publish_all
from tests.test_working_space import list_shuffle_files


def test_completed_write_deletes_shuffle_files(spark, tmp_path):
    initial_files = list_shuffle_files(spark)
    df = spark.range(100).repartition(3)
    publish(df, f"{tmp_path}/one")
    publish_all({"rows": df}, f"{tmp_path}/several")
    deadline = time.monotonic() + 20
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_files
