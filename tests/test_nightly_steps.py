"""Tests that a nightly rebuild step retains only its output table."""

from reelwise.plans import nightly
from reelwise.sources.files import exists, materialize


def test_completed_step_deletes_intermediate_tables(spark, tmp_path):
    intermediate_files = []

    def step():
        intermediate_df = materialize(spark.range(5))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    (output_df,) = nightly._VersionBuild(spark, str(tmp_path)).in_turn(numbers=step)
    assert (
        output_df.count() == 5
        and intermediate_files
        and not any(exists(spark, path) for path in intermediate_files)
    )
