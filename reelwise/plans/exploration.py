"""Exploratory profiling of the catalogue and ratings CSV files, published as report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import profiling
from reelwise.session import run_concurrently
from reelwise.sources.csv_files import load_dataset
from reelwise.sources.files import frees_working_tables, materialize
from reelwise.sources.tables import publish_all


@frees_working_tables
def explore(
    spark: SparkSession, movies_csv: str, ratings_csv: str, output: str
) -> dict[str, DataFrame]:
    """Publish and return a preview of each table, the ``columns`` and ``numeric`` profiles, and the ``report``.

    Counts, moments and summary metrics are computed in a single pass over each table.
    """
    movies, ratings = load_dataset(spark, movies_csv, ratings_csv)
    tables = {"movies": movies, "ratings": ratings}
    profiles = profiling.column_profiles(tables)
    numeric_stats, report = run_concurrently(
        spark,
        lambda: profiling.describe(tables, profiles),
        lambda: materialize(profiling.report(ratings, movies, profiles=profiles)),
    )
    results = {
        "movies_preview": profiling.preview(movies),
        "ratings_preview": profiling.preview(ratings),
        "columns": profiles.select(profiling.COLUMN_INFO),
        "numeric": numeric_stats,
        "report": report,
    }
    return publish_all(results, output)
