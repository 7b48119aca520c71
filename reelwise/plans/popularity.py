"""Batch job that builds popularity charts from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelwise.operators import profiling
from reelwise.operators.popularity import CHART_LENGTH, MIN_RATINGS, charts, stats_by_id
from reelwise.session import run_concurrently
from reelwise.sources.csv_files import read_movies, read_ratings
from reelwise.sources.files import frees_working_tables, materialize, require_inputs
from reelwise.sources.tables import publish_all


@frees_working_tables
def publish_charts(
    spark: SparkSession,
    movies_csv: str,
    ratings_csv: str,
    output: str,
    n: int = CHART_LENGTH,
    min_ratings: int = MIN_RATINGS,
) -> dict[str, DataFrame]:
    """Publish and return the input ``shapes`` and the most-rated and top-rated ``charts``."""
    require_inputs(spark, movies_csv, ratings_csv)
    ratings = read_ratings(spark, ratings_csv)
    # Ratings are parsed once and never materialized. Counting the other columns makes the reader validate them too.
    totals = stats_by_id(
        ratings, count("user_id").alias("n_users"), count("rated_at").alias("n_times")
    )
    movies, stats = run_concurrently(
        spark,
        lambda: materialize(read_movies(spark, movies_csv)),
        lambda: materialize(totals),
    )
    ratings_shape = stats.selectExpr(
        "'ratings'", "coalesce(sum(n_rows), 0)", str(len(ratings.columns))
    )
    results = {
        "shapes": profiling.profile_tables({"movies": movies}, profiling.shape).union(
            ratings_shape
        ),
        "charts": charts(stats.filter("movie_id IS NOT NULL"), movies, n, min_ratings),
    }
    return publish_all(results, output)
