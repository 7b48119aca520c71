"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.files import require_inputs

# Timestamps are timezone-naive and represent UTC. ``rated_at`` is in Unix epoch seconds.
SCHEMAS = {
    "movies": "movie_id long, title string, genres string",
    "ratings": "user_id long, movie_id long, rating double, rated_at long",
    "credits": "movie_id long, actor_id long, actor_name string, billing int",
    "viewings": (
        "view_id long, user_id long, movie_id long, viewed_at timestamp_ntz, seconds_watched int, "
        "received_at timestamp_ntz"
    ),
    "requests": "request_id long, query_text string, requested_at timestamp_ntz",
    "target_users": "user_id long, requested_at timestamp_ntz",
    "searches": "search_id long, user_id long, query_text string, searched_at timestamp_ntz",
    "rating_changes": (
        "change_id long, user_id long, movie_id long, rating double, rated_at long, is_deleted boolean, "
        "received_at timestamp_ntz"
    ),
    "movie_changes": (
        "change_id long, movie_id long, title string, genres string, is_deleted boolean, "
        "changed_at timestamp_ntz"
    ),
    "rating_lines": "line_id long, file_name string, line_no long, line_text string",
    "movie_lines": "line_id long, file_name string, line_no long, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema. Raises ``FileNotFoundError`` if it is missing."""
    path = f"{data_dir}/{name}.parquet"
    require_inputs(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
