"""Queries for CSV ingestion, change feed upserts and the nightly rebuild."""

from __future__ import annotations

from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.changes import with_outcome
from reelwise.plans import loading, nightly
from reelwise.plans.maintenance import CatalogueStore, RatingStore, delivery_name
from reelwise.queries.sql_parts import (
    MERGED_MOVIES_CTE,
    MERGED_RATINGS_CTE,
    RATING_RECORDS_CTE,
)
from reelwise.sources.files import output_folder
from reelwise.sources.inputs import read_table, read_tables


def load_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new ratings files, quarantining malformed lines and files."""
    return loading.load_ratings(
        read_table(spark, data_dir, "rating_lines"), output_folder(spark, output)
    )


LOAD_RATINGS_CSV_SQL = f"""WITH {RATING_RECORDS_CTE}
SELECT line_id, user_id, movie_id, rating, rated_at FROM rating_records WHERE loads"""


def load_movies_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new catalogue files, quarantining malformed lines and duplicate ids."""
    return loading.load_movies(
        read_table(spark, data_dir, "movie_lines"), output_folder(spark, output)
    )


_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

LOAD_MOVIES_CSV_SQL = f"""
WITH records AS (
    SELECT line_id, [regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 1),
                     regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 2),
                     regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', 3)] AS raw
    FROM movie_lines
    QUALIFY bool_or(line_no = 1 AND line_text = 'movieId,title,genres') OVER (PARTITION BY file_name)),
unquoted AS (
    SELECT line_id, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN raw] AS f
    FROM records)
SELECT try_cast(f[1] AS BIGINT) AS movie_id, f[2] AS title, f[3] AS genres, line_id FROM unquoted
WHERE regexp_full_match(f[1], '-?[0-9]+') AND movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id) = 1"""


def upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the store with the current ratings, merge the change feed, and return the resulting ratings."""
    ratings, changes = read_tables(spark, data_dir, "ratings", "rating_changes")
    store = RatingStore(spark, output_folder(spark, output))
    store.start_from(ratings)
    store.merge(changes, delivery_name(changes))
    return store.ratings()


UPSERT_RATINGS_SQL = f"WITH {MERGED_RATINGS_CTE} FROM merged_ratings"


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the store with the catalogue, merge the change feed, and return each movie with its merge outcome."""
    movies, changes = read_tables(spark, data_dir, "movies", "movie_changes")
    store = CatalogueStore(spark, output_folder(spark, output))
    store.start_from(movies)
    store.merge(changes, delivery_name(changes))
    return with_outcome(store.movies(), movies)


UPSERT_CATALOGUE_SQL = f"""WITH {MERGED_MOVIES_CTE}
SELECT m.*, CASE WHEN old.movie_id IS NULL THEN 'inserted'
                 WHEN m.title IS DISTINCT FROM old.title OR m.genres IS DISTINCT FROM old.genres THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM merged_movies m LEFT JOIN movies old ON old.movie_id = m.movie_id"""


def nightly_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Load, merge, retrain and publish all outputs under one version, which defaults to the current UTC date."""
    table_names = [field.name for field in fields(nightly.NightlyInputs)]
    inputs = nightly.NightlyInputs(*read_tables(spark, data_dir, *table_names))
    return nightly.rebuild(
        inputs,
        output_folder(spark, output),
        version or datetime.now(UTC).date().isoformat(),
    )
