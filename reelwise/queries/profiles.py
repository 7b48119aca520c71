"""Data profiling and quality audits for the movies and ratings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import audits, profiling, sketches
from reelwise.sources.inputs import read_table, read_tables


def _read_movies_and_ratings(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ("movies", "ratings")}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the movies and ratings tables."""
    return profiling.profile_tables(
        _read_movies_and_ratings(spark, data_dir), profiling.shape
    )


TABLE_SHAPE_SQL = """
SELECT 'movies' AS table_name, count(*) AS n_rows, 3 AS n_columns FROM movies
UNION ALL SELECT 'ratings', count(*), 4 FROM ratings"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the movies and ratings tables, in ascending id order."""
    return profiling.profile_tables(
        _read_movies_and_ratings(spark, data_dir), profiling.preview
    )


HEAD_ROWS_SQL = """
(SELECT 'movies' AS table_name, * FROM movies ORDER BY ALL LIMIT 5)
UNION ALL BY NAME (SELECT 'ratings' AS table_name, * FROM ratings ORDER BY ALL LIMIT 5)"""


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and count of non-null, non-NaN values, with its table's shape."""
    return profiling.profile_tables(
        _read_movies_and_ratings(spark, data_dir), profiling.column_info
    )


COLUMN_INFO_SQL = """
SELECT 'movies' AS table_name, unnest(['movie_id', 'title', 'genres']) AS column_name, unnest([1, 2, 3]) AS position,
       unnest(['bigint', 'string', 'string']) AS data_type,
       unnest([count(movie_id), count(title), count(genres)]) AS non_null, count(*) AS n_rows, 3 AS n_columns
FROM movies
UNION ALL
SELECT 'ratings', unnest(['user_id', 'movie_id', 'rating', 'rated_at']), unnest([1, 2, 3, 4]),
       unnest(['bigint', 'bigint', 'double', 'bigint']),
       unnest([count(user_id), count(movie_id), count(*) FILTER (NOT isnan(rating)), count(rated_at)]), count(*), 4
FROM ratings"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.describe(_read_movies_and_ratings(spark, data_dir))


DESCRIBE_NUMERIC_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT {column}::DOUBLE AS x FROM {table}) WHERE isfinite(x)"""
    for table, columns in {
        "movies": ["movie_id"],
        "ratings": ["user_id", "movie_id", "rating", "rated_at"],
    }.items()
    for column in columns
)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and distinct counts of each numeric column in a single pass per table."""
    return profiling.profile_tables(
        _read_movies_and_ratings(spark, data_dir), sketches.approx_describe
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall."""
    return sketches.approx_distinct_raters(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users in the ratings and movies in the catalogue."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return profiling.distinct_count(ratings, "user_id").union(
        profiling.distinct_count(movies, "movie_id")
    )


DISTINCT_COUNTS_SQL = """
SELECT 'user_id' AS column_name, count(DISTINCT user_id) AS n_distinct FROM ratings
UNION ALL SELECT 'movie_id', count(DISTINCT movie_id) FROM movies"""


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all finite ratings."""
    return profiling.mean_rating(read_table(spark, data_dir, "ratings"))


GLOBAL_MEAN_RATING_SQL = (
    "SELECT avg(rating) AS average_rating FROM ratings WHERE isfinite(rating)"
)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value, in ascending order of rating."""
    return profiling.rating_distribution(
        read_table(spark, data_dir, "ratings")
    ).orderBy("rating")


RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS num_ratings FROM ratings WHERE isfinite(rating) GROUP BY ALL"


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the user, movie and rating counts and the mean rating."""
    return profiling.summary(*read_tables(spark, data_dir, "ratings", "movies"))


DATASET_SUMMARY_SQL = """
SELECT count(DISTINCT user_id) AS num_users, (SELECT count(*) FROM movies) AS num_movies,
       count(*) AS total_ratings, avg(rating) FILTER (isfinite(rating)) AS average_rating
FROM ratings"""


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating rows that are duplicates or have missing values, out-of-range ratings or unknown movie ids."""
    return audits.audit_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


RATINGS_QUALITY_AUDIT_SQL = """
WITH paired AS (SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
checks(check_name, n_rows) AS (
    SELECT 'all_rows', count(*) FROM ratings
    UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
    UNION ALL SELECT 'missing_rating', count(*) FROM ratings WHERE rating IS NULL OR isnan(rating)
    UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE NOT isnan(rating) AND rating NOT BETWEEN 0.5 AND 5
    UNION ALL SELECT 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM paired)) FROM paired)
SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS share FROM checks"""


def catalogue_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with no title, no genres, no ratings, or the same title as a movie with a lower id."""
    return audits.audit_catalogue(*read_tables(spark, data_dir, "movies", "ratings"))


CATALOGUE_QUALITY_AUDIT_SQL = """
SELECT movie_id, 'shadowed_title' AS finding, title, min(movie_id) OVER (PARTITION BY title) AS first_movie_id
FROM movies WHERE title <> '' QUALIFY first_movie_id < movie_id
UNION ALL SELECT movie_id, 'no_title', title, NULL FROM movies WHERE coalesce(title, '') = ''
UNION ALL SELECT movie_id, 'no_genres', title, NULL FROM movies WHERE coalesce(genres, '') IN ('', '(no genres listed)')
UNION ALL SELECT movie_id, 'never_rated', title, NULL FROM movies ANTI JOIN ratings USING (movie_id)"""
