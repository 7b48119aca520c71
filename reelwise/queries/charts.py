"""Popularity statistics, rankings and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.functions.text import format_display_line
from reelwise.operators import popularity, sketches
from reelwise.queries.sql_parts import GENRE_LABELS_CTE, STATS_CTE, rank
from reelwise.sources.inputs import read_table, read_tables


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows for each rated movie."""
    return popularity.rating_counts(read_table(spark, data_dir, "ratings"))


MOVIE_RATING_COUNTS_SQL = (
    f"WITH {STATS_CTE} SELECT movie_id, n_rows AS num_ratings FROM stats"
)


def attach_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join title and genres onto the rating counts; both are null for ids missing from the catalogue."""
    return popularity.with_movie_details(
        movie_rating_counts(spark, data_dir), read_table(spark, data_dir, "movies")
    )


ATTACH_MOVIE_DETAILS_SQL = f"""WITH {STATS_CTE}
SELECT movie_id, n_rows AS num_ratings, title, genres FROM stats LEFT JOIN movies USING (movie_id)"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's counts, mean rating, details and a flag for meeting the top-rated minimum support."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    stats = popularity.movie_stats(ratings).withColumn(
        "has_support", col("num_ratings") >= popularity.MIN_RATINGS
    )
    return popularity.with_movie_details(stats, movies)


MOVIE_RATING_STATS_SQL = f"""WITH {STATS_CTE}
SELECT stats.*, num_ratings >= 500 AS has_support, title, genres FROM stats LEFT JOIN movies USING (movie_id)"""


def min_support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts and mean rating for movies with at least 500 ratings."""
    return popularity.filter_by_min_ratings(
        popularity.movie_stats(read_table(spark, data_dir, "ratings"))
    )


MIN_SUPPORT_FILTER_SQL = f"WITH {STATS_CTE} FROM stats WHERE num_ratings >= 500"


def global_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated movie ids, using only the ratings table."""
    return popularity.most_rated(
        popularity.movie_stats(read_table(spark, data_dir, "ratings"))
    )


GLOBAL_TOP_K_SQL = f"""WITH {STATS_CTE}
SELECT movie_id, num_ratings, rank FROM charts WHERE chart = 'most_rated' AND rank <= 20"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated movies with their details, ordered by rank."""
    return popularity.with_movie_details(
        global_top_k(spark, data_dir), read_table(spark, data_dir, "movies")
    ).orderBy("rank")


MOST_RATED_MOVIES_SQL = f"FROM ({GLOBAL_TOP_K_SQL}) LEFT JOIN movies USING (movie_id)"


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest rated movies with at least 500 ratings, ordered by rank."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return popularity.with_movie_details(
        popularity.top_rated(popularity.movie_stats(ratings)), movies
    ).orderBy("rank")


TOP_RATED_MOVIES_SQL = f"""WITH {STATS_CTE}
SELECT movie_id, num_ratings, average_rating, rank, title, genres
FROM charts LEFT JOIN movies USING (movie_id) WHERE chart = 'top_rated' AND rank <= 20"""


def format_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a display label for each rated movie, with its mean rating rounded to two decimals."""
    label = format_display_line("title", "average_rating", "Average Rating", 2)
    return movie_rating_stats(spark, data_dir).select("movie_id", label.alias("label"))


FORMAT_SCORES_SQL = f"""WITH {STATS_CTE}
SELECT movie_id,
       '- ' || nullif(title, '') || ' (Average Rating: ' || average_rating::VARCHAR::DECIMAL(18, 2) || ')' AS label
FROM stats LEFT JOIN movies USING (movie_id)"""


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (movies with at least 0.5% of all rating rows) without counting every movie."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "ratings"))


APPROX_MOST_RATED_SQL = f"""WITH {STATS_CTE}
SELECT movie_id, n_rows AS num_ratings FROM stats QUALIFY 200 * n_rows >= sum(n_rows) OVER ()"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, rating count, distinct user count and mean rating for each genre."""
    return popularity.genre_stats(*read_tables(spark, data_dir, "ratings", "movies"))


GENRE_RATING_STATS_SQL = f"""WITH {GENRE_LABELS_CTE}
SELECT coalesce(genre, '(no genres listed)') AS genre, count(DISTINCT movie_id) AS n_movies,
       count(rating) AS num_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS average_rating
FROM movies LEFT JOIN movie_labels USING (movie_id) LEFT JOIN (FROM ratings WHERE isfinite(rating)) USING (movie_id)
GROUP BY ALL"""


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest rated movies per genre, among those with at least 500 ratings."""
    return popularity.top_rated_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


TOP_RATED_PER_GENRE_SQL = f"""WITH {STATS_CTE}, {GENRE_LABELS_CTE}
SELECT genre, {rank("genre", "average_rating")}, movie_id, title, num_ratings, average_rating
FROM stats JOIN movie_labels USING (movie_id) JOIN movies USING (movie_id)
WHERE num_ratings >= 500 QUALIFY rank <= 20"""


def monthly_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated movies per month, with each movie's rank in the previous month."""
    return popularity.monthly_most_rated(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


MONTHLY_MOST_RATED_SQL = f"""
WITH counts AS (
    SELECT date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month_start, movie_id,
           count(*) AS num_ratings
    FROM ratings WHERE movie_id IS NOT NULL AND rated_at BETWEEN 1 AND 253402300799 GROUP BY ALL),
monthly AS (SELECT *, {rank("month_start", "num_ratings")} FROM counts QUALIFY rank <= 20)
SELECT m.month_start, m.rank, m.movie_id, title, m.num_ratings, p.rank AS previous_rank
FROM monthly m LEFT JOIN movies USING (movie_id)
LEFT JOIN monthly p ON p.movie_id = m.movie_id AND p.month_start + INTERVAL 1 MONTH = m.month_start"""


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all catalogue movies by rating count, with the cumulative share of ratings."""
    return popularity.long_tail(*read_tables(spark, data_dir, "ratings", "movies"))


POPULARITY_LONG_TAIL_SQL = f"""WITH {STATS_CTE},
counts AS (SELECT movie_id, coalesce(n_rows, 0) AS num_ratings FROM movies LEFT JOIN stats USING (movie_id))
SELECT *, row_number() OVER w AS rank, sum(num_ratings) OVER w / nullif(sum(num_ratings) OVER (), 0) AS cumulative_share
FROM counts WINDOW w AS (ORDER BY num_ratings DESC, movie_id)"""


def popular_unrated_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most rated movies that each user has not rated."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return popularity.popular_unrated(ratings, ratings, movies)


POPULAR_UNRATED_PER_USER_SQL = f"""
SELECT user_id, {rank("user_id", "num_ratings")}, movie_id, num_ratings
FROM (SELECT user_id, movie_id, num_ratings
      FROM (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL), ({POPULARITY_LONG_TAIL_SQL}))
ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 10"""
