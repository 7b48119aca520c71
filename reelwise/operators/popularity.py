"""Rating counts and means, and the popularity charts and recommendations derived from them.

Ratings are partially aggregated per movie before the shuffle, so popular movies do not cause skew.
The catalogue is joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    trunc,
    try_divide,
)

from reelwise.functions.scores import finite_or_null, highest
from reelwise.functions.text import NO_GENRES, genre_labels
from reelwise.functions.times import is_dated, utc_date
from reelwise.operators.joins import repartition_by_row_count, salted_join
from reelwise.operators.ranking import (
    LIST_LENGTH,
    top_n_unseen,
    top_k,
    top_k_per_group,
    with_position,
    with_running_totals,
)
from reelwise.sources.files import count_rows, materialize

# Default chart length, and the minimum number of ratings a movie needs to be ranked by its mean.
CHART_LENGTH = 20
MIN_RATINGS = 500


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Return each movie's row count (``n_rows``) and the count and mean of its finite ratings. Supports streaming."""
    return stats_by_id(ratings.filter("movie_id IS NOT NULL"))


def stats_by_id(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute :func:`movie_stats` plus ``extra_aggs``, keeping the group for a null ``movie_id``."""
    rating = finite_or_null("rating")
    return ratings.groupBy("movie_id").agg(
        count("*").alias("n_rows"),
        count(rating).alias("num_ratings"),
        avg(rating).alias("average_rating"),
        *extra_aggs,
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count rows per movie as ``num_ratings``, regardless of the rating value."""
    return (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(count("*").alias("num_ratings"))
    )


def catalogue_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rating rows per catalogue movie, with 0 for unrated movies."""
    return (
        movies.select("movie_id")
        .join(rating_counts(ratings), "movie_id", "left")
        .fillna(0, "num_ratings")
    )


def filter_by_min_ratings(
    stats: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Keep movies with at least ``min_ratings`` ratings, so that their mean is reliable."""
    return stats.filter(col("num_ratings") >= min_ratings)


def with_movie_details(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres``; both are null for ids missing from the catalogue."""
    return df.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")


def most_rated(stats: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the top ``n`` movies from :func:`movie_stats` by row count."""
    counts = stats.selectExpr("movie_id", "n_rows AS num_ratings")
    return top_k(counts, [desc("num_ratings"), "movie_id"], n)


def top_rated(
    stats: DataFrame, n: int = CHART_LENGTH, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the top ``n`` movies from :func:`movie_stats` by mean rating, among those meeting ``min_ratings``."""
    eligible = filter_by_min_ratings(stats, min_ratings).select(
        "movie_id", "num_ratings", "average_rating"
    )
    return top_k(eligible, [highest("average_rating"), "movie_id"], n)


def charts(
    stats: DataFrame,
    movies: DataFrame,
    n: int = CHART_LENGTH,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Union the ``most_rated`` and ``top_rated`` charts and add titles and genres."""
    by_count = most_rated(stats, n).withColumn("chart", lit("most_rated"))
    by_mean = top_rated(stats, n, min_ratings).withColumn("chart", lit("top_rated"))
    combined = with_movie_details(
        by_count.unionByName(by_mean, allowMissingColumns=True), movies
    )
    return combined.select(
        "chart", "rank", "movie_id", "num_ratings", "average_rating", "title", "genres"
    )


def top_rated_per_genre(
    ratings: DataFrame,
    movies: DataFrame,
    n: int = CHART_LENGTH,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the top ``n`` movies by mean rating in each genre."""
    eligible = (
        filter_by_min_ratings(movie_stats(ratings), min_ratings)
        .join(movies, "movie_id")
        .withColumn("genre", explode(genre_labels()))
    )
    ranked = top_k_per_group(
        eligible, ["genre"], [highest("average_rating"), "movie_id"], n
    )
    return ranked.select(
        "genre", "rank", "movie_id", "title", "num_ratings", "average_rating"
    )


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's movie count, finite rating count, distinct rater count and mean rating."""
    movie_genres = movies.select(
        "movie_id", explode_outer(genre_labels()).alias("genre")
    ).fillna(NO_GENRES)
    rated_pairs = (
        ratings.filter(finite_or_null("rating").isNotNull())
        .select("user_id", "movie_id")
        .dropna()
    )
    genre_raters = salted_join(rated_pairs, movie_genres, "movie_id").select(
        "genre", "user_id"
    )
    user_counts = (
        repartition_by_row_count(genre_raters, count_rows(ratings), "genre", "user_id")
        .distinct()
        .groupBy("genre")
        .agg(count("*").alias("n_users"))
    )
    movie_totals = stats_by_id(ratings, F.sum(finite_or_null("rating")).alias("total"))
    genre_totals = (
        movie_genres.join(movie_totals, "movie_id", "left")
        .groupBy("genre")
        .agg(
            count("*").alias("n_movies"),
            F.sum("num_ratings").alias("num_ratings"),
            try_divide(F.sum("total"), F.sum("num_ratings")).alias("average_rating"),
        )
    )
    combined = genre_totals.join(user_counts, "genre", "left").fillna(
        0, ["num_ratings", "n_users"]
    )
    return combined.select(
        "genre", "n_movies", "num_ratings", "n_users", "average_rating"
    )


def monthly_most_rated(
    ratings: DataFrame, movies: DataFrame, n: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``n`` most rated movies of each UTC month, with their rank in the previous month's chart."""
    counts = (
        ratings.filter(col("movie_id").isNotNull() & is_dated())
        .groupBy(trunc(utc_date(), "month").alias("month_start"), "movie_id")
        .agg(count("*").alias("num_ratings"))
    )
    ranked = top_k_per_group(
        counts, ["month_start"], [desc("num_ratings"), "movie_id"], n
    )
    previous = ranked.selectExpr(
        "add_months(month_start, 1) AS month_start", "movie_id", "rank AS previous_rank"
    )
    return with_movie_details(
        ranked.join(previous, ["month_start", "movie_id"], "left"), movies
    ).select("month_start", "rank", "movie_id", "title", "num_ratings", "previous_rank")


def long_tail(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank all catalogue movies by rating count, with the cumulative share of ratings at each rank."""
    counts = materialize(catalogue_counts(ratings, movies))
    running_totals = {"rank": lit(1), "so_far": col("num_ratings")}
    cumulative_share = try_divide("so_far", counts.agg(F.sum("num_ratings")).scalar())
    return with_running_totals(
        counts, [desc("num_ratings"), "movie_id"], running_totals
    ).select(
        "movie_id", "num_ratings", "rank", cumulative_share.alias("cumulative_share")
    )


def popular_unrated(
    users: DataFrame, ratings: DataFrame, movies: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """For each user, return the ``n`` most rated catalogue movies for which they have no row in ``ratings``."""
    ranking = with_position(
        catalogue_counts(ratings, movies), [desc("num_ratings"), "movie_id"]
    )
    recommendations = top_n_unseen(
        users.select("user_id").dropna().distinct(), ranking, ratings, n
    )
    return recommendations.select("user_id", "rank", "movie_id", "num_ratings")
