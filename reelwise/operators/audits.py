"""Data quality checks that catch problems in the ratings and the catalogue before they reach a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    isnan,
    isnull,
    lit,
    when,
)

from reelwise.functions.scores import is_valid_rating
from reelwise.functions.text import NO_GENRES, has_text
from reelwise.operators.joins import salted_join
from reelwise.operators.popularity import catalogue_counts
from reelwise.operators.titles import distinct_titles


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the number and fraction of rows that fail each check.

    A single scan is aggregated in stages: by distinct row, by user-movie pair and by movie. Each stage adds the
    checks available at its grain, so the catalogue is joined against only one row per movie.
    """
    is_missing = col("rating").isNull() | isnan("rating")
    row_checks = {
        "all_rows": lit(True),
        "null_user": isnull("user_id"),
        "null_movie": isnull("movie_id"),
        "null_time": isnull("rated_at"),
        "missing_rating": is_missing,
        "off_scale": ~is_missing & ~is_valid_rating(),
    }
    pair_counts = (
        ratings.groupBy("user_id", "movie_id", "rating", "rated_at")
        .count()
        .groupBy("user_id", "movie_id")
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in row_checks.items()
            ),
            expr("sum(count - 1) AS repeated_row"),
        )
        .withColumn(
            "repeated_pair",
            expr("if(user_id IS NULL OR movie_id IS NULL, 0, all_rows - 1)"),
        )
    )
    pair_checks = [*row_checks, "repeated_row", "repeated_pair"]
    checks = [*pair_checks, "unknown_movie"]
    return (
        pair_counts.groupBy("movie_id")
        .agg(*(F.sum(name).alias(name) for name in pair_checks))
        .join(movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left")
        .withColumn(
            "unknown_movie",
            expr("if(movie_id IS NOT NULL AND listed IS NULL, all_rows, 0)"),
        )
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in checks))
        .withColumn("total", col("all_rows"))
        .unpivot("total", checks, "check_name", "n_rows")
        .selectExpr("check_name", "n_rows", "try_divide(n_rows, total) AS share")
    )


def audit_catalogue(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per movie and issue that prevents a recommender from looking it up or scoring it."""
    duplicate_titles = (
        distinct_titles(movies)
        .filter("n_movies > 1")
        .selectExpr("title", "movie_id AS first_movie_id")
    )
    checks = {
        "no_title": ~has_text("title"),
        "shadowed_title": col("first_movie_id") < col("movie_id"),
        "no_genres": ~has_text("genres") | (col("genres") == NO_GENRES),
        "never_rated": col("num_ratings") == 0,
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        salted_join(movies, duplicate_titles, "title", "left")
        .join(catalogue_counts(ratings, movies), "movie_id")
        .select(
            "movie_id",
            explode(failed_checks).alias("finding"),
            "title",
            "first_movie_id",
        )
        .withColumn(
            "first_movie_id",
            expr("if(finding = 'shadowed_title', first_movie_id, NULL)"),
        )
    )
