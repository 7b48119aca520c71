"""Resolve title queries to seed movies, then look up similar movies or a proxy user who liked the seed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from reelwise.functions.scores import LIKE_RATING, is_like
from reelwise.operators.cast import CastModel
from reelwise.operators.content import GenreModel
from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import LIST_LENGTH
from reelwise.operators.ratings import filter_to_catalogue, rated_pairs
from reelwise.operators.titles import match_titles, join_titles_or_drop, with_titles
from reelwise.sources.files import count_rows, counted, materialize


def resolve_seed_movies(
    requests: DataFrame, movies: DataFrame, titles: DataFrame | None = None
) -> DataFrame:
    """Match each request to a movie, returning ``(request_id, query_text, seed_id)`` with a null seed if unmatched."""
    matched = match_titles(
        requests.select("request_id", "query_text"), movies, titles=titles
    )
    return materialize(
        matched.selectExpr("request_id", "query_text", "movie_id AS seed_id")
    )


def similar_in_genre(
    seeds: DataFrame, model: GenreModel, movies: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the movies most similar in genre to each request's seed. Untitled movies are dropped, leaving rank gaps."""
    return _join_lists_to_requests(
        seeds, join_titles_or_drop(model.similar_movies(seeds, n), movies)
    )


def similar_in_genre_and_cast(
    seeds: DataFrame, model: CastModel, movies: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the movies most similar in genre and cast to each request's seed, including untitled movies."""
    return _join_lists_to_requests(
        seeds, with_titles(model.similar_movies(seeds, n), movies)
    )


def _join_lists_to_requests(seeds: DataFrame, similar_movies: DataFrame) -> DataFrame:
    return salted_join(seeds, materialize(similar_movies), "seed_id").selectExpr(
        "request_id",
        "rank",
        "seed_id",
        "movie_id",
        "title",
        "similarity AS similarity_score",
    )


def _proxy_users_for_movies(
    ratings: DataFrame, movies: DataFrame, min_rating: float
) -> DataFrame:
    """Return ``(seed_id, user_id)`` with the lowest user id that liked each of the given movies."""
    liked = filter_to_catalogue(
        ratings.filter(is_like(min_rating=min_rating)).filter("user_id IS NOT NULL"),
        movies,
    )
    return materialize(
        liked.groupBy(col("movie_id").alias("seed_id")).agg(
            F.min("user_id").alias("user_id")
        )
    )


def _with_request_status(seeds: DataFrame, proxy_users: DataFrame) -> DataFrame:
    status = (
        when(isnull("seed_id"), "title_not_found")
        .when(isnull("user_id"), "no_high_rater")
        .when(col("has_rated_all"), "no_predictions")
        .otherwise("ok")
    )
    joined = salted_join(seeds, proxy_users, "seed_id", "left")
    return joined.select("request_id", "seed_id", "user_id", status.alias("status"))


@dataclass(frozen=True)
class ProxyUserIndex:
    """The proxy user for each movie, and the movies those users have rated."""

    stand_ins: DataFrame  # seed_id, user_id, has_rated_all
    rated: DataFrame  # user_id, movie_id

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        movies: DataFrame,
        seeds: DataFrame | None = None,
        min_rating: float = LIKE_RATING,
    ) -> ProxyUserIndex:
        """Build and materialize the index for the given seeds, or for the whole catalogue."""
        proxy_users = _proxy_users_for_movies(
            ratings,
            movies if seeds is None else seeds.selectExpr("seed_id AS movie_id"),
            min_rating,
        )
        rated = materialize(rated_pairs(ratings, proxy_users))
        rated_counts = filter_to_catalogue(rated, movies).groupBy("user_id").count()
        columns = "seed_id", "user_id", f"count = {count_rows(movies)} AS has_rated_all"
        return cls(
            materialize(
                salted_join(proxy_users, rated_counts, "user_id").selectExpr(*columns)
            ),
            rated,
        )

    def for_seeds(self, seeds: DataFrame) -> DataFrame:
        """Look up proxy users for the output of :func:`resolve_seed_movies`, with the same result as :func:`stand_ins`."""
        return counted(_with_request_status(seeds, self.stand_ins))


def resolve_proxy_users(
    requests: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Resolve proxy users like :func:`stand_ins`, but leave the ``no_predictions`` check to the caller."""
    seeds = resolve_seed_movies(requests, movies)
    proxy_users = _proxy_users_for_movies(
        ratings, seeds.selectExpr("seed_id AS movie_id"), LIKE_RATING
    )
    return counted(
        _with_request_status(seeds, proxy_users.withColumn("has_rated_all", lit(False)))
    )


def stand_ins(
    requests: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    min_rating: float = LIKE_RATING,
) -> DataFrame:
    """Resolve each request to a seed movie and proxy user, returning ``(request_id, seed_id, user_id, status)``.

    The status is ``title_not_found``, ``no_high_rater``, ``no_predictions`` (the proxy user has rated the whole
    catalogue) or ``ok``.
    """
    seeds = resolve_seed_movies(requests, movies)
    return ProxyUserIndex.of(ratings, movies, seeds, min_rating).for_seeds(seeds)
