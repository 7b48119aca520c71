"""Transform raw ratings into model input, train/test splits, likes and user histories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from reelwise.functions.scores import (
    LIKE_RATING,
    SEED,
    TEST_PERCENT,
    finite_or_null,
    is_held_out,
    is_like,
    is_valid_rating,
)
from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import with_position
from reelwise.operators.tiles import tile_grid
from reelwise.sources.files import count_rows, materialize

USER_MOVIE_KEYS = ["user_id", "movie_id"]

CANDIDATE_BLOCK_ROWS = (1024, 8192)


def select_interactions(ratings: DataFrame) -> DataFrame:
    """Select user, movie and rating, dropping rows with nulls. Duplicates and out-of-range ratings are kept."""
    return ratings.select(*USER_MOVIE_KEYS, "rating").dropna()


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest valid rating and timestamp. Null timestamps sort oldest; the higher rating wins ties."""
    return (
        ratings.dropna(subset=USER_MOVIE_KEYS)
        .filter(is_valid_rating())
        .groupBy(*USER_MOVIE_KEYS)
        .agg(F.max(struct("rated_at", "rating")).alias("latest"))
        .select(*USER_MOVIE_KEYS, "latest.rating", "latest.rated_at")
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the deduplicated model input: one ``(user_id, movie_id, rating)`` row per pair."""
    return latest_ratings(ratings).drop("rated_at")


def hash_split(
    pairs: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Flag approximately ``test_percent`` of the pairs as ``is_test`` by hashing their user and movie ids."""
    return pairs.withColumn(
        "is_test", is_held_out(*USER_MOVIE_KEYS, test_percent=test_percent, seed=seed)
    )


def materialize_split(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize a DataFrame with an ``is_test`` flag and return its training and test sets."""
    materialized = materialize(split)
    return materialized.filter("NOT is_test").drop("is_test"), materialized.filter(
        "is_test"
    ).drop("is_test")


def split_train_test(
    ratings: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Reduce raw ratings to current ratings and split them into training and test sets."""
    return materialize_split(hash_split(current_ratings(ratings), test_percent, seed))


def exact_size_split(
    pairs: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Flag exactly ``test_percent`` of the distinct pairs, rounded up, as ``is_test``.

    The pairs with the lowest hashes are held out. A histogram over 4,096 hash buckets locates the bucket
    containing the cutoff, so only that bucket has to be sorted.
    """
    pair_hash = xxhash64(lit(seed), *USER_MOVIE_KEYS)
    bucketed = materialize(pairs).withColumn("_slot", shiftrightunsigned(pair_hash, 52))
    histogram = sorted(bucketed.groupBy("_slot").count().collect())
    n_remaining = -(-sum(size for _, size in histogram) * test_percent // 100)
    cutoff_bucket = 0
    for cutoff_bucket, size in histogram:
        if n_remaining <= size:
            break
        n_remaining -= size
    other_rows = bucketed.filter(f"_slot <> {cutoff_bucket}").selectExpr(
        *pairs.columns, f"_slot < {cutoff_bucket} AS is_test"
    )
    cutoff_rows = with_position(
        bucketed.filter(f"_slot = {cutoff_bucket}"), [pair_hash, *USER_MOVIE_KEYS]
    )
    return other_rows.unionByName(
        cutoff_rows.selectExpr(*pairs.columns, f"position <= {n_remaining} AS is_test")
    )


@dataclass(frozen=True)
class Split:
    """Train/test split settings. The test set size is approximate (hash-based) unless ``exact_size`` is set."""

    test_percent: int = TEST_PERCENT
    seed: int = SEED
    exact_size: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.test_percent <= 100:
            raise ValueError("The test share must lie between 0 and 100 percent")

    def apply(self, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Reduce raw ratings to current ratings and split them into training and test sets."""
        split_fn = exact_size_split if self.exact_size else hash_split
        return materialize_split(
            split_fn(current_ratings(ratings), self.test_percent, self.seed)
        )


def rated_pairs(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Return the distinct user-movie pairs with any rating row, valid or not, optionally filtered to ``users``."""
    pairs = ratings.select(*USER_MOVIE_KEYS).dropna()
    if users is not None:
        pairs = salted_join(pairs, users.select("user_id"), "user_id", "left_semi")
    return pairs.distinct()


def likes(ratings: DataFrame, min_rating: float = LIKE_RATING) -> DataFrame:
    """Return the distinct pairs with any rating of at least ``min_rating``, even if a later rating is lower."""
    return rated_pairs(ratings.filter(is_like(min_rating=min_rating)))


def proxy_users(ratings: DataFrame, min_rating: float = LIKE_RATING) -> DataFrame:
    """Return each liked movie's proxy user (the lowest ``user_id`` that liked it) and its number of likers."""
    return (
        likes(ratings, min_rating)
        .groupBy("movie_id")
        .agg(F.min("user_id").alias("user_id"), count("*").alias("n_likers"))
    )


def watched_pairs(viewings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count distinct plays as ``n_plays`` for each pair of non-null user and catalogue movie."""
    plays = (
        viewings.dropna(subset=USER_MOVIE_KEYS)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(count_distinct("view_id").alias("n_plays"))
    )
    return filter_to_catalogue(plays, movies)


def filter_to_catalogue(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep only the rows whose movie is in the catalogue."""
    return salted_join(df, movies.select("movie_id"), "movie_id", "left_semi").select(
        *df.columns
    )


def most_rated_movie_per_user(pairs: DataFrame) -> DataFrame:
    """Return ``(user_id, anchor_id)``, where the anchor is the user's movie with the most raters overall."""
    rater_counts = materialize(pairs.groupBy("movie_id").count())
    pairs_with_counts = salted_join(
        pairs.select(*USER_MOVIE_KEYS), rater_counts, "movie_id"
    )
    return pairs_with_counts.groupBy("user_id").agg(
        expr("max(struct(count, movie_id)).movie_id AS anchor_id")
    )


def user_histories(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per user with their sorted rated movie ids, mean rating and number of unrated movies.

    Rows are pre-aggregated to distinct pairs, so a user's task input is bounded by the size of the output list.
    The recommenders do not depend on these lists; they exclude rated movies with anti joins.
    """
    rating = finite_or_null("rating")
    pairs = (
        ratings.filter("user_id IS NOT NULL")
        .groupBy(*USER_MOVIE_KEYS)
        .agg(
            count("*").alias("n_rows"),
            count(rating).alias("n_rated"),
            F.sum(rating).alias("total"),
        )
    )
    return (
        salted_join(
            pairs, movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left"
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sort_array(collect_list("movie_id")).alias("movie_ids"),
            (movies.count() - count("listed")).alias("n_unrated"),
            try_divide(F.sum("total"), F.sum("n_rated")).alias("average_rating"),
        )
    )


def cross_join_catalogue(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Cross join the distinct users of a batch with the catalogue, for results that need the full product.

    The output size is necessarily batch x catalogue. The join is tiled, so no task produces more than a
    few million rows and neither side has to fit in memory.
    """
    id_dfs = users.select("user_id").dropna().distinct(), movies.select("movie_id")
    tiled_users, tiled_movies = tile_grid(
        *id_dfs, CANDIDATE_BLOCK_ROWS, (count_rows(users), count_rows(movies))
    )
    return (
        tiled_users.hint("shuffle_hash")
        .join(tiled_movies, "_tile")
        .select(*USER_MOVIE_KEYS)
    )


def unrated_candidates(
    users: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Pair each user in a batch with every catalogue movie for which they have no rating row."""
    return cross_join_catalogue(users, movies).join(
        rated_pairs(ratings, users), USER_MOVIE_KEYS, "left_anti"
    )


def unrated_movies(
    users: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the catalogue movie ids that none of ``users`` has rated, for a single user or a group."""
    return movies.select("movie_id").subtract(
        rated_pairs(ratings, users).select("movie_id").distinct()
    )
