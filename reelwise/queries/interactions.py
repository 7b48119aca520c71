"""Model input, train/test splits, likes, user histories and candidate generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import ratings, titles
from reelwise.queries.sql_parts import LIKES_CTE, SPLIT_CTE, unrated_candidates_cte
from reelwise.sources.files import materialize, output_folder
from reelwise.sources.inputs import read_table, read_tables
from reelwise.sources.tables import publish, publish_all


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select user, movie and rating, dropping rows where any of them is missing."""
    return ratings.select_interactions(read_table(spark, data_dir, "ratings"))


LOAD_INTERACTIONS_SQL = """
SELECT user_id, movie_id, rating FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)"""


def current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest in-range rating for each user-movie pair, which is the input to every model."""
    return publish(
        ratings.current_ratings(read_table(spark, data_dir, "ratings")),
        output_folder(spark, output),
    )


CURRENT_RATINGS_SQL = f"WITH {SPLIT_CTE} SELECT user_id, movie_id, rating FROM current"


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a deterministic 80/20 split of the current ratings as ``train`` and ``test``."""
    split = materialize(
        ratings.hash_split(
            ratings.current_ratings(read_table(spark, data_dir, "ratings"))
        )
    )
    datasets = {
        "train": split.filter("NOT is_test").drop("is_test"),
        "test": split.filter("is_test").drop("is_test"),
    }
    publish_all(datasets, output_folder(spark, output))
    return split


TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTE} FROM current"


def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings with exactly 20% of rows, rounded up, flagged as the test set."""
    return ratings.exact_size_split(
        ratings.current_ratings(read_table(spark, data_dir, "ratings"))
    )


def movie_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-movie pairs with a rating of at least 4."""
    return ratings.likes(read_table(spark, data_dir, "ratings"))


MOVIE_LIKERS_SQL = f"WITH {LIKES_CTE} FROM likes"


def proxy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each liked movie's proxy user (the lowest user id that liked it) and like count."""
    return ratings.proxy_users(read_table(spark, data_dir, "ratings"))


PROXY_USERS_SQL = f"""WITH {LIKES_CTE}
SELECT movie_id, min(user_id) AS user_id, count(*) AS n_likers FROM likes GROUP BY movie_id"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user histories in long format: one row per distinct user-movie pair in the ratings."""
    return ratings.rated_pairs(read_table(spark, data_dir, "ratings"))


USER_HISTORY_SQL = "SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their rated movies and mean rating."""
    return ratings.user_histories(*read_tables(spark, data_dir, "ratings", "movies"))


USER_HISTORIES_SQL = """
SELECT user_id, count(*) AS n_rows, list_sort(list_distinct(list(r.movie_id))) AS movie_ids,
       (SELECT count(*) FROM movies) - count(DISTINCT m.movie_id) AS n_unrated,
       avg(rating) FILTER (isfinite(rating)) AS average_rating
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE user_id IS NOT NULL GROUP BY user_id"""


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each target user with every catalogue movie they have not rated."""
    return ratings.unrated_candidates(
        *read_tables(spark, data_dir, "target_users", "movies", "ratings")
    )


UNRATED_CANDIDATES_SQL = (
    f"WITH {unrated_candidates_cte('target_users')} FROM candidates"
)


def catalog_except_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue movies that no target user has rated."""
    return ratings.unrated_movies(
        *read_tables(spark, data_dir, "target_users", "movies", "ratings")
    )


CATALOG_EXCEPT_RATED_SQL = """
SELECT movie_id FROM movies EXCEPT SELECT movie_id FROM ratings SEMI JOIN target_users USING (user_id)"""


def _ratings_as_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").selectExpr(
        "user_id", "movie_id", "rating AS estimate"
    )


def valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop user-movie pairs with a null or NaN score, using the ratings as scores."""
    return titles.valid_predictions(_ratings_as_scores(spark, data_dir))


VALID_PREDICTIONS_SQL = (
    "SELECT user_id, movie_id, rating AS estimate FROM ratings WHERE NOT isnan(rating)"
)


def top_n_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 highest scoring movies with titles, using the ratings as scores."""
    return titles.top_titles_per_user(
        _ratings_as_scores(spark, data_dir), read_table(spark, data_dir, "movies")
    )


TOP_N_PER_USER_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY estimate DESC, movie_id)::INT AS rank,
       movie_id, title, estimate
FROM ({VALID_PREDICTIONS_SQL}) JOIN movies USING (movie_id)
WHERE user_id IS NOT NULL AND title <> '' QUALIFY rank <= 10"""
