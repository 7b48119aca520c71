"""User-based and item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import item_neighbors, like_minded, sittings
from reelwise.operators.ratings import (
    cross_join_catalogue,
    current_ratings,
    split_train_test,
)
from reelwise.operators.requests import stand_ins
from reelwise.operators.titles import valid_predictions
from reelwise.operators.user_neighbors import NeighborModel, similar_users
from reelwise.plans import answers, collaborative, saved_neighbors
from reelwise.queries.sql_parts import (
    LIKES_CTE,
    SIMILAR_LISTS_CTE,
    SPLIT_CTE,
    PROXY_USERS_CTE,
    rank,
    tfidf_cte,
    unrated_candidates_cte,
    user_neighbors_cte,
)
from reelwise.session import run_concurrently
from reelwise.sources.files import output_folder
from reelwise.sources.inputs import read_table, read_tables
from reelwise.sources.tables import publish

_TARGET_PAIRS = "pairs AS (SELECT DISTINCT user_id, movie_id FROM target_users, movies)"


def _movie_cosines_sql(ratings: str) -> str:
    return f"""
movie_cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id,
           sum(a.rating * b.rating) / sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)) AS similarity,
           count(*) AS support
    FROM {ratings} a JOIN {ratings} b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL)"""


def user_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between each target user and every user with a co-rated movie in the training set."""
    users, ratings = read_tables(spark, data_dir, "target_users", "ratings")
    return similar_users(users, split_train_test(ratings)[0])


USER_COSINE_SIMILARITY_SQL = f"""WITH {SPLIT_CTE},
pairs AS (SELECT user_id, NULL::BIGINT AS movie_id FROM target_users), {user_neighbors_cte("pairs")}
FROM user_cosines WHERE user_id <> neighbor_id"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each target user's rating of every catalogue movie from the 40 most similar users who rated it."""
    users, ratings, movies = read_tables(
        spark, data_dir, "target_users", "ratings", "movies"
    )
    model = NeighborModel.fit(split_train_test(ratings)[0])
    return valid_predictions(model.predict(cross_join_catalogue(users, movies)))


PREDICT_RATINGS_SQL = f"""WITH {SPLIT_CTE}, {_TARGET_PAIRS}, {user_neighbors_cte("pairs")}
SELECT *, actual_k = 0 AS was_impossible FROM estimates WHERE estimate IS NOT NULL"""


def knn_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with its user-based k-NN prediction (k = 40)."""
    train, test = split_train_test(read_table(spark, data_dir, "ratings"))
    return NeighborModel.fit(train).predict(test)


KNN_ESTIMATES_SQL = f"WITH {SPLIT_CTE}, {user_neighbors_cte('test')} SELECT *, actual_k = 0 AS was_impossible FROM estimates"


def user_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top 10 unrated movies per target user by predicted rating."""
    tables = read_tables(spark, data_dir, "target_users", "ratings", "movies")
    return collaborative.recommend_for_users(*tables, output_folder(spark, output))


USER_RECOMMENDATIONS_SQL = f"""WITH {SPLIT_CTE}, {unrated_candidates_cte("target_users")}, {user_neighbors_cte("candidates")}
SELECT user_id, {rank("user_id", "estimate")}, movie_id, title, estimate
FROM estimates JOIN movies USING (movie_id) WHERE estimate IS NOT NULL QUALIFY rank <= 10"""


def saved_model_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the k-NN model, then use it to serve the title requests and target users as independent batches."""
    output_dir = output_folder(spark, output)
    requests, users, *tables = read_tables(
        spark, data_dir, "requests", "target_users", "ratings", "movies"
    )
    origin = saved_neighbors.fit_and_save(*tables, f"{output_dir}/model")
    title_recs, user_recs = run_concurrently(
        spark,
        lambda: saved_neighbors.answer_titles(
            f"{output_dir}/model", requests, f"{output_dir}/titles", origin=origin
        )["lists"],
        lambda: saved_neighbors.answer_users(
            f"{output_dir}/model", users, f"{output_dir}/users", origin=origin
        )["lists"],
    )
    shared_columns = "rank", "user_id", "movie_id", "title", "estimate", "actual_k"
    title_recs = title_recs.selectExpr(
        "'titles' AS batch", "request_id AS asker_id", *shared_columns
    )
    return title_recs.union(
        user_recs.selectExpr("'users'", "user_id AS asker_id", *shared_columns)
    )


SAVED_MODEL_RECOMMENDATIONS_SQL = f"""WITH RECURSIVE {PROXY_USERS_CTE}, {SPLIT_CTE},
askers AS (
    SELECT 'titles' AS batch, request_id AS asker_id, user_id FROM stand_ins
    UNION ALL SELECT DISTINCT 'users', user_id, user_id FROM target_users),
{unrated_candidates_cte("askers")}, {user_neighbors_cte("candidates")}
SELECT batch, asker_id, {rank("batch, asker_id", "estimate")}, user_id, movie_id, nullif(title, '') AS title,
       estimate, actual_k
FROM askers JOIN estimates USING (user_id) JOIN movies USING (movie_id)
WHERE estimate IS NOT NULL QUALIFY rank <= 10"""


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status: ``ok`` or the reason the k-NN recommender cannot serve it."""
    return stand_ins(*read_tables(spark, data_dir, "requests", "ratings", "movies"))


REQUEST_STATUS_SQL = f"""WITH RECURSIVE {PROXY_USERS_CTE}, {unrated_candidates_cte("stand_ins")}
SELECT *, CASE WHEN seed_id IS NULL THEN 'title_not_found' WHEN user_id IS NULL THEN 'no_high_rater'
               WHEN user_id IN (SELECT user_id FROM candidates) THEN 'ok' ELSE 'no_predictions' END AS status
FROM stand_ins"""


def hybrid_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top 10 movies per request, weighting genre similarity and the k-NN prediction equally."""
    tables = read_tables(spark, data_dir, "requests", "ratings", "movies")
    return collaborative.recommend_blended(*tables, output_folder(spark, output))[
        "lists"
    ]


HYBRID_RECOMMENDATIONS_SQL = f"""
WITH RECURSIVE {PROXY_USERS_CTE}, {SPLIT_CTE}, {unrated_candidates_cte("stand_ins")}, {user_neighbors_cte("candidates")}, {tfidf_cte()},
scores AS (
    SELECT *, 0.5 * similarity + 0.5 * (estimate - 0.5) / 4.5 AS score
    FROM stand_ins JOIN estimates USING (user_id) JOIN all_cosines USING (seed_id, movie_id))
SELECT request_id, {rank("request_id", "score")}, movie_id, title, similarity, estimate, score
FROM scores JOIN movies USING (movie_id) WHERE score IS NOT NULL QUALIFY rank <= 10"""


def answer_all_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish recommendations for every request, falling back from hybrid to genre similarity to popularity."""
    tables = read_tables(spark, data_dir, "requests", "ratings", "movies")
    return answers.answer_requests(*tables, output_folder(spark, output))["lists"]


ANSWER_ALL_REQUESTS_SQL = f"""WITH {tfidf_cte()}, {SIMILAR_LISTS_CTE},
asked AS ({REQUEST_STATUS_SQL}),
row_counts AS (
    SELECT m.movie_id, title, count(r.movie_id)::DOUBLE AS score
    FROM movies m LEFT JOIN ratings r ON r.movie_id = m.movie_id GROUP BY ALL),
offers AS (
    SELECT request_id, rank, 1 AS choice, movie_id, title, score FROM ({HYBRID_RECOMMENDATIONS_SQL})
    UNION ALL
    SELECT request_id, rank, 2, movie_id, title, similarity
    FROM asked JOIN similar_lists USING (seed_id) JOIN movies USING (movie_id) WHERE title <> ''
    UNION ALL
    SELECT request_id, {rank("request_id", "score")}, 3, movie_id, title, score
    FROM asked JOIN row_counts ON movie_id IS DISTINCT FROM seed_id QUALIFY rank <= 10)
SELECT request_id, rank, if(status = 'ok' AND choice > 1, 'no_predictions', status) AS status,
       ['hybrid', 'content', 'popularity'][choice] AS source, seed_id, movie_id, title, score
FROM offers JOIN asked USING (request_id) QUALIFY choice = min(choice) OVER (PARTITION BY request_id)"""


def approx_nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 10 approximate nearest neighbors among users with at least three co-rated movies."""
    return like_minded.approx_nearest_users(
        current_ratings(read_table(spark, data_dir, "ratings"))
    )


def approx_all_user_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the approximate top 10 unrated movies for every user, skipping users processed by an earlier run."""
    tables = read_tables(spark, data_dir, "ratings", "movies")
    return collaborative.recommend_for_everyone(*tables, output_folder(spark, output))


def item_cosine_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each movie's 40 nearest neighbors by rating cosine similarity, requiring at least five common raters."""
    neighbors = item_neighbors.cosine_neighbors(
        current_ratings(read_table(spark, data_dir, "ratings"))
    )
    return publish(neighbors, output_folder(spark, output))


ITEM_COSINE_NEIGHBORS_SQL = f"""WITH {SPLIT_CTE}, {_movie_cosines_sql("current")}
SELECT movie_id, {rank("movie_id", "similarity", "support DESC, neighbor_id")}, neighbor_id, similarity, support
FROM movie_cosines WHERE support >= 5 QUALIFY rank <= 40"""


def item_knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out rating with its item-based k-NN prediction from the 40 most similar movies the user rated."""
    train, test = split_train_test(read_table(spark, data_dir, "ratings"))
    return item_neighbors.predict_from_similar_movies(test, train).drop(
        "was_impossible"
    )


ITEM_KNN_PREDICTIONS_SQL = f"""WITH {SPLIT_CTE}, {_movie_cosines_sql("train")},
nearest AS (
    SELECT p.user_id, p.movie_id, similarity, t.rating AS given,
           {rank("p.user_id, p.movie_id", "similarity", "neighbor_id")}
    FROM test p JOIN train t USING (user_id)
    JOIN movie_cosines c ON c.movie_id = p.movie_id AND c.neighbor_id = t.movie_id QUALIFY rank <= 40)
SELECT user_id, movie_id, rating,
       coalesce(sum(similarity * given) / sum(similarity), (SELECT avg(rating) FROM train)) AS estimate,
       count(given)::INT AS actual_k
FROM test LEFT JOIN nearest USING (user_id, movie_id) GROUP BY user_id, movie_id, rating"""


def also_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the top 10 other movies by the number of users who liked both."""
    return item_neighbors.also_liked(*read_tables(spark, data_dir, "ratings", "movies"))


ALSO_LIKED_MOVIES_SQL = f"""WITH {LIKES_CTE},
fans AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans FROM likes SEMI JOIN movies USING (movie_id))
SELECT seed_id, {rank("seed_id", "n_both")}, movie_id, n_both, n_both / n_fans AS share
FROM (SELECT a.movie_id AS seed_id, b.movie_id, a.n_fans, count(*) AS n_both
      FROM fans a JOIN fans b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL)
QUALIFY rank <= 10"""


def watch_next_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each movie, publish the 10 movies that the most users play next in the same viewing session."""
    recommendations = sittings.watch_next(
        *read_tables(spark, data_dir, "viewings", "movies")
    )
    return publish(recommendations, output_folder(spark, output))


WATCH_NEXT_MOVIES_SQL = f"""
WITH plays AS (
    SELECT DISTINCT view_id, user_id, movie_id, viewed_at, viewed_at + to_seconds(greatest(seconds_watched, 0)) AS ended
    FROM viewings SEMI JOIN movies USING (movie_id) WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL),
moves AS (
    SELECT DISTINCT user_id, lag(movie_id) OVER history AS seed_id, movie_id
    FROM plays WINDOW history AS (PARTITION BY user_id ORDER BY viewed_at, view_id)
    QUALIFY seed_id <> movie_id AND viewed_at <= lag(ended) OVER history + INTERVAL 30 MINUTE)
SELECT seed_id, {rank("seed_id", "n_users")}, movie_id, title, n_users, n_users / n_movers AS share
FROM (SELECT seed_id, movie_id, count(*) AS n_users FROM moves GROUP BY ALL)
JOIN (SELECT seed_id, count(DISTINCT user_id) AS n_movers FROM moves GROUP BY ALL) USING (seed_id)
JOIN movies USING (movie_id) QUALIFY rank <= 10"""
