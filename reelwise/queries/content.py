"""The genre TF-IDF model and content-based recommenders using genres, cast and viewing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.text import tokens
from reelwise.operators import tfidf
from reelwise.operators.audiences import cluster_user_profiles
from reelwise.operators.cast import CastModel
from reelwise.operators.changes import apply_movie_changes, new_movies
from reelwise.operators.content import GenreModel, fit_vocabulary
from reelwise.operators.genre_inference import suggest_missing_genres
from reelwise.operators.ratings import filter_to_catalogue, rated_pairs
from reelwise.operators.requests import resolve_seed_movies, similar_in_genre_and_cast
from reelwise.operators.tastes import recommend_for_history, taste_vectors
from reelwise.operators.titles import with_titles
from reelwise.plans.content import publish_similar_lists, refresh_similar_lists
from reelwise.queries import sql_parts
from reelwise.queries.sql_parts import (
    TITLE_MATCHES_CTE,
    MERGED_MOVIES_CTE,
    SIMILAR_LISTS_CTE,
    GENRE_TOKENS_EXPR,
    rank,
)
from reelwise.session import run_concurrently
from reelwise.sources.files import materialize, output_folder
from reelwise.sources.inputs import read_table, read_tables
from reelwise.sources.tables import publish

_GENRES = sql_parts.tfidf_cte()


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with null genres replaced by an empty string."""
    return tfidf.fill_genres(read_table(spark, data_dir, "movies"))


FILL_MISSING_GENRES_SQL = (
    "SELECT movie_id, title, coalesce(genres, '') AS genres FROM movies"
)


def genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each movie's genres into an array of lowercase words."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id", tokens("genres").alias("tokens")
    )


GENRE_TOKENS_SQL = f"SELECT movie_id, {GENRE_TOKENS_EXPR} AS tokens FROM movies"


def genre_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each movie's genres, excluding stop words."""
    return tfidf.term_counts(read_table(spark, data_dir, "movies"), ["movie_id"])


GENRE_TERM_COUNTS_SQL = sql_parts.term_counts_subquery()


def genre_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre vocabulary with each term's document frequency and smoothed IDF."""
    return fit_vocabulary(read_table(spark, data_dir, "movies"))


GENRE_IDF_SQL = f"WITH {_GENRES} FROM vocabulary"


def genre_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each movie's L2-normalized genre TF-IDF vector."""
    model = GenreModel.fit(read_table(spark, data_dir, "movies"))
    return publish(model.movie_weights(), output_folder(spark, output))


GENRE_TFIDF_SQL = f"WITH {_GENRES} FROM weights"


def genre_string_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs movie similarity in compact form: one row per pair of genre strings that share a term."""
    return GenreModel.fit(read_table(spark, data_dir, "movies")).string_similarity()


GENRE_STRING_SIMILARITY_SQL = f"""WITH {_GENRES},
strings AS (SELECT genres, min(movie_id) AS movie_id, count(*) AS n FROM movies GROUP BY genres)
SELECT a.genres AS genres_a, b.genres AS genres_b, similarity, a.n AS n_movies_a, b.n AS n_movies_b
FROM cosines c JOIN strings a ON a.movie_id = c.seed_id JOIN strings b ON b.movie_id = c.movie_id
WHERE a.genres <= b.genres"""


def movie_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre cosine similarity between each requested movie and every movie that shares a term with it."""
    requests, movies = read_tables(spark, data_dir, "requests", "movies")
    model, seeds = run_concurrently(
        spark,
        lambda: GenreModel.fit(movies),
        lambda: resolve_seed_movies(requests, movies),
    )
    return model.similarity_to(seeds)


MOVIE_COSINE_SIMILARITY_SQL = f"""WITH RECURSIVE {TITLE_MATCHES_CTE}, {_GENRES}
FROM cosines WHERE seed_id IN (SELECT movie_id FROM matches)"""


def similar_movie_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each movie's 10 nearest neighbors by genre, with display labels."""
    return publish_similar_lists(
        read_table(spark, data_dir, "movies"), output_folder(spark, output)
    )


SIMILAR_MOVIE_LISTS_SQL = f"""WITH {_GENRES}, {SIMILAR_LISTS_CTE}
SELECT similar_lists.*, '- ' || nullif(title, '') || printf(' (Similarity: %.3f)', similarity) AS label
FROM similar_lists JOIN movies USING (movie_id)"""


def similar_top_k_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the catalogue by genre similarity to each movie and keep ranks 2 to 11, which may include the movie itself."""
    return GenreModel.fit(read_table(spark, data_dir, "movies")).similar_movies(
        skip_first=True
    )


SIMILAR_TOP_K_OFFSET_SQL = f"""WITH {_GENRES}
SELECT seed_id, rank - 1 AS rank, movie_id, similarity
FROM (SELECT *, {rank("seed_id", "similarity")} FROM all_cosines QUALIFY rank BETWEEN 2 AND 11)"""


def new_movie_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the genre model, then reload it to find the 10 nearest neighbors of each newly added movie."""
    movies, changes = read_tables(spark, data_dir, "movies", "movie_changes")
    model_path = output_folder(spark, output)
    GenreModel.fit(movies).save(model_path)
    return GenreModel.load(spark, model_path).place_new_movies(
        new_movies(movies, changes)
    )


NEW_MOVIE_NEIGHBORS_SQL = f"""WITH {_GENRES}, {MERGED_MOVIES_CTE},
arrivals AS (FROM merged_movies ANTI JOIN movies USING (movie_id)),
placed AS (
    SELECT movie_id AS new_movie_id, term, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY movie_id)) AS part
    FROM ({sql_parts.term_counts_subquery("arrivals")}) JOIN vocabulary USING (term))
SELECT new_movie_id, {rank("new_movie_id", "similarity")}, movie_id, similarity
FROM (SELECT new_movie_id, movie_id, sum(part * weight) AS similarity
      FROM placed JOIN weights USING (term) GROUP BY ALL)
QUALIFY rank <= 10"""


def refresh_similar_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the similar-movie lists, refresh them after applying the catalogue changes, and return the diff."""
    movies, changes = read_tables(spark, data_dir, "movies", "movie_changes")
    return refresh_similar_lists(
        movies, apply_movie_changes(movies, changes), output_folder(spark, output)
    )


REFRESH_SIMILAR_MOVIES_SQL = f"""WITH {MERGED_MOVIES_CTE},
before AS (WITH {_GENRES}, {SIMILAR_LISTS_CTE} FROM similar_lists),
after AS (WITH {sql_parts.tfidf_cte("merged_movies")}, {SIMILAR_LISTS_CTE} FROM similar_lists)
SELECT seed_id, movie_id, 'added' AS change, rank FROM after ANTI JOIN before USING (seed_id, movie_id)
UNION ALL SELECT seed_id, movie_id, 'removed', rank FROM before ANTI JOIN after USING (seed_id, movie_id)"""


def multi_field_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per request by combined genre and cast similarity."""
    requests, movies, credits = read_tables(
        spark, data_dir, "requests", "movies", "credits"
    )
    model, seeds = run_concurrently(
        spark,
        lambda: CastModel.fit(movies, credits),
        lambda: resolve_seed_movies(requests, movies),
    )
    return similar_in_genre_and_cast(seeds, model, movies)


MULTI_FIELD_RECOMMENDATIONS_SQL = f"""WITH RECURSIVE {TITLE_MATCHES_CTE}, {sql_parts.tfidf_cte(with_cast=True)}, {SIMILAR_LISTS_CTE}
SELECT request_id, rank, seed_id, s.movie_id, movies.title, similarity AS similarity_score
FROM similar_lists s JOIN movies USING (movie_id) JOIN matches ON matches.movie_id = seed_id"""


def approx_multi_field_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 10 approximate nearest neighbors by genre and cast, avoiding an all-pairs comparison."""
    model = CastModel.fit(*read_tables(spark, data_dir, "movies", "credits"))
    return model.all_neighbors().toDF("movie_id", "rank", "neighbor_id", "similarity")


def _genre_model_and_watched_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[GenreModel, DataFrame]:
    viewings, movies = read_tables(spark, data_dir, "viewings", "movies")
    model, watched_pairs = run_concurrently(
        spark,
        lambda: GenreModel.fit(movies),
        lambda: materialize(filter_to_catalogue(rated_pairs(viewings), movies)),
    )
    return model, watched_pairs


def user_taste_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each user's L2-normalized genre profile, built from their viewing history."""
    model, watched_pairs = _genre_model_and_watched_pairs(spark, data_dir)
    return publish(
        tfidf.explode_vectors(taste_vectors(model, watched_pairs), "user_id"),
        output_folder(spark, output),
    )


USER_TASTE_PROFILES_SQL = f"""WITH {_GENRES}
SELECT user_id, term, sum(weight) / sqrt(sum(pow(sum(weight), 2)) OVER (PARTITION BY user_id)) AS weight
FROM (SELECT DISTINCT user_id, movie_id FROM viewings WHERE user_id IS NOT NULL) JOIN weights USING (movie_id)
GROUP BY user_id, term"""


def history_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the 10 unwatched movies most similar to each user's genre profile."""
    model, watched_pairs = _genre_model_and_watched_pairs(spark, data_dir)
    recommendations = with_titles(
        recommend_for_history(model, watched_pairs),
        read_table(spark, data_dir, "movies"),
    )
    recommendations = recommendations.selectExpr(
        "user_id", "rank", "movie_id", "title", "similarity AS score"
    )
    return publish(recommendations, output_folder(spark, output))


HISTORY_RECOMMENDATIONS_SQL = f"""WITH {_GENRES},
scores AS (
    SELECT user_id, movie_id, sum(t.weight * w.weight) AS score
    FROM ({USER_TASTE_PROFILES_SQL}) t JOIN weights w USING (term) GROUP BY ALL)
SELECT user_id, {rank("user_id", "score")}, movie_id, title, score
FROM scores ANTI JOIN viewings USING (user_id, movie_id) JOIN movies USING (movie_id) QUALIFY rank <= 10"""


def taste_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group users into eight clusters by genre profile, publish the centroids and sizes, and return the assignments."""
    model, watched_pairs = _genre_model_and_watched_pairs(spark, data_dir)
    assignments, centroids = cluster_user_profiles(taste_vectors(model, watched_pairs))
    publish(centroids, output_folder(spark, output))
    return assignments


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each unlabeled movie and each held-out labeled movie, based on its cast and raters."""
    return suggest_missing_genres(
        *read_tables(spark, data_dir, "movies", "credits", "ratings")
    )
