"""Tests for the genre and cast models, user clustering and genre inference."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelwise.functions.scores import is_held_out
from reelwise.operators import cast, term_search
from reelwise.operators.audiences import cluster_user_profiles
from reelwise.operators.content import GenreModel
from reelwise.operators.genre_inference import suggest_missing_genres
from reelwise.plans.content import refresh_similar_lists
from reelwise.queries import content
from reelwise.queries.sql_parts import GENRE_LABELS_CTE, tfidf_cte
from reelwise.sources.inputs import read_tables
from reelwise.sources.tables import read_published
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_ranked_lists,
    collect_rows,
    recall_at_n,
    fetch_sql_rows,
    table,
)

MOVIE_CATALOG = [
    (1, "One", "Adventure|Comedy"),
    (2, "Two", "Adventure|Comedy"),
    (3, "Three", "Drama"),
    (4, "Four", "Adventure|Sci-Fi"),
    (5, "Five", "Drama|Film-Noir"),
    (6, "Six", "(no genres listed)"),
    (7, "Seven", "(no genres listed)"),
    (8, "Eight", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return GenreModel.fit(table(spark, "movies", MOVIE_CATALOG))


def test_genres_are_tokenized_and_placeholder_yields_two_terms(model):
    expected = [("adventure", 1.81093)]
    expected += [(term, 2.098612) for term in ("comedy", "drama", "genres", "listed")]
    expected += [(term, 2.504077) for term in ("sci", "fi", "film", "noir")]
    assert_rows_equal(model.vocabulary.selectExpr("term", "round(idf, 6)"), expected)
    assert_rows_equal(model.size(), [(8, 9)])


@pytest.mark.parametrize(
    ("skip_first", "expected"),
    [
        (False, {1: [2, 4, 3], 2: [1, 4, 3], 7: [6, 1, 2], 8: [1, 2, 3]}),
        (True, {1: [2, 4, 3], 2: [2, 4, 3], 7: [7, 1, 2], 8: [2, 3, 4]}),
    ],
)
def test_similar_movies_excludes_seed_or_first_result(
    spark, model, skip_first, expected
):
    seeds = table(spark, "seed_id long", [(1,), (2,), (2,), (7,), (8,), (99,), (None,)])
    ranked_lists = collect_ranked_lists(
        model.similar_movies(seeds, n=3, skip_first=skip_first)
    )
    assert {
        seed_id: [movie_id for movie_id, _ in entries]
        for seed_id, entries in ranked_lists.items()
    } == expected


def test_with_similarity_scores_given_pairs(spark, model):
    pairs = table(
        spark, "seed_id long, movie_id long", [(1, 2), (1, 4), (5, 3), (1, 3), (8, 8)]
    )
    scored_df = model.with_similarity(pairs).withColumn(
        "similarity", F.round("similarity", 6)
    )
    assert_rows_equal(
        scored_df,
        [(1, 2, 1.0), (1, 4, 0.297449), (5, 3, 0.509814), (1, 3, 0.0), (8, 8, 0.0)],
    )


@pytest.mark.parametrize(
    "name",
    ["similar_top_k_offset", "history_recommendations", "multi_field_recommendations"],
)
def test_recommendations_match_sql_with_many_tiles(
    spark, odd_dir, monkeypatch, no_broadcast, name
):
    monkeypatch.setattr(term_search, "BLOCK_ROWS", (25, 15))
    assert_matches_sql(
        getattr(content, name)(spark, odd_dir),
        odd_dir,
        getattr(content, f"{name.upper()}_SQL"),
    )


def test_refresh_is_idempotent(spark, tmp_path):
    path = str(tmp_path)
    old_movies = table(spark, "movies", MOVIE_CATALOG)
    new_movies = table(spark, "movies", MOVIE_CATALOG[1:])
    assert (2, 4, "added", 1) in collect_rows(
        refresh_similar_lists(old_movies, new_movies, path, n=1)
    )
    refreshed_rows = collect_rows(read_published(spark, path))
    assert_rows_equal(refresh_similar_lists(old_movies, new_movies, path, n=1), [])
    assert_rows_equal(read_published(spark, path), refreshed_rows)


@pytest.mark.parametrize(("tables", "first_read"), [("odd_dir", 1), ("medium_dir", 3)])
def test_cast_neighbors_are_exact_with_small_initial_read(
    spark, request, monkeypatch, tables, first_read
):
    monkeypatch.setattr(cast, "FIRST_READ", first_read)
    data_dir = request.getfixturevalue(tables)
    exact_scores = fetch_sql_rows(
        data_dir,
        f"WITH {tfidf_cte(with_cast=True)} FROM cosines WHERE seed_id <> movie_id",
    )
    assert (
        recall_at_n(
            collect_ranked_lists(content.approx_multi_field_neighbors(spark, data_dir)),
            exact_scores,
        )
        == 1
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_user_clusters_are_compact_around_centroids(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    users, terms, weights = zip(
        *fetch_sql_rows(data_dir, content.USER_TASTE_PROFILES_SQL)
    )
    (users, rows), (terms, columns) = np.unique(users, return_inverse=True), np.unique(
        terms, return_inverse=True
    )
    profiles = np.zeros((len(users), len(terms)))
    profiles[rows, columns] = weights

    assignments = sorted(
        collect_rows(content.taste_clusters(spark, data_dir, str(tmp_path)))
    )
    members, clusters, distances = map(np.array, zip(*assignments))
    assert members.tolist() == users.tolist() and set(clusters) == set(range(8))
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), clusters], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    for cluster_id, size, centroid in collect_rows(
        read_published(spark, str(tmp_path))
    ):
        assert size == (clusters == cluster_id).sum()
        assert [centroid.get(term, 0) for term in terms] == pytest.approx(
            centroids[cluster_id]
        )


def test_clustering_handles_large_vocabulary(spark):
    terms_expr = "array(string(id % 2), 'own ' || id) AS terms"
    profiles = spark.range(12_000).selectExpr(
        "id AS user_id", terms_expr, "array(0.96D, 0.28D) AS weights"
    )
    assignments, _ = cluster_user_profiles(profiles, k=2)
    assert_rows_equal(
        assignments.groupBy(col("user_id") % 2, "cluster_id").count().select("count"),
        [(6000,)] * 2,
    )
    assert assignments.select("cluster_id").distinct().count() == 2


def test_genre_predictions_beat_majority_class_baseline(spark, medium_dir):
    labels = set(
        fetch_sql_rows(medium_dir, f"WITH {GENRE_LABELS_CTE} FROM movie_labels")
    )
    predictions = collect_rows(
        content.predict_missing_genres(spark, medium_dir)
        .filter("is_test")
        .drop("is_test")
    )
    genres = {genre for _, genre in labels}
    baseline_hits = max(
        sum((movie_id, genre) in labels for movie_id, _ in predictions)
        for genre in genres
    )
    assert (
        sum(prediction in labels for prediction in predictions) - baseline_hits
        >= 0.15 * len(predictions)
        > 15
    )


def test_held_out_genres_do_not_leak_into_predictions(spark, odd_dir):
    movies, credits, ratings = read_tables(
        spark, odd_dir, "movies", "credits", "ratings"
    )
    predictions = collect_rows(suggest_missing_genres(movies, credits, ratings))
    assert {movie_id for movie_id, is_test, _ in predictions if not is_test} == {
        6,
        7,
        8,
        10,
    }
    assert all(genre for *_, genre in predictions)
    in_test_set = is_held_out("movie_id") & ~col("movie_id").isin(6, 7, 8, 10)
    relabeled_movies = movies.withColumn(
        "genres", when(in_test_set, "Other").otherwise(col("genres"))
    )
    assert_rows_equal(
        suggest_missing_genres(relabeled_movies, credits, ratings), predictions
    )
