"""Tests for the neighbour models: hand-computed examples and each scaling strategy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelwise.functions import histories as history_sums
from reelwise.operators import neighbor_search, seating
from reelwise.operators.requests import stand_ins
from reelwise.operators.user_neighbors import NeighborModel
from reelwise.queries import neighbors
from reelwise.queries.sql_parts import (
    SPLIT_CTE,
    unrated_candidates_cte,
    user_neighbors_cte,
)
from reelwise.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    record_calls,
    collect_ranked_lists,
    fetch_sql_rows,
    table,
)

ITEM_BASED_TABLES = [
    "item_cosine_neighbors",
    "item_knn_predictions",
    "also_liked_movies",
]
RATINGS_SCHEMA = "user_id long, movie_id long, rating double"
RATINGS_BY_USER = {
    1: {1: 4.0, 2: 5.0, 3: 1.0},
    2: {1: 5.0, 2: 4.0, 4: 3.0, 5: 2.0},
    3: {1: 1.0, 3: 5.0, 4: 4.5},
    4: {2: 0.5, 4: 1.0},
    5: {6: 3.5, 99: 2.5},
}


def create_ratings_df(spark, ratings_by_user):
    return table(
        spark,
        RATINGS_SCHEMA,
        [
            (user, *entry)
            for user, history in ratings_by_user.items()
            for entry in history.items()
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    return NeighborModel.fit(create_ratings_df(spark, RATINGS_BY_USER))


def test_selects_neighbors_per_movie(spark, model):
    pairs = table(
        spark, "user_id long, movie_id long", [(1, 4), (1, 5), (1, 6), (1, 7), (9, 1)]
    )
    estimates = model.predict_sizes(pairs, [1, 2, 40]).selectExpr(
        "movie_id", "k", "round(estimate, 6)", "actual_k"
    )
    expected = [(4, 1, 1.0, 1), (4, 2, 1.987654, 2), (4, 40, 2.435091, 3)]
    expected += [(5, k, 2.0, 1) for k in (1, 2, 40)]
    expected += [(movie, k, 3.0, 0) for movie in (6, 7, 1) for k in (1, 2, 40)]
    assert_rows_equal(estimates, expected)


def test_predict_falls_back_to_mean_below_min_k(spark, model):
    pairs = table(spark, "user_id long, movie_id long", [(1, 5)])
    assert_rows_equal(model.predict(pairs, min_k=2), [(1, 5, 3.0, 0, True)])


def test_predict_preserves_input_columns_with_conflicting_names(spark, model):
    rows = [(9.0, 1, "a", 5), (None, 1, None, 7), (1.0, None, "c", 5)]
    pairs = table(
        spark, "rating double, user_id long, n_raters string, movie_id long", rows
    )
    expected_estimates = [(2.0, 1, False), (3.0, 0, True), (3.0, 0, True)]
    assert_rows_equal(
        model.predict(pairs),
        [row + estimate for row, estimate in zip(rows, expected_estimates)],
    )


@pytest.mark.parametrize(("max_history", "raters_per_row"), [(1000, 1000), (30, 0.5)])
def test_knn_estimates_are_exact_with_batched_scans_and_oversized_histories(
    spark, small_dir, monkeypatch, no_broadcast, max_history, raters_per_row
):
    monkeypatch.setattr(seating, "MAX_HISTORY", max_history)
    monkeypatch.setattr(seating, "MIN_ENTRIES_PER_TILE", 1000)
    monkeypatch.setattr(neighbor_search, "PANEL_SIZE", 90)
    monkeypatch.setattr(neighbor_search, "DEEPENING", 3)
    monkeypatch.setattr(neighbor_search, "ASKERS_PER_SHARE", 16)
    monkeypatch.setattr(neighbor_search, "MIN_ROWS_PER_SCAN", 0)
    monkeypatch.setattr(neighbor_search, "RATERS_PER_JOINED_ROW", raters_per_row)
    scan_calls = record_calls(monkeypatch, neighbor_search.RaterIndex, "panels")
    assert_matches_sql(
        neighbors.knn_estimates(spark, small_dir),
        small_dir,
        neighbors.KNN_ESTIMATES_SQL,
    )
    scanned_panels = [panel for *_, panels in scan_calls for panel in panels]
    assert len(scan_calls) > 1 and scanned_panels == list(range(len(scanned_panels)))


@pytest.mark.parametrize("cells_per_pairing", [0, 5, 10**6])
def test_pairwise_and_matrix_product_cosines_match(monkeypatch, cells_per_pairing):
    monkeypatch.setattr(history_sums, "_CELLS_PER_PAIRING", cells_per_pairing)
    monkeypatch.setattr(history_sums, "SCORES_AT_ONCE", 500)
    ratings = generate_rating_histories(60, 12, 40)
    rows = [
        {"user_id": user, "movie_ids": list(history), "ratings": list(history.values())}
        for user, history in ratings.items()
    ]
    histories = history_sums.RatingHistories(pa.Table.from_pylist(rows))
    for left, right in (np.arange(25), np.arange(60)), (
        np.arange(60),
        np.array([7, 3]),
    ):
        expected = np.array(
            [
                [
                    compute_cosine_similarity(ratings[user], ratings[other])
                    for other in right
                ]
                for user in left
            ]
        )
        assert np.stack(
            histories.supported_cosines(left, right), axis=2
        ) == pytest.approx(expected)


def generate_rating_histories(n_users, n_rated, n_movies, seed=1):
    """Generate random ``{user: {movie: rating}}`` histories in which lower movie ids are more popular."""
    rng = np.random.default_rng(seed)
    weights = 1 / np.arange(3, n_movies + 3)
    samples = (
        np.sort(rng.choice(n_movies, n_rated, False, weights / weights.sum()))
        for _ in range(n_users)
    )
    return {
        user: {int(movie): rng.integers(1, 11) / 2 for movie in movies}
        for user, movies in enumerate(samples)
    }


def compute_cosine_similarity(left, right):
    """Return two users' cosine similarity over co-rated movies, and the number of those movies (support)."""
    x, y = (
        np.array([(left[movie], right[movie]) for movie in left.keys() & right.keys()])
        .reshape(-1, 2)
        .T
    )
    return (float(x @ y / np.sqrt((x @ x) * (y @ y))) if len(x) else 0.0), len(x)


def find_nearest_raters(ratings, pairs, k):
    similarities = {
        user: {
            other: compute_cosine_similarity(ratings[user], ratings[other])[0]
            for other in ratings
        }
        for user in dict(pairs)
    }
    for user, movie in pairs:
        raters = [
            other
            for other in ratings
            if movie in ratings[other] and similarities[user][other]
        ]
        for rank, other in enumerate(
            sorted(raters, key=lambda other: -round(similarities[user][other], 9))[:k],
            start=1,
        ):
            yield user, movie, other, similarities[user][other], float(
                ratings[other][movie]
            ), rank


@pytest.mark.parametrize("name", [*ITEM_BASED_TABLES, "knn_estimates"])
def test_results_are_exact_when_one_user_has_a_third_of_all_ratings(
    spark, lopsided_dir, name
):
    query = getattr(neighbors, name)
    sql = getattr(neighbors, f"{name.upper()}_SQL")
    assert_matches_sql(query(spark, lopsided_dir), lopsided_dir, sql)


def test_approx_recommendations_are_near_optimal(spark, small_dir):
    assert_recommendations_near_optimal(
        collect_ranked_lists(
            neighbors.approx_all_user_recommendations(spark, small_dir)
        ),
        small_dir,
    )


def assert_recommendations_near_optimal(recommendations, data_dir):
    assert max(compute_recommendation_regret(recommendations, data_dir)) <= 0.15


def compute_recommendation_regret(recommendations, data_dir):
    """Return each user's mean regret per recommendation, asserting that lists are complete and estimates exact."""
    sql = f"""WITH {SPLIT_CTE}, {unrated_candidates_cte("current")}, {user_neighbors_cte("candidates")}
        SELECT user_id, map(list(movie_id), list(estimate)) FROM estimates GROUP BY user_id"""
    exact = dict(fetch_sql_rows(data_dir, sql))
    assert {user: len(recommendations[user]) for user in recommendations} == {
        user: min(len(exact[user]), 10) for user in exact
    }
    regrets = []
    for user, entries in recommendations.items():
        movies, estimates = zip(*entries)
        assert estimates == pytest.approx([exact[user][movie] for movie in movies])
        regrets.append(
            np.mean(sorted(exact[user].values())[-len(entries) :]) - np.mean(estimates)
        )
    return regrets
