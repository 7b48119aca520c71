"""Tests for queries on small tables with hand-computed expected results."""

import math
from datetime import date
from hashlib import md5
from itertools import count

import pytest

from reelwise.operators.ratings import Split
from reelwise.plans.answers import answer_requests
from reelwise.queries import charts, graph, profiles
from tests.odd_tables import START, write_tables
from tests.support import assert_rows_equal, table

NAN = float("nan")


def catalogue(*genres):
    return [
        (movie_id, f"Movie {movie_id}", movie_genres)
        for movie_id, movie_genres in enumerate(genres, start=1)
    ]


def find_user_with_split(held_out, training):
    """Return the lowest user id whose split puts ``held_out`` in the test set and ``training`` in the training set."""

    def is_held_out(user, movie):
        return int(md5(f"42:{user}:{movie}".encode()).hexdigest()[:8], 16) % 100 < 20

    movies = held_out + training
    return next(
        user
        for user in count()
        if [movie for movie in movies if is_held_out(user, movie)] == held_out
    )


def test_genre_charts_rank_top_20_and_break_ties_by_id(spark, tmp_path):
    # Movies 1 to 24 tie in pairs, with means increasing by id. Movie 25 has the top mean but one rating too few to qualify.
    ratings = [
        (user, movie, (movie + 1) // 2 / 4, 1)
        for movie in range(1, 25)
        for user in range(500)
    ]
    ratings += [(user, 25, 5.0, 1) for user in range(499)] + [(499, 25, NAN, 1)]
    movies = catalogue(" DRAMA|war|drama", *["Drama"] * 24)
    result_df = charts.top_rated_per_genre(
        spark, write_tables(tmp_path, movies=movies, ratings=ratings)
    )
    expected_order = [
        23,
        24,
        21,
        22,
        19,
        20,
        17,
        18,
        15,
        16,
        13,
        14,
        11,
        12,
        9,
        10,
        7,
        8,
        5,
        6,
    ]
    expected = [
        ("drama", rank, movie) for rank, movie in enumerate(expected_order, start=1)
    ] + [("war", 1, 1)]
    assert_rows_equal(result_df.select("genre", "rank", "movie_id"), expected)


def test_biases_converge_after_ten_iterations(spark, tmp_path):
    # The mean is 3. Each iteration sets movie = (2 - user) / 11, then user = (2 - movie) / 16, reducing the error 176-fold.
    result_df = graph.rating_biases(
        spark,
        write_tables(
            tmp_path, ratings=[(1, 1, 5.0, 2), (1, 1, 2.0, 1), (2, 2, 1.0, 1)]
        ),
    )
    movie_bias, user_bias = 30 / 175, 20 / 175
    assert_rows_equal(
        result_df,
        [
            ("movie", 1, 1, movie_bias),
            ("movie", 2, 1, -movie_bias),
            ("user", 1, 1, user_bias),
            ("user", 2, 1, -user_bias),
        ],
    )


def test_random_walk_score_on_path_graph(spark, tmp_path):
    # Probability that a walk of 3, 5, 7 or 9 steps ends at movie 2 on the path user 1 - movie 1 - user 2 - movie 2.
    probabilities = {3: 1 / 4, 5: 5 / 16, 7: 21 / 64, 9: 85 / 256}
    ratings = [(1, 1, 4.0, 1), (2, 1, 5.0, 1), (2, 2, 4.5, 1), (2, 3, 3.5, 1)]
    data_dir = write_tables(
        tmp_path,
        ratings=ratings,
        movies=catalogue("", "", ""),
        target_users=[(1, START)],
    )
    score = sum(
        0.15 * 0.85**steps * probability for steps, probability in probabilities.items()
    )
    assert_rows_equal(
        graph.random_walk_recommendations(spark, data_dir), [(1, 1, 2, score)]
    )


def test_monthly_charts_look_back_exactly_one_month(spark, tmp_path):
    february, april = 31 * 86_400, 90 * 86_400
    rating_times = [
        (1, 0),
        (1, 1),
        (2, 1),
        (2, february - 1),
        (1, february),
        (9, february),
        (1, april),
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[(1, movie, None, rated_at) for movie, rated_at in rating_times],
        movies=catalogue("", ""),
    )
    expected = [
        (date(1970, 1, 1), 1, 2, "Movie 2", 2, None),
        (date(1970, 1, 1), 2, 1, "Movie 1", 1, None),
        (date(1970, 2, 1), 1, 1, "Movie 1", 1, 2),
        (date(1970, 2, 1), 2, 9, None, 1, None),
        (date(1970, 4, 1), 1, 1, "Movie 1", 1, None),
    ]
    assert_rows_equal(charts.monthly_most_rated(spark, data_dir), expected)


def test_audits_report_data_quality_issues(spark, tmp_path):
    ratings = [
        (1, 1, NAN, None),
        (1, 1, NAN, None),
        (1, 1, 5.5, 1),
        (None, 9, 0.5, 1),
        (2, None, None, 1),
    ]
    movies = [
        (1, "Same", "Drama"),
        (2, "Same", "(no genres listed)"),
        (3, "", "War"),
        (4, "same", None),
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    counts = {
        "all_rows": 5,
        "null_user": 1,
        "null_movie": 1,
        "null_time": 2,
        "missing_rating": 3,
        "off_scale": 1,
    }
    counts |= {"unknown_movie": 1, "repeated_row": 1, "repeated_pair": 2}
    assert_rows_equal(
        profiles.ratings_quality_audit(spark, data_dir),
        [(name, n, n / 5) for name, n in counts.items()],
    )
    findings = [
        (2, "shadowed_title", 1),
        (2, "no_genres", None),
        (3, "no_title", None),
        (4, "no_genres", None),
    ]
    findings += [(movie, "never_rated", None) for movie in (2, 3, 4)]
    assert_rows_equal(
        profiles.catalogue_quality_audit(spark, data_dir).drop("title"), findings
    )


@pytest.mark.parametrize(
    ("split", "first"),
    [
        (Split(0), ("ok", "hybrid", 2, 1.0)),
        (Split(100, 7, exact_size=True), ("no_predictions", "content", 2, 1.0)),
    ],
)
def test_requests_use_first_available_source_in_fallback_chain(
    spark, tmp_path, split, first
):
    movies = [
        (1, "Loved", "Drama"),
        (2, "Other", "The Drama"),
        (3, "Unseen", "War"),
        (4, None, "War"),
        (5, "Dull", ""),
    ]
    ratings = table(
        spark,
        "ratings",
        [(1, 1, 5.0, 1), (2, 1, 4.0, 1), (2, 2, 5.0, 1), *[(None, 3, None, 1)] * 3],
    )
    requests = table(
        spark,
        "request_id long, query_text string",
        enumerate(["Loved", "Dull", "Unseen", None]),
    )
    options = {"n": 1, "stop_words": ["the"], "split": split}
    results = answer_requests(
        requests, ratings, table(spark, "movies", movies), str(tmp_path), **options
    )
    expected = [
        (0, *first),
        (1, "no_high_rater", "content", 1, 0.0),
        (2, "no_high_rater", "popularity", 1, 2.0),
        (3, "title_not_found", "popularity", 3, 3.0),
    ]
    assert_rows_equal(
        results["lists"].select("request_id", "status", "source", "movie_id", "score"),
        expected,
    )
    assert_rows_equal(
        results["unanswered"], [row[:2] for row in expected if row[1] != "ok"]
    )
