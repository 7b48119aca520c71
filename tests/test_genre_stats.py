"""Tests that per-task state for counting distinct users per genre stays bounded as ratings grow."""

import re

from reelwise.operators import joins, popularity
from tests.support import assert_rows_equal, capture_executed_plans, table


def test_distinct_user_count_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_GROUPING", 10, raising=False)
    ratings = spark.range(700).selectExpr(
        "nullif(id % 5, 0) AS user_id", "id % 2 AS movie_id", "1D + id % 2 AS rating"
    )
    movies = table(
        spark, "movies", [(0, "A", "Drama|War"), (1, "B", "Drama"), (2, "C", "Noir")]
    )
    stats = popularity.genre_stats(ratings, movies)
    (plan,) = capture_executed_plans(monkeypatch, lambda: stats)
    assert re.search(r"hashpartitioning\(genre#\d+, user_id#\d+L, 70\)", plan)
    assert_rows_equal(
        stats,
        [("drama", 2, 700, 4, 1.5), ("war", 1, 350, 4, 1.0), ("noir", 1, 0, 0, None)],
    )
