"""Tests for attributing ratings to the plays that precede them."""

from reelwise.operators import viewing
from tests.support import assert_rows_equal, capture_executed_plans, table


def test_attributes_next_day_rating_to_play_in_single_pass(spark, monkeypatch):
    plays = spark.range(3).selectExpr(
        "id AS view_id",
        "1L AS user_id",
        "id AS movie_id",
        "TIMESTAMP_NTZ '1970-01-01 23:00:00' AS viewed_at",
    )
    rows = [
        (1, 0, 82_800, 7, 1.0),
        (1, 0, 90_000, 6, 2.0),
        (1, 1, 169_200, 8, 3.0),
        (1, 2, 169_201, 9, 4.0),
    ]
    ratings = table(
        spark,
        "user_id long, movie_id long, rated_at long, change_id long, rating double",
        rows,
    )
    assert_rows_equal(
        viewing.attribute_ratings_to_plays(plays, ratings).select(
            "view_id", "change_id"
        ),
        [(0, 7), (1, 8), (2, None)],
    )
    assert "min(next" not in "".join(
        capture_executed_plans(
            monkeypatch, lambda: viewing.attribute_ratings_to_plays(plays, ratings)
        )
    )
