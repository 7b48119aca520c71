"""Tests for sessionization and watch-next transitions, using hand-computed examples and data skewed to one user."""

import random
from datetime import datetime, timedelta

from reelwise.operators import sittings
from reelwise.queries import neighbors
from reelwise.sources.inputs import SCHEMAS
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, assert_rows_equal, table

BASE_TIMESTAMP = datetime(2025, 1, 1, 12)


def make_view_event(view_id, user_id, movie_id, offset_seconds, watched_seconds):
    return (
        view_id,
        user_id,
        movie_id,
        (
            None
            if offset_seconds is None
            else BASE_TIMESTAMP + timedelta(seconds=offset_seconds)
        ),
        watched_seconds,
        BASE_TIMESTAMP,
    )


def test_session_ends_when_inactivity_gap_exceeds_30_minutes(spark):
    events = [
        *[
            make_view_event(1, 1, 1, 0, 600),
            make_view_event(2, 1, 2, 2400, None),
            make_view_event(3, 1, 3, 4200.000001, -50),
            make_view_event(4, 1, 1, 6000, 9),
        ],
        *[
            make_view_event(6, 2, 2, 0, 10),
            *[make_view_event(5, 2, 1, 0, 9000)] * 2,
            make_view_event(7, 2, 3, 5000, 1),
        ],
        *[
            make_view_event(8, 3, 1, 0, 5),
            make_view_event(9, 3, 1, 10, 5),
            make_view_event(10, 3, 99, 20, 9000),
            make_view_event(11, 3, 3, 30, 5),
        ],
        *[
            make_view_event(12, 3, 2, None, 5),
            make_view_event(13, None, 1, 0, 5),
            make_view_event(14, None, 2, 9, 5),
        ],
    ]
    movies = table(
        spark, "movies", [(1, "First", None), (2, "", None), (3, None, None)]
    )
    expected = [
        (1, 1, 2, "", 2, 2 / 3),
        (1, 2, 3, None, 1, 1 / 3),
        (3, 1, 1, "First", 1, 1.0),
    ]
    assert_rows_equal(
        sittings.watch_next(table(spark, "viewings", events), movies), expected
    )


def test_range_partitioning_skewed_user_preserves_all_transitions(
    spark, tmp_path, many_partitions, no_broadcast
):
    rng = random.Random(1)
    users = rng.choices([0, 0, 0, 0, 1, 2], k=2000)
    events = [
        make_view_event(i, user, rng.randrange(900), i // 2 * 300, rng.randrange(99))
        for i, user in enumerate(users)
    ]
    tables = {
        "viewings": events,
        "movies": [(movie, None, None) for movie in range(900)],
    }
    data_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []) | tables)
    assert_matches_sql(
        neighbors.watch_next_movies(spark, data_dir),
        data_dir,
        neighbors.WATCH_NEXT_MOVIES_SQL,
    )
