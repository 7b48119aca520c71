"""Tests for the compact encoding used to send rating histories to tiles."""

import numpy as np
import pyarrow as pa

from reelwise.functions.histories import RatingHistories, compact


def compact_to_table(ratings_by_user):
    rows = [
        {
            "user_id": user_id,
            "movie_ids": list(ratings),
            "ratings": list(ratings.values()),
        }
        for user_id, ratings in ratings_by_user.items()
    ]
    return pa.Table.from_batches(compact(pa.Table.from_pylist(rows).to_batches(2)))


def test_ids_and_ratings_round_trip_losslessly():
    ratings_by_user = {
        7: {-(2**63): 0.5, -1: 1 / 3, 2**63 - 1: 5.0},
        2: {0: 0.0, 65_535: 7.9375, 131_071: 8.0, 5_000_000_000: 4.25},
        5: {65_536: -1.0},
    }
    histories = RatingHistories(compact_to_table(ratings_by_user))
    for user_id, expected in ratings_by_user.items():
        _, entries = histories.entries(histories.find(np.array([user_id])))
        assert (
            dict(
                zip(
                    histories.movie_ids[histories.movies[entries]].tolist(),
                    histories.ratings[entries],
                )
            )
            == expected
        )


def test_typical_entry_encodes_to_three_bytes():
    assert (
        compact_to_table(
            {1: {10**10 + 900 * i: 0.5 + i % 10 / 2 for i in range(1000)}}
        ).nbytes
        < 3100
    )
