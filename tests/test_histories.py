"""Tests for per-task rating history lookups."""

import numpy as np
import pyarrow as pa

from reelwise.functions.arrays import flat
from reelwise.functions.histories import RatingHistories


def test_unsorted_histories_are_read_without_copying():
    history_table = pa.table(
        {"user_id": [9, 4], "movie_ids": [[2, 7], [5]], "ratings": [[1.0, 2.0], [3.0]]}
    )
    histories = RatingHistories(history_table)
    user_indices, entries = histories.entries(histories.find(np.array([4, 9])))
    actual = zip(
        user_indices,
        histories.movie_ids[histories.movies[entries]],
        histories.ratings[entries],
    )
    assert list(actual) == [(0, 5, 3.0), (1, 2, 1.0), (1, 7, 2.0)]
    assert np.shares_memory(histories.ratings, flat(history_table["ratings"]))
