"""Tests for the per-task memory usage of rating histories."""

import tracemalloc

from reelwise.functions.histories import RatingHistories
from tests.test_compact_histories import compact_to_table


def test_uses_twelve_bytes_per_entry_without_retaining_id_copies():
    history_table = compact_to_table(
        {user: dict.fromkeys(range(user, user + 1000), 4.0) for user in range(300)}
    )
    tracemalloc.start()
    histories = RatingHistories(history_table)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        histories.movies.nbytes + histories.ratings.nbytes == 12 * 300_000
        and peak_bytes < 16 * 300_000
    )
