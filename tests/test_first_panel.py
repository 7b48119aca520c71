"""Tests that pairs resolved by the first panel scan skip later joins, while the rest use either fallback search."""

import pytest

from reelwise.operators import neighbor_search
from reelwise.queries import neighbors
from tests.support import assert_matches_sql, record_calls


@pytest.mark.parametrize("max_lookups", [0, 1000])
def test_first_pass_and_fallback_estimates_match_sql(
    spark, small_dir, monkeypatch, max_lookups
):
    monkeypatch.setattr(neighbor_search, "PANEL_SIZE", 90)
    monkeypatch.setattr(neighbor_search, "MAX_LOOKUPS_PER_USER", max_lookups)
    materialize_calls = record_calls(monkeypatch, neighbor_search, "materialize")
    assert_matches_sql(
        neighbors.knn_estimates(spark, small_dir),
        small_dir,
        neighbors.KNN_ESTIMATES_SQL,
    )
    (first_pass_df,) = [df for (df,) in materialize_calls if "is_final" in df.columns]
    row_counts = dict(first_pass_df.groupBy("is_final").count().collect())
    assert row_counts[True] > row_counts[False] > 0
