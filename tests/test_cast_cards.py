"""Tests that movie pairs are scored inline, falling back to joins only for oversized casts."""

import pytest

from reelwise.operators import cast
from reelwise.queries import content
from reelwise.queries.sql_parts import tfidf_cte
from tests.support import (
    record_calls,
    collect_ranked_lists,
    recall_at_n,
    fetch_sql_rows,
)


@pytest.mark.parametrize("max_cast", [2, 10**6])
def test_falls_back_to_join_only_for_oversized_casts(
    spark, odd_dir, monkeypatch, max_cast
):
    monkeypatch.setattr(cast, "FIRST_READ", 3)
    monkeypatch.setattr(cast, "MAX_CAST_ON_CARD", max_cast)
    join_calls = record_calls(monkeypatch, cast, "_cast_parts")
    exact_scores = fetch_sql_rows(
        odd_dir,
        f"WITH {tfidf_cte(with_cast=True)} FROM cosines WHERE seed_id <> movie_id",
    )
    assert (
        recall_at_n(
            collect_ranked_lists(content.approx_multi_field_neighbors(spark, odd_dir)),
            exact_scores,
        )
        == 1
    )
    assert bool(join_calls) == (max_cast == 2)
