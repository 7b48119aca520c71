"""Tests that per-task state for user-genre aggregation stays bounded as ratings grow."""

import re

from reelwise.operators import joins, like_model
from tests.support import capture_executed_plans


def test_user_genre_aggregation_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_GROUPING", 10)
    residuals = spark.range(700).selectExpr(
        "id % 5 AS user_id", "array('war') AS labels", "1D AS residual"
    )
    plans = "".join(
        capture_executed_plans(
            monkeypatch, lambda: like_model._build_user_features(residuals, 700)
        )
    )
    assert re.search(r"hashpartitioning\(user_id#\d+L, genre#\d+, 70\)", plans)
