"""Tests that large query sets are searched in batches, each of which deletes its intermediate tables."""

import numpy as np
import pyarrow as pa

from reelwise.operators import vector_search
from reelwise.session import task_slots
from reelwise.sources.files import count_rows, materialize
from tests.support import assert_rows_equal, record_calls


def test_search_splits_queries_into_batches_and_returns_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", (100, 20))
    monkeypatch.setattr(vector_search, "WAVE_QUERIES_PER_SLOT", 100)
    rng = np.random.default_rng(1)
    queries, items = rng.normal(size=(200 * task_slots(spark), 3)), rng.normal(
        size=(120, 3)
    )
    items /= np.linalg.norm(items, axis=1, keepdims=True)
    queries_df, items_df = (
        materialize(
            spark.createDataFrame(
                pa.table({id_col: np.arange(len(vectors)), "vector": list(vectors)})
            )
        )
        for id_col, vectors in (("query_id", queries), ("item_id", items))
    )
    search_calls = record_calls(monkeypatch, vector_search, "_search_cones")
    grouping_calls = record_calls(monkeypatch, vector_search, "group_into_cones")
    discard_calls = record_calls(monkeypatch, vector_search, "discard")
    result_df = vector_search.search_top_k(
        queries_df.selectExpr("*", "2 AS depth"), items_df
    )
    exact_top_k = np.argsort(-queries @ items.T)[:, :2].tolist()
    assert_rows_equal(
        result_df.drop("score"),
        [
            (query, item)
            for query, item_ids in enumerate(exact_top_k)
            for item in item_ids
        ],
    )
    assert len(search_calls) == 2 and len(grouping_calls) == 1
    assert max(count_rows(batch_df) for batch_df, _ in search_calls) < 0.7 * len(
        queries
    )
    assert any(df is search_calls[0][0] for dfs in discard_calls for df in dfs)
