"""Tests for dense vector search: correctness against brute force and effectiveness of cone pruning."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest

from reelwise.functions.arrays import levels
from reelwise.functions.scores import highest
from reelwise.operators import vector_search
from reelwise.operators.ranking import top_k_per_group
from reelwise.sources.files import materialize
from tests.support import assert_rows_equal


def generate_random_vectors(spark, id_col, size, seed):
    vectors = np.random.default_rng(seed).normal(size=(size, 4))
    return (
        materialize(
            spark.createDataFrame(
                pa.table({id_col: np.arange(size), "vector": list(vectors)})
            )
        ),
        vectors,
    )


def test_returns_only_top_k_per_query_across_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", (100, 50))
    monkeypatch.setattr(vector_search, "CONE_TILE_ROWS", (100, 100), raising=False)
    (queries_df, queries), (items_df, items) = generate_random_vectors(
        spark, "query_id", 40, 1
    ), generate_random_vectors(spark, "item_id", 400, 2)
    result_df = vector_search.search_top_k(
        queries_df.selectExpr("*", "20 AS depth"), items_df
    )
    exact_top_k = np.argsort(-queries @ items.T)[:, :20].tolist()
    assert_rows_equal(
        result_df.drop("score"),
        [
            (query, item)
            for query, item_ids in enumerate(exact_top_k)
            for item in item_ids
        ],
    )
