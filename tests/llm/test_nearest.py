"""Tests for top-k nearest neighbour search, compared with brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import nearest
from tests.support import assert_rows_equal, table


def brute_force_knn(queries, candidates, k, metric):
    for query_id, query in queries:
        costs = [
            (
                (
                    -(query @ candidate)
                    if metric == "inner_product"
                    else np.square(query - candidate).sum()
                ),
                vec_id,
            )
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -cost.item())
            for rank, (cost, vec_id) in enumerate(sorted(costs)[:k], 1)
        )


@pytest.mark.parametrize(
    ("metric", "number"), [("inner_product", "long"), ("euclidean", "double")]
)
def test_top_k_matches_brute_force_across_tiles_with_ties(
    spark, monkeypatch, metric, number
):
    monkeypatch.setattr(nearest, "VALUES_PER_BLOCK", 19 * 150)
    values = np.random.default_rng(1).integers(-9, 10, (400, 19))
    values[::3] = values[0]
    rows = list(enumerate(values if number == "long" else values / 4))
    vectors = table(spark, f"vec_id long, embedding array<{number}>", rows)
    actual = nearest.top_k_search(vectors.filter("vec_id % 10 = 0"), vectors, 7, metric)
    assert_rows_equal(actual, brute_force_knn(rows[::10], rows, 7, metric))


def test_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [4.0]),
        (3, []),
        (None, [9.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors = table(spark, "vec_id long, embedding array<float>", rows).selectExpr(
        "*", "1 AS score", "2 AS _tile"
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows_equal(nearest.top_k_search(vectors, vectors, 5), expected)
    assert nearest.top_k_search(vectors, vectors.limit(0), 5).isEmpty()
    assert nearest.top_k_search(*[vectors.filter("vec_id = 1")] * 2, 5).isEmpty()


def test_long_scores_are_exact_and_overflow_raises(spark):
    rows = [
        (1, [2**31, 2**31 - 1]),
        (2, [2**31, 2**31 + 1]),
        (3, [2**62, -(2**62)]),
        (4, [2**33, 0]),
        (5, [0, 1]),
    ]
    vectors = table(spark, "vec_id long, embedding array<long>", rows)
    assert_rows_equal(
        nearest.top_k_search(vectors.limit(1), vectors.filter("vec_id <> 4"), 1),
        [(1, 1, 2, 2**63 - 1)],
    )
    with pytest.raises(Exception, match="OverflowError"):
        nearest.top_k_search(vectors.limit(1), vectors, 1).collect()


def test_lower_bounds_tighten_and_never_exceed_true_distance():
    vectors = np.random.default_rng(2).normal(size=(200, 37))
    segment_stats = [
        nearest.segment_statistics(vectors, length)
        for length in nearest.segment_lengths(37)
    ]
    distances = [
        np.square(points - points[0]).sum(axis=1)
        for points in (*segment_stats, vectors)
    ]
    assert len(segment_stats) == 3 and (np.diff(distances, axis=0) > -1e-9).all()


def test_lower_bounds_prune_most_candidates_in_clustered_block():
    rng = np.random.default_rng(3)
    values = (
        np.repeat(rng.normal(size=(50, 64)), 40, axis=0)
        + rng.normal(size=(2000, 64)) / 10
    )
    block = nearest._VectorBlock(
        pa.table({"vec_id": range(2000), "embedding": values.tolist()}), 64
    )
    assert (
        max(
            map(
                len,
                nearest._prune_candidates(
                    block, np.arange(0, 2000, 100), block, 10, "euclidean"
                ),
            )
        )
        <= 40
    )
