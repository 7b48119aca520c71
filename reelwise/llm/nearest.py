"""Exact top-k vector search that prunes candidates using multi-resolution segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum over segments of
``length * ((mean difference)^2 + (std difference)^2)`` (Hwang, Han and Ahn, 2012), and shorter segments give a
tighter bound. Since the norms are known, a lower bound on the distance gives an upper bound on the inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import IntegralType

from reelwise.functions.arrays import SCORES_AT_ONCE, iter_batches, to_table
from reelwise.operators.ranking import top_k_per_group
from reelwise.operators.tiles import map_tiles, tile_grid
from reelwise.sources.files import materialize_all

METRICS = ("inner_product", "euclidean")

# Target number of vector components on each side of a tile.
VALUES_PER_BLOCK = 1 << 21

# Segment length shrinks by this factor at each resolution, down to two components.
REFINEMENT = 4

# At each resolution, this many times ``k`` of the top candidates are scored exactly to tighten the pruning threshold.
PROBES_PER_RESULT = 4

# Bounds are relaxed by this fraction of the squared norms, which is well above any floating-point rounding error.
ROUNDING_SLACK = 1e-9


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own: bool = True,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner product, or the
    negative squared distance for ``euclidean``. Integer vectors get exact ``long`` scores, and the job fails if a
    top score overflows. Ties are broken by ascending ``vec_id``. ``skip_own`` excludes the candidate with the same id
    as the query.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors, including empty
    ones, are zero-padded. Duplicate ids are resolved by keeping the lexicographically smallest vector. If either
    input is empty, so is the result. Query and candidate blocks are paired in tiles, each emitting only its local top k.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"The metric must be one of {METRICS}, and k at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    cleaned_dfs = materialize_all(
        _clean_vectors(queries, numeric_type), _clean_vectors(candidates, numeric_type)
    )
    row_counts, widths = zip(
        *(
            df.selectExpr("count(*)", "greatest(max(size(embedding)), 1)").first()
            for df in cleaned_dfs
        )
    )
    block_size = max(VALUES_PER_BLOCK // max(widths), 1)

    search = partial(
        _search_tile, k=k, metric=metric, skip_own=skip_own, width=max(widths)
    )
    tile_results = map_tiles(
        *tile_grid(*cleaned_dfs, (block_size, block_size), row_counts),
        search,
        f"query_id long, vec_id long, score {numeric_type}",
    )
    top_k = top_k_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def segment_lengths(width: int) -> list[int]:
    """Return the segment length for each resolution, from coarse to fine."""
    lengths = [2]
    while lengths[0] * REFINEMENT <= width:
        lengths.insert(0, lengths[0] * REFINEMENT)
    return lengths


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so that row distances lower-bound the true distances."""
    starts = np.arange(0, vectors.shape[1], length)
    lengths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1, dtype=float) / lengths
    sum_squared_deviations = np.add.reduceat(
        (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squared_deviations)])


def _clean_vectors(vectors: DataFrame, number: str) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS array<{number}>) AS embedding"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class _VectorBlock:
    """The vectors on one side of a tile, sorted by id, with their segment statistics at each resolution."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("vec_id")
        values = pc.list_flatten(rows["embedding"]).to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), values.dtype)
        self.vectors[
            np.arange(width)
            < pc.list_value_length(rows["embedding"]).to_numpy()[:, None]
        ] = values
        self.squared_norms = np.square(self.vectors, dtype=float).sum(axis=1)
        self.resolutions = [
            segment_statistics(self.vectors, length)
            for length in segment_lengths(width)
        ]


def _exact_scores(query: np.ndarray, candidates: np.ndarray, metric: str) -> np.ndarray:
    if metric == "euclidean":
        return -np.square(candidates - query).sum(axis=-1)
    return np.einsum("...d,...d->...", candidates, query)


def _prune_candidates(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    k: int,
    metric: str,
) -> Iterator[np.ndarray]:
    """For each query in ``rows``, yield the indices of candidates that could still be in its top ``k`` after pruning."""
    remaining = np.arange(len(candidates.ids))
    keep_mask = np.ones((len(rows), len(remaining)), bool)
    threshold = np.full((len(rows), 1), -np.inf)
    tolerance = ROUNDING_SLACK * (
        queries.squared_norms[rows, None] + candidates.squared_norms.max()
    )
    for query_stats, candidate_stats in zip(
        queries.resolutions, candidates.resolutions
    ):
        if len(remaining) <= k:
            break
        # The statistics preserve norms, so their dot product is (sum of squared norms - squared distance lower bound) / 2.
        upper_bounds = query_stats[rows] @ candidate_stats[remaining].T
        if metric == "euclidean":
            upper_bounds = (
                2 * upper_bounds
                - queries.squared_norms[rows, None]
                - candidates.squared_norms[remaining]
            )
        n_probes = min(PROBES_PER_RESULT * k, len(remaining))
        probes = remaining[
            np.argpartition(upper_bounds, -n_probes, axis=1)[:, -n_probes:]
        ]
        scores = _exact_scores(
            queries.vectors[rows, None], candidates.vectors[probes], metric
        )
        threshold = np.maximum(threshold, np.sort(scores, axis=1)[:, [-k]])
        keep_mask &= upper_bounds >= threshold - tolerance
        is_active = keep_mask.any(axis=0)
        remaining, keep_mask = remaining[is_active], keep_mask.compress(
            is_active, axis=1
        )
    return (remaining[mask] for mask in keep_mask)


def _search_tile(
    left: pa.Table, right: pa.Table, k: int, metric: str, skip_own: bool, width: int
) -> pa.Table:
    queries = _VectorBlock(left, width)
    candidates = _VectorBlock(right, width)
    if (
        queries.vectors.dtype.kind == "i"
        and queries.squared_norms.max() + candidates.squared_norms.max() > 2.0**61
    ):
        # Use Python ints to avoid silent overflow. Converting an out-of-range score back to int64 raises an error.
        queries.vectors, candidates.vectors = queries.vectors.astype(
            object
        ), candidates.vectors.astype(object)
    results = []
    for rows in iter_batches(
        np.arange(len(queries.ids)), SCORES_AT_ONCE // len(candidates.ids)
    ):
        for row, candidate_indices in zip(
            rows, _prune_candidates(queries, rows, candidates, k + skip_own, metric)
        ):
            if skip_own:
                candidate_indices = candidate_indices[
                    candidates.ids[candidate_indices] != queries.ids[row]
                ]
            scores = _exact_scores(
                queries.vectors[row], candidates.vectors[candidate_indices], metric
            )
            threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            top_k_with_ties = np.flatnonzero(scores >= threshold)
            top_k = top_k_with_ties[
                np.argsort(-scores[top_k_with_ties], kind="stable")[:k]
            ]
            results.append(
                (
                    queries.ids[row],
                    candidates.ids[candidate_indices[top_k]],
                    scores[top_k],
                )
            )
    return to_table(["query_id", "vec_id", "score"], results)
