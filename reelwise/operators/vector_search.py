"""The highest dot products between two tables of dense vectors, exactly.

Items are read longest first, in stretches that grow. A dot product is at most the product of the two lengths, so a
query drops out once the items that are left are too short to beat its last score. After the first stretch, items are
also grouped by direction, and a query meets only the :mod:`~reelwise.operators.cones` that could beat that score.
Between stretches, a query's best items so far are one row. Many queries are searched in *waves*, one after the other,
so that only the finished lists pile up on the disks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    lit,
    transform,
    try_divide,
)

from reelwise.functions.arrays import (
    SCORES_AT_ONCE,
    iter_batches,
    columns,
    flat,
    list_lengths,
    levels,
    to_matrix,
    lengths_to_offsets,
    expand_ranges,
    ranks_in_runs,
    to_list_array,
)
from reelwise.functions.scores import DECIMALS, hash_bucket
from reelwise.operators.cones import ConeBounds, group_into_cones
from reelwise.operators.joins import union_by_name
from reelwise.operators.ranking import with_position
from reelwise.operators.tiles import repartition_by_tile, map_tiles, tile_grid
from reelwise.session import task_slots
from reelwise.sources.files import count_rows, counted, discard, materialize

# Queries and items in one tile. The first stretch is one tile wide, and each reaches this many times further.
BLOCK_ROWS = (32_768, 8192)
STRETCH_GROWTH = 8

# No stretch is more tiles wide, which bounds the sample that its cones are learned from.
MAX_STRETCH_TILES = 256

# The queries, and the items in cones, that meet in one task. Each side is copied once per piece of the other.
CONE_TILE_ROWS = (131_072, 262_144)

# The queries of one wave, for each task slot.
WAVE_QUERIES_PER_SLOT = 100_000

# The queries that a task searches for at a time. Their numbers have to fit 16 bits.
QUERIES_AT_ONCE = 8192

# Scores this close may count as tied.
_SLACK = 2 * 10.0**-DECIMALS

# A list's ``floor`` is its last score if it has ``depth`` items, and else minus infinity.
_LISTS = "query_id long, depth long, floor double, item_ids array<long>, scores array<double>"

# Scored items: the number of each one's query, its place among the task's items, and its score.
_ScoredItems = tuple[np.ndarray, np.ndarray, np.ndarray]


def l2_norm(name: str) -> Column:
    """The Euclidean length of a vector."""
    return expr(f"sqrt(aggregate(`{name}`, 0D, (total, x) -> total + x * x))")


def l2_normalize(name: str) -> Column:
    """A vector scaled to length 1; a zero vector stays as it is."""
    return transform(name, lambda x: coalesce(try_divide(x, l2_norm(name)), lit(0.0)))


def search_top_k(queries: DataFrame, items: DataFrame) -> DataFrame:
    """``(query_id, item_id, score)``: at least each query's ``depth`` best items; the lowest ids among equals.

    Takes stored ``(query_id, vector, depth)`` and ``(item_id, vector)``. No query's best depend on the other queries.
    """
    is_deep = col("depth") > BLOCK_ROWS[1]
    queries = queries.withColumn("excluded", array().cast("array<long>"))
    # The list of a query that is deeper than a tile need not fit a row, so it gets one from every tile instead.
    lists = search_top_k_lists(queries.filter(~is_deep), items).union(
        _search_tiles(queries.filter(is_deep), items)
    )
    return lists.selectExpr(
        "query_id", "inline(arrays_zip(item_ids, scores)) AS (item_id, score)"
    )


def search_top_k_lists(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Like :func:`best_matches`, with the ``item_ids`` and ``scores`` of each query's best items in one row.

    Each query also has a list of ``excluded`` item ids. The caller bounds that list and the ``depth``.
    """
    (longest_items, _), *later = _split_by_norm(items)
    return (
        _search_norm_buckets(queries, longest_items, later)
        if later
        else _search_tiles(queries, items)
    )


def _search_tiles(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Each query's list from each tile of the items."""
    return map_tiles(
        *tile_grid(queries, items, BLOCK_ROWS, widen=False), _top_k_in_tile, _LISTS
    )


def _search_norm_buckets(
    queries: DataFrame, first: DataFrame, later: list[tuple[DataFrame, int]]
) -> DataFrame:
    """Each query's one stored list from all stretches."""
    slots = task_slots(queries.sparkSession)
    n_waves = max(math.ceil(count_rows(queries) / (WAVE_QUERIES_PER_SLOT * slots)), 1)
    cones = [
        cache(partial(group_into_cones, stretch, n_items, BLOCK_ROWS[1]))
        for stretch, n_items in later
    ]
    finished, stale = [], []
    for wave in range(n_waves):
        discard(*stale)
        waiting = (
            queries.filter(hash_bucket(n_waves, lit("wave"), "query_id") == wave)
            if n_waves > 1
            else queries
        )
        lists = counted(_search_tiles(waiting, first))
        stale = []
        n_tiles = max(math.ceil(count_rows(lists) / BLOCK_ROWS[0]), slots)
        for (stretch, _), grouped in zip(later, cones):
            longest = stretch.agg(F.max(l2_norm("vector"))).scalar()
            hopeful = l2_norm("vector") * longest + _SLACK >= col("floor")
            waiting = counted(
                waiting.drop("floor")
                .join(lists.select("query_id", "floor"), "query_id")
                .filter(hopeful)
            )
            stale.append(waiting)
            if not count_rows(waiting):
                break
            both = lists.union(_search_cones(waiting, grouped()))
            tiles = repartition_by_tile(
                both.withColumn("_tile", hash_bucket(n_tiles, "query_id")), n_tiles
            )
            earlier = lists
            lists = materialize(
                tiles.groupBy("_tile").applyInArrow(_merge_top_k_lists, _LISTS)
            )
            discard(earlier)
        finished.append(lists)
    return union_by_name(finished)


def _split_by_norm(items: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """The items from the longest down, in stretches with their sizes."""
    size = count_rows(items)
    start = 0
    end = BLOCK_ROWS[1]
    if size <= end:
        yield items, size
        return
    numbered = with_position(
        items.withColumn("length", l2_norm("vector")), [desc("length"), "item_id"]
    )
    while start < size:
        yield numbered.filter(f"position > {start} AND position <= {end}").select(
            *items.columns
        ), min(end, size) - start
        start = end
        end = min(end * STRETCH_GROWTH, end + MAX_STRETCH_TILES * BLOCK_ROWS[1])


def _search_cones(queries: DataFrame, cones: DataFrame) -> DataFrame:
    """From each tile of the cones, each query's list of the best items that reach its floor, if any do."""
    sizes = count_rows(queries), cones.agg(F.sum(F.size("item_ids"))).first()[0]
    keyed = cones.selectExpr("item_ids[0] AS first_id", "*")
    return map_tiles(
        *tile_grid(queries, keyed, CONE_TILE_ROWS, sizes, widen=False),
        _top_k_in_cones,
        _LISTS,
    )


class _Exclusions:
    """Which of a task's items each of its queries must not get."""

    def __init__(self, queries: pa.Table, item_ids: np.ndarray):
        self.lengths = list_lengths(queries["excluded"])
        self.starts = lengths_to_offsets(self.lengths)
        self.places = (
            pc.index_in(pc.list_flatten(queries["excluded"]), pa.array(item_ids))
            .fill_null(-1)
            .to_numpy()
        )

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The excluded pairs of some queries, as indexes into ``rows`` and into the items."""
        row, entries = expand_ranges(self.starts[rows], self.lengths[rows])
        places = self.places[entries]
        return row[places >= 0], places[places >= 0]


def _top_k_in_cones(queries: pa.Table, cones: pa.Table) -> pa.Table:
    query_ids, depths, floors = columns(queries, "query_id", "depth", "floor")
    vectors = to_matrix(queries["vector"])
    bounds = ConeBounds.of(cones)
    ends = np.cumsum(list_lengths(cones["item_ids"]))
    item_ids = flat(cones["item_ids"])
    starts = np.r_[0, ends]
    exclusions = _Exclusions(queries, item_ids)
    items = np.split(flat(cones["vectors"]).reshape(-1, vectors.shape[1]), ends)
    lists = []
    # Queries with like needs are searched together, since the least need among them decides which cones are skipped.
    for rows in iter_batches(
        np.argsort(bounds.needs(vectors, floors - _SLACK)), QUERIES_AT_ONCE
    ):
        left, bars = vectors[rows], floors[rows] - _SLACK
        reached = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        n_reached = 0
        best = partial(
            _top_k_with_exclusions, depths[rows], item_ids, exclusions.of(rows)
        )
        for cone, hopeful in bounds.within_reach(left, bars):
            # Items that point the same way all fall into one cone, which can then hold a whole block.
            for some in iter_batches(hopeful, SCORES_AT_ONCE // 4 // len(items[cone])):
                scores = items[cone] @ left.take(some, axis=0).T
                cells = np.flatnonzero(scores >= bars[some])
                item, query = np.divmod(cells, len(some))
                reached.append(
                    (some[query], starts[cone] + item, scores.ravel()[cells])
                )
                if (n_reached := n_reached + len(cells)) > SCORES_AT_ONCE // 4:
                    reached, n_reached = [best(reached)], 0
        row, places, scores = best(reached)
        lists.append(
            _to_list_table(query_ids[rows], depths[rows], row, item_ids[places], scores)
        )
    return pa.concat_tables(lists)


def _top_k_in_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
    queries = queries.sort_by("depth")
    query_ids, depths = columns(queries, "query_id", "depth")
    (item_ids,) = columns(items, "item_id")
    left = to_matrix(queries["vector"])
    right = to_matrix(items["vector"]).T.copy()
    exclusions = _Exclusions(queries, item_ids)
    lists = []
    for rows in iter_batches(
        np.arange(len(query_ids)), min(SCORES_AT_ONCE // len(item_ids), QUERIES_AT_ONCE)
    ):
        scores = left[rows] @ right
        scores[exclusions.of(rows)] = -np.inf
        deepest = min(int(depths[rows[-1]]), len(item_ids))
        # The best of each of some groups of items give a bar nearly as high as all items would.
        n_groups = min(max(8 * deepest, 256), len(item_ids))
        tops = (
            scores[:, : len(item_ids) // n_groups * n_groups]
            .reshape(len(rows), -1, n_groups)
            .max(axis=1)
        )
        bars = np.maximum(
            np.partition(tops, -deepest, axis=1)[:, -deepest], np.finfo(float).min
        )
        row, column = np.divmod(
            np.flatnonzero(scores >= bars[:, None] - _SLACK), len(item_ids)
        )
        found = row, item_ids[column], scores[row, column]
        best = _top_k_indices(depths[rows], *found)
        lists.append(
            _to_list_table(
                query_ids[rows], depths[rows], *(values[best] for values in found)
            )
        )
    return pa.concat_tables(lists).combine_chunks()


def _merge_top_k_lists(lists: pa.Table) -> pa.Table:
    """One list for each query that has any."""
    lists = lists.sort_by("query_id")
    query_ids, firsts, owners = np.unique(
        lists["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    depths = lists["depth"].to_numpy()[firsts]
    merged = []
    for rows in iter_batches(np.arange(len(query_ids)), QUERIES_AT_ONCE):
        start, stop = np.searchsorted(owners, [rows[0], rows[-1] + 1])
        some = lists.slice(start, stop - start)
        row = np.repeat(owners[start:stop] - rows[0], list_lengths(some["scores"]))
        found = row, flat(some["item_ids"]), flat(some["scores"])
        best = _top_k_indices(depths[rows], *found)
        merged.append(
            _to_list_table(
                query_ids[rows], depths[rows], *(values[best] for values in found)
            )
        )
    return pa.concat_tables(merged)


def _top_k_with_exclusions(
    depths: np.ndarray,
    item_ids: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    parts: list[_ScoredItems],
) -> _ScoredItems:
    """The :func:`_best` of the scored items that are not excluded."""
    row, places, scores = map(np.concatenate, zip(*parts))
    is_excluded = pc.is_in(
        row << 32 | places, pa.array(excluded[0] << 32 | excluded[1])
    )
    kept = np.flatnonzero(~is_excluded.to_numpy(zero_copy_only=False))
    kept = kept[_top_k_indices(depths, row[kept], item_ids[places[kept]], scores[kept])]
    return row[kept], places[kept], scores[kept]


def _top_k_indices(
    depths: np.ndarray, row: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Query by query, where its ``depth`` best items stand, from the highest score down; lowest ids among equals."""
    level = levels(scores)
    order = np.argsort(-level)
    order = order[np.argsort(row[order].astype(np.uint16), kind="stable")]
    ties = np.flatnonzero((np.diff(row[order]) == 0) & (np.diff(level[order]) == 0))
    is_tied = np.zeros(len(order), bool)
    is_tied[ties] = is_tied[ties + 1] = True
    tied = order[is_tied]
    order[is_tied] = tied[np.lexsort((item_ids[tied], -level[tied], row[tied]))]
    return order[ranks_in_runs(row[order]) <= depths[row[order]]]


def _to_list_table(
    query_ids: np.ndarray,
    depths: np.ndarray,
    row: np.ndarray,
    item_ids: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    counts = np.bincount(row, minlength=len(query_ids))
    query_ids, depths, counts = (
        values[counts > 0] for values in (query_ids, depths, counts)
    )
    floors = np.where(
        counts == depths, scores[lengths_to_offsets(counts)[1:] - 1], -np.inf
    )
    values = [
        query_ids,
        depths,
        floors,
        to_list_array(item_ids, counts),
        to_list_array(scores, counts),
    ]
    return pa.table(values, ["query_id", "depth", "floor", "item_ids", "scores"])
