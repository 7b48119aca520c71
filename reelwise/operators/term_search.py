"""Top-k dot product search between two tables of sparse vectors over a small vocabulary.

Almost every pair of genre vectors shares a term, so joining on the term would be close to a cross join. Instead,
the tables are compared in tiles, and each task emits only its top-k candidates.

When the groups span many tiles, they are indexed with :mod:`~reelwise.operators.term_lists`. Each probe searches its most
promising block first to get a score threshold (``floor``), and then only the runs whose upper bounds meet that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelwise.functions.arrays import (
    SCORES_AT_ONCE,
    iter_batches,
    columns,
    levels,
    run_starts,
    iter_run_slices,
    to_table,
)
from reelwise.functions.scores import DECIMALS, hash_bucket
from reelwise.operators import term_lists
from reelwise.operators.joins import union_by_name
from reelwise.operators.term_lists import TERM_CLASSES, RunBounds
from reelwise.operators.tiles import (
    TileFunction,
    repartition_by_tile,
    map_tiles,
    tile_grid,
)
from reelwise.session import broadcast_object, task_slots
from reelwise.sources.files import count_rows, counted, materialize

# Probes and groups per tile. If the groups fit in a few blocks, they are searched by brute force.
BLOCK_ROWS = (65_536, 4096)
MAX_PLAIN_BLOCKS = 4

# Number of blocks whose bounds are broadcast together (at most 32 MB). Larger inputs are searched in batches of this size.
BLOCKS_AT_ONCE = 32

# Tolerance within which scores may count as tied.
_SLACK = 2 * 10.0**-DECIMALS

_PICKS = "probe_id long, group_id long, similarity double, take long"


def find_nearest_groups(
    probes: DataFrame, groups: DataFrame, sizes: tuple[int, int]
) -> DataFrame:
    """Find the groups of movies with identical vectors that can supply each probe's top ``depth`` positive dot products.

    Takes ``(probe_id, terms, weights, depth)``, ``(group_id, terms, weights, size)`` and upper bounds on their
    row counts. Returns ``(probe_id, group_id, similarity, take)``, where ``take`` is how many of the group's
    movies can rank in the top ``depth``.
    """
    if sizes[1] <= MAX_PLAIN_BLOCKS * BLOCK_ROWS[1] or not count_rows(
        groups := counted(groups)
    ):
        return map_tiles(
            *tile_grid(probes, groups, BLOCK_ROWS, sizes), _select_top_groups, _PICKS
        )

    indexed_groups = term_lists.assign_runs(groups)
    n_runs = math.ceil(count_rows(groups) / term_lists.RUN_LENGTH)
    probes = counted(
        probes.withColumns({"classes": term_lists.term_classes(), "floor": lit(0.0)})
    )
    results = []
    block_runs = max(BLOCK_ROWS[1] // term_lists.RUN_LENGTH, 1)
    for run_ids in iter_batches(range(n_runs), BLOCKS_AT_ONCE * block_runs):
        batch = indexed_groups.filter(
            col("run").between(run_ids[0], run_ids[-1])
        ).withColumn("run", col("run") - run_ids[0])
        bounds = broadcast_object(
            probes.sparkSession, RunBounds.of(batch, len(run_ids))
        )
        blocks = batch.withColumn("block", expr(f"int(run div {block_runs})"))
        search_blocks = partial(
            _visit, blocks, math.ceil(len(run_ids) / block_runs), count_rows(probes)
        )
        schema = probes.withColumn("block", lit(0).cast("long")).schema.toNullable()

        routed = materialize(
            probes.mapInArrow(partial(_route_to_best_block, bounds, block_runs), schema)
        )
        first_pass = materialize(search_blocks(routed, _select_top_groups))
        probe_stats = first_pass.groupBy("probe_id").agg(
            F.sum("take").alias("n_taken"), F.min("similarity").alias("last")
        )
        threshold = expr("greatest(floor, if(n_taken >= depth, last, 0))")
        routed = counted(
            routed.join(probe_stats, "probe_id", "left")
            .withColumn("floor", threshold)
            .select(*routed.columns)
        )
        rerouted = routed.mapInArrow(
            partial(_route_to_remaining_blocks, bounds, block_runs), schema
        )
        results = [
            *results,
            first_pass,
            search_blocks(rerouted, partial(_select_groups_with_pruning, bounds)),
        ]
        probes = routed.drop("block")
    return union_by_name(results)


def _visit(
    groups: DataFrame, width: int, n_probes: int, visits: DataFrame, pick: TileFunction
) -> DataFrame:
    """Co-partition each probe with its assigned ``block``, out of ``width`` blocks, and apply ``pick`` to each tile."""
    height = max(
        math.ceil(n_probes / BLOCK_ROWS[0]),
        math.ceil(4 * task_slots(groups.sparkSession) / width),
    )
    left = visits.withColumn(
        "_tile", (hash_bucket(height, "probe_id") * width + col("block")).cast("int")
    )
    right = groups.selectExpr(
        "*", f"explode(sequence(block, {height * width - 1}, {width})) AS _tile"
    )
    return map_tiles(
        repartition_by_tile(left, height * width),
        repartition_by_tile(right, height * width),
        pick,
        _PICKS,
    )


def _with_score_bounds(
    bounds: Broadcast, received: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    batch_size = SCORES_AT_ONCE // max(len(bounds.value.longest), TERM_CLASSES)
    return (
        (probes, *bounds.value.limits(probes))
        for batch in received
        for probes in iter_batches(batch, batch_size)
    )


def _route_to_best_block(
    bounds: Broadcast, block_runs: int, received: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for probes, lower_bounds, upper_bounds in _with_score_bounds(bounds, received):
        yield probes.append_column(
            "block",
            pa.array((lower_bounds + upper_bounds).argmax(axis=1) // block_runs),
        )


def _route_to_remaining_blocks(
    bounds: Broadcast, block_runs: int, received: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each probe once per unsearched block that has a run whose upper bound meets the probe's threshold."""
    for probes, _, upper_bounds in _with_score_bounds(bounds, received):
        block_upper_bounds = np.maximum.reduceat(
            upper_bounds, np.arange(0, upper_bounds.shape[1], block_runs), axis=1
        )
        block_upper_bounds[np.arange(len(probes)), probes["block"].to_numpy()] = 0
        rows, blocks = np.nonzero(
            _meets_threshold(block_upper_bounds, probes["floor"].to_numpy())
        )
        yield probes.drop_columns("block").take(rows).append_column(
            "block", pa.array(blocks)
        )


def _meets_threshold(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return scores > np.maximum(thresholds[:, None] - _SLACK, 0)


def _select_groups_with_pruning(
    bounds: Broadcast, probes: pa.Table, groups: pa.Table
) -> pa.Table:
    """Like :func:`_select_top_groups`, but skip the runs that cannot meet a probe's threshold."""
    groups = groups.sort_by("run")
    terms = pc.unique(pc.list_flatten(groups["terms"]))
    group_matrix, (group_ids, sizes, run_ids) = _to_dense_matrix(
        groups, terms
    ), columns(groups, "group_id", "size", "run")
    tile_bounds = bounds.value.only(run_ids[run_starts(run_ids)])
    chunks = []
    for batch in iter_batches(
        probes, 4 * SCORES_AT_ONCE // max(len(sizes), len(terms), TERM_CLASSES)
    ):
        (probe_ids, depths, thresholds), probe_matrix = columns(
            batch, "probe_id", "depth", "floor"
        ), _to_dense_matrix(batch, terms)
        candidates = []
        for run_slice, is_candidate in zip(
            iter_run_slices(run_ids),
            _meets_threshold(tile_bounds.limits(batch)[1], thresholds).T,
        ):
            rows = np.flatnonzero(is_candidate)
            scores = np.minimum(probe_matrix[rows] @ group_matrix[run_slice].T, 1.0)
            row, column = np.nonzero(_meets_threshold(scores, thresholds[rows]))
            candidates.append(
                (rows[row], run_slice.start + column, scores[row, column])
            )
        row, column, scores = map(np.concatenate, zip(*candidates))
        # Ties are broken by movie id across groups, so only groups with strictly higher scores count as ranked ahead.
        sort_keys = row << 32 | (levels(1.0) - levels(scores)).astype(int)
        order = np.argsort(sort_keys)
        offsets = np.r_[0, np.cumsum(sizes[column[order]])][
            np.searchsorted(sort_keys[order], [sort_keys, row << 32])
        ]
        take = np.minimum(sizes[column], depths[row] - (offsets[0] - offsets[1]))
        chunks.append(
            tuple(
                values[take > 0]
                for values in (probe_ids[row], group_ids[column], scores, take)
            )
        )
    return to_table(["probe_id", "group_id", "similarity", "take"], chunks)


def _select_top_groups(probes: pa.Table, groups: pa.Table) -> pa.Table:
    terms = pc.unique(pc.list_flatten(groups["terms"]))
    group_matrix = _to_dense_matrix(groups, terms)
    group_ids, sizes = columns(groups, "group_id", "size")
    chunks = []
    for rows in iter_batches(
        np.arange(probes.num_rows), SCORES_AT_ONCE // max(len(sizes), len(terms))
    ):
        batch = probes.take(rows)
        probe_ids, depths = columns(batch, "probe_id", "depth")
        scores = np.minimum(_to_dense_matrix(batch, terms) @ group_matrix.T, 1.0)
        order = np.argsort(-scores, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        sorted_sizes = sizes[order]
        # Ties are broken by movie id across groups, so only groups with strictly higher scores count as ranked ahead.
        is_new_rank = np.diff(levels(scores), axis=1, prepend=np.inf) < 0
        n_ahead = np.maximum.accumulate(
            np.where(is_new_rank, np.cumsum(sorted_sizes, axis=1) - sorted_sizes, 0),
            axis=1,
        )
        take = np.minimum(sorted_sizes, depths[:, None] - n_ahead)
        selected = np.nonzero((take > 0) & (scores > 0))
        chunks.append(
            (
                probe_ids[selected[0]],
                group_ids[order[selected]],
                scores[selected],
                take[selected],
            )
        )
    return to_table(["probe_id", "group_id", "similarity", "take"], chunks)


def _to_dense_matrix(vectors: pa.Table, terms: pa.Array) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one column per entry of ``terms``, dropping all other terms."""
    term_indices = (
        pc.index_in(pc.list_flatten(vectors["terms"]), terms)
        .fill_null(len(terms))
        .to_numpy()
    )
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    dense = np.zeros((vectors.num_rows, len(terms) + 1))
    dense[rows, term_indices] = pc.list_flatten(vectors["weights"]).to_numpy()
    return dense[:, :-1]
