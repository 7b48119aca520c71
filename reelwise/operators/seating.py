"""Distribute user rating histories to the tiles that need them.

A self-join on ratings emits every pair of a movie's raters, or of a user's movies. The neighbour models
avoid this with tiling. Each user gets an *assignment* to every movie they contribute to, a hot movie's
assignments are split into *shards*, and the shards are hashed into evenly loaded tiles. A user's history is
shuffled once to each assigned tile. Each task aggregates its tile and emits only top-k candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelwise.functions.histories import COMPACT, compact
from reelwise.operators.joins import repartition_for_parallelism
from reelwise.operators.tiles import TileFunction, repartition_by_tile, map_tiles
from reelwise.session import task_slots

# Maximum length of an aggregated history. Each model has an exact fallback for users above this limit.
MAX_HISTORY = 100_000

# Target number of history entries per tile, and the minimum that justifies a separate task.
ENTRIES_PER_TILE = 8_000_000
MIN_ENTRIES_PER_TILE = 100_000

# Cap on an assignment's estimated cost in entries, since long histories are mostly searched rather than scanned.
MAX_SEAT_ENTRIES = 4096


def aggregate_histories(ratings: DataFrame, *keys: str) -> DataFrame:
    """Collect sorted ``movie_ids`` and their ``ratings`` per user and ``keys``. Callers must bound the group size."""
    return aggregate_partitioned_histories(
        repartition_for_parallelism(ratings, "user_id", *keys), *keys
    )


def aggregate_partitioned_histories(ratings: DataFrame, *keys: str) -> DataFrame:
    """Collect histories like :func:`aggregate_histories`, for ratings already partitioned by user."""
    entries = expr("sort_array(collect_list(struct(movie_id, rating))) AS entries")
    histories = ratings.groupBy("user_id", *keys).agg(entries)
    return histories.selectExpr(
        "user_id", *keys, "entries.movie_id AS movie_ids", "entries.rating AS ratings"
    )


def choose_tile_count(spark: SparkSession, entries: float) -> int:
    """Choose a tile count that keeps tiles small and, given enough work, is a multiple of the task slots."""
    slots = task_slots(spark)
    if entries < slots * MIN_ENTRIES_PER_TILE:
        return max(1, math.ceil(entries / MIN_ENTRIES_PER_TILE))
    return slots * math.ceil(entries / ENTRIES_PER_TILE / slots)


def map_tile_assignments(
    assignments: DataFrame,
    histories: DataFrame,
    n_tiles: int,
    tile_fn: TileFunction,
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to each ``_tile``'s assignments and the compacted histories of the assigned users."""
    keys = [
        column for column in histories.columns if column not in ("movie_ids", "ratings")
    ]
    tile_users = repartition_for_parallelism(
        assignments.select("_tile", *keys), *keys
    ).distinct()
    compacted = histories.mapInArrow(
        compact, f"{histories.select(*keys).schema.toDDL()}, {COMPACT}"
    )
    tile_histories = compacted.join(tile_users.hint("shuffle_hash"), keys)
    return map_tiles(
        repartition_by_tile(assignments, n_tiles),
        repartition_by_tile(tile_histories, n_tiles),
        tile_fn,
        schema,
    )
