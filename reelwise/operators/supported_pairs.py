"""Compute co-rating sums for all movie pairs that meet a minimum support, generating each pair once.

Movies are indexed by descending rating count, and each pair is aggregated in the tile of its less-rated movie. That tile
needs only the prefix of each rater's history up to that movie. A hot movie has few lower-indexed partners, so sharding
its raters produces few partial sums. Each block of users sends one *payload* per tile, in which the delta-encoded movie
indices compress well.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit

from reelwise.functions.arrays import (
    columns,
    delta_decode,
    expand_ranges,
    ranks_in_runs,
    iter_run_slices,
    delta_encode,
    to_table,
)
from reelwise.functions.scores import hash_bucket
from reelwise.operators import seating
from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import with_position
from reelwise.operators.tiles import repartition_by_tile
from reelwise.session import task_slots
from reelwise.sources.files import materialize, observed

# Approximate limits per user block: its input ratings, and its output volume as a multiple of one tile's input.
RATINGS_PER_BLOCK = 1_000_000
TILES_PER_BLOCK = 8

_PAIR_SUM_TYPES = {
    "number": "int",
    "partner": "int",
    "support": "long",
    "xy": "double",
    "xx": "double",
    "yy": "double",
}


def compute_pair_sums(
    ratings: DataFrame,
    min_support: int,
    n_ratings: int,
    n_entries: float,
    entries_per_shard: int,
) -> DataFrame:
    """Return ``(movie_id, neighbor_id, support, xy, xx, yy)`` in both directions for pairs that meet ``min_support``.

    Expects ``n_ratings`` materialized current ratings, which expand to about ``n_entries`` history entries in total.
    """
    spark = ratings.sparkSession
    raters_per_shard = math.ceil(
        entries_per_shard * max(n_ratings, 1) / max(n_entries, 1)
    )
    n_tiles = seating.choose_tile_count(spark, n_entries)
    min_blocks = math.ceil(
        max(n_ratings / RATINGS_PER_BLOCK, n_tiles / TILES_PER_BLOCK)
    )
    n_blocks = max(min_blocks, min(n_tiles, task_slots(spark)))
    rater_counts = materialize(
        ratings.groupBy("movie_id").count().filter(f"count >= {min_support}")
    )
    movies, metrics = observed(
        with_position(rater_counts, [desc("count"), "movie_id"]).selectExpr(
            "movie_id",
            "int(position) AS number",
            f"int(ceil(count / {raters_per_shard})) AS n_shares",
        ),
        n_hits=count_if(col("n_shares") > 1),
    )
    assignments = salted_join(ratings, movies, "movie_id").select(
        "user_id",
        "number",
        (
            (col("number") + hash_bucket(col("n_shares"), lit("share"), "user_id"))
            % n_tiles
        ).alias("target"),
        "rating",
        hash_bucket(n_blocks, "user_id").alias("_tile"),
    )
    payloads = (
        repartition_by_tile(assignments, n_blocks)
        .groupBy("_tile")
        .applyInArrow(
            _encode_tile_histories,
            "_tile int, size long, steps binary, ratings binary, width int",
        )
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _PAIR_SUM_TYPES.items())
    aggregator = _make_pair_aggregator(metrics.n_rows, metrics.n_hits, min_support)
    tile_sums = materialize(
        repartition_by_tile(payloads, n_tiles)
        .groupBy("_tile")
        .applyInArrow(aggregator, schema)
    )

    sum_exprs = (F.sum(name).alias(name) for name in tile_sums.columns[2:])
    hot_movie_sums = (
        tile_sums.filter(f"number <= {metrics.n_hits}")
        .groupBy("number", "partner")
        .agg(*sum_exprs)
    )
    sums = tile_sums.filter(f"number > {metrics.n_hits}").union(
        materialize(hot_movie_sums.filter(f"support >= {min_support}"))
    )
    id_lookup = movies.select("number", "movie_id")
    sums_with_ids = salted_join(
        salted_join(sums, id_lookup, "number"),
        id_lookup.toDF("partner", "neighbor_id"),
        "partner",
    )
    reversed_pair = "struct(neighbor_id AS movie_id, movie_id AS neighbor_id, support, xy, yy AS xx, xx AS yy)"
    return sums_with_ids.selectExpr(
        f"inline(array(struct(movie_id, neighbor_id, support, xy, xx, yy), {reversed_pair}))"
    )


def _encode_tile_histories(seats: pa.Table) -> pa.Table:
    """Encode one payload per tile, holding each user's history up to their last movie assigned to that tile.

    The two low bits of each delta are flags: bit 1 marks the start of a history and bit 0 an assignment to the tile.
    """
    seats = seats.sort_by([("user_id", "ascending"), ("number", "ascending")])
    user_ids, movie_indices, target_tiles, ratings = columns(
        seats, "user_id", "number", "target", "rating"
    )
    offsets = ranks_in_runs(user_ids) - 1
    deltas = delta_encode(
        movie_indices.astype(np.uint32), np.flatnonzero(offsets == 0)
    ) << 2 | (offsets == 0) * np.uint32(2)
    if (ratings.astype(np.float16) == ratings).all():
        ratings = ratings.astype(np.float16)
    assigned_idx = np.flatnonzero(offsets)
    assigned_idx, rows = (
        assigned_idx[np.argsort(target_tiles[assigned_idx], kind="stable")],
        [],
    )
    for tile_entries in (
        assigned_idx[group]
        for group in iter_run_slices(target_tiles[assigned_idx])
        if len(assigned_idx)
    ):
        last_idx = tile_entries[
            np.diff(tile_entries - offsets[tile_entries], append=-1) != 0
        ]
        tile = target_tiles[tile_entries[0]]
        _, prefix_idx = expand_ranges(
            last_idx - offsets[last_idx], offsets[last_idx] + 1
        )
        flagged_deltas = deltas[prefix_idx] | (target_tiles[prefix_idx] == tile)
        rows.append(
            (
                tile,
                len(prefix_idx),
                _compress_array(flagged_deltas),
                _compress_array(ratings[prefix_idx]),
                ratings.itemsize,
            )
        )
    dtypes = {
        "_tile": "int32",
        "size": "int64",
        "steps": "binary",
        "ratings": "binary",
        "width": "int32",
    }
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(dtypes.items())
        }
    )


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle an array (all first bytes, then all second bytes, and so on) and compress it with zstd."""
    return pa.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_array(compressed: bytes, size: int, dtype: str) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, size * np.dtype(dtype).itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(-1, size).T.copy().view(dtype).ravel()


def _make_pair_aggregator(
    n_movies: int, n_hot_movies: int, min_support: int
) -> Callable[[pa.Table], pa.Table]:
    def aggregate_tile(payloads: pa.Table) -> pa.Table:
        """Sum a tile's pairs that meet ``min_support``. Hot movie shards keep all pairs, since their sums are partial."""
        rows = payloads.to_pylist()
        deltas = np.concatenate(
            [_decompress_array(row["steps"], row["size"], "u4") for row in rows]
        )
        ratings = np.concatenate(
            [
                _decompress_array(row["ratings"], row["size"], f"f{row['width']}")
                for row in rows
            ]
        )
        history_starts = np.flatnonzero(deltas & 2)
        assigned_idx = np.flatnonzero(deltas & 3 == 1)
        movie_indices = delta_decode(
            np.right_shift(deltas, 2, out=deltas), history_starts
        ).view(np.int32)
        assigned_idx = assigned_idx[
            np.argsort(movie_indices[assigned_idx], kind="stable")
        ]
        prefix_starts = history_starts[
            np.searchsorted(history_starts, assigned_idx) - 1
        ]
        slot_by_partner = np.zeros(n_movies + 1, int)
        results = []
        for group in iter_run_slices(movie_indices[assigned_idx]):
            movie_index = movie_indices[assigned_idx[group.start]]
            rater_idx, entry_idx = expand_ranges(
                prefix_starts[group], assigned_idx[group] - prefix_starts[group]
            )
            # Use one representative entry per partner as its accumulator slot, which groups entries without sorting.
            partners = movie_indices[entry_idx]
            slot_by_partner[partners] = np.arange(len(partners))
            slots = slot_by_partner[partners]
            supported_idx = np.flatnonzero(
                np.bincount(slots)[slots]
                >= (1 if movie_index <= n_hot_movies else min_support)
            )
            x, y = ratings[assigned_idx[group]].astype(float)[
                rater_idx[supported_idx]
            ], ratings[entry_idx[supported_idx]].astype(float)
            unique_partners = partners[
                supported_idx[slots[supported_idx] == supported_idx]
            ]
            slot_by_partner[unique_partners] = np.arange(len(unique_partners))
            slots = slot_by_partner[partners[supported_idx]]
            sums = (
                np.bincount(slots, term).astype(float) for term in (x * y, x * x, y * y)
            )
            results.append((movie_index, unique_partners, np.bincount(slots), *sums))
        return to_table(list(_PAIR_SUM_TYPES), results)

    return aggregate_tile
