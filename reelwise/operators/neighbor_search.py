"""Exact k-nearest-neighbour search: for each user-movie pair, find the movie's raters most similar to the user.

Similarity is the cosine of two users' ratings over their co-rated movies, with ties broken by lowest id. A
popular movie connects almost all users, so the full similarity matrix is never built. Instead, each pair is
routed to the cheapest of four exact strategies.

*Panel scan.* Users with exactly one co-rated movie have a similarity of 1. A movie's raters are therefore read in
id order, in fixed-size batches called *panels*, until ``k`` perfect matches are found: no later rater can outrank
those. The scan stops early for users who overlap with many others. The running top ``k`` is carried between passes,
so no panel is read twice, and later panels return only raters who beat the current k-th neighbour. Later panels are
read several at a time, at a cost that depends on how many raters overlap with the user; see
:mod:`reelwise.operators.panels`.

*Graph walk.* A user who overlaps with few others has a small join fan-out, or *reach*: the total number of ratings
of the movies they rated. Joining those movies to their raters, and then to those raters' movies, is cheap.

*Block sweep.* Users with many query pairs, typically those with long histories, would be compared with the same
raters repeatedly. They are compared with each rater once instead; see :mod:`reelwise.operators.sweeps`. If their
pairs cover much of a large catalogue, the similarities are sent to the movies; see :mod:`reelwise.operators.convoys`.

*Bulk gather.* A batch as large as a test split would scan nearly every rater of every movie. Its query users and
raters are co-located in a single shuffle instead; see :mod:`reelwise.operators.gatherings`.

Heavy users (``outsized``) have too many ratings to pack into one row. Their own pairs use the graph walk, and they
are added as candidate neighbours through a separate join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    approx_count_distinct,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from reelwise.functions.scores import hash_bucket, highest, is_at_least
from reelwise.operators import convoys, gatherings, seating, sweeps
from reelwise.operators.joins import (
    salted_join,
    repartition_for_parallelism,
    union_by_name,
    ensure_materialized,
)
from reelwise.operators.panels import LISTS, read_tile
from reelwise.operators.ranking import top_k_per_group, with_position
from reelwise.operators.ratings import USER_MOVIE_KEYS
from reelwise.session import run_concurrently
from reelwise.sources.files import (
    count_rows,
    counted,
    materialize,
    observed,
    materialize_lazily,
)

# Raters per panel, query users per shard (the ``share`` column), and the growth factor of scan depth per pass.
PANEL_SIZE = 1000
ASKERS_PER_SHARE = 1024
DEEPENING = 16

# Later panels are merged into one read as long as their raters have at most this many history entries in total.
ENTRIES_PER_READING = 1_000_000

# Cost model: one joined row costs about as much as scanning this many raters in later panels.
RATERS_PER_JOINED_ROW = 2000

# Below this many joined rows, a graph walk is cheaper than starting another scan.
MIN_ROWS_PER_SCAN = 3_000_000

# At or above this many pairs per query user, shuffling similarities is cheaper than a sweep's replication of ratings.
PAIRS_PER_CONVOY_ASKER = 16_000

# Bulk gather requires at least this many pairs, and at most this many indexed ratings per pair.
MIN_GATHERED_PAIRS = 50_000
RATINGS_PER_GATHERED_PAIR = 10

# Up to this many pairs per user, a graph walk looks up the queried movies instead of reading all neighbour ratings.
MAX_LOOKUPS_PER_USER = 4

_FIGURES = ("n_users", "n_ratings", "mean_rating", "mean_overlap")


def user_similarity(
    own: DataFrame, others: DataFrame, min_support: int = 1
) -> DataFrame:
    """Return ``(user_id, neighbor_id, similarity, support)`` between the users of two tables of current ratings.

    Every pair of users with at least ``min_support`` co-rated movies gets a row, including self-pairs, so ``own``
    should contain few users or users with a small join fan-out.
    """
    user_ratings = materialize(own.selectExpr("user_id", "movie_id", "rating AS x"))
    co_ratings = salted_join(
        others, user_ratings.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    # Partition by neighbour so that the aggregation needs no shuffle after a broadcast join.
    neighbor_ratings = repartition_for_parallelism(
        co_ratings.selectExpr("user_id AS neighbor_id", "movie_id", "rating AS y"),
        "neighbor_id",
    )
    return (
        salted_join(neighbor_ratings, user_ratings, "movie_id")
        .groupBy("user_id", "neighbor_id")
        .agg(
            expr("sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS similarity"),
            count("*").alias("support"),
        )
        .filter(f"support >= {min_support}")
    )


@dataclass(frozen=True)
class RaterIndex:
    """An index of current ratings, built once and reused across neighbour searches."""

    ratings: DataFrame  # user_id, movie_id, rating
    movies: DataFrame  # movie_id, n_raters, lowest_rating, highest_rating
    first_panels: Callable[
        [], DataFrame
    ]  # user_id, movie_id, rating, panel; lazy, as only scans need them
    outsized: DataFrame | None  # user_id of heavy users; None if there are none
    blocks: sweeps.RaterBlocks
    n_users: int
    n_ratings: int
    mean_rating: float | None
    mean_overlap: float  # average number of co-rated movies per pair of users

    @classmethod
    def of(cls, ratings: DataFrame) -> RaterIndex:
        """Build an index from materialized current ratings."""
        ratings = ratings.select(*USER_MOVIE_KEYS, "rating")
        movie_aggs = (
            "count(*) AS n_raters",
            "min(rating) AS lowest_rating",
            "max(rating) AS highest_rating",
        )
        movies, metrics = observed(
            ratings.groupBy("movie_id").agg(
                *map(expr, movie_aggs), F.sum("rating").alias("total")
            ),
            n_ratings=expr("nvl(sum(n_raters), 0)"),
            n_meetings=expr("nvl(sum(pow(n_raters, 2)), 0)"),
            mean_rating=expr("sum(total) / sum(n_raters)"),
        )
        # A user has at most one current rating per movie, so a small catalogue cannot have heavy users.
        heavy_users = (
            _find_heavy_users(ratings, metrics.n_ratings)
            if metrics.n_rows > seating.MAX_HISTORY
            else None
        )
        regular_ratings = _exclude_users(ratings, heavy_users)
        blocks = sweeps.RaterBlocks.of(regular_ratings, metrics.n_ratings)
        first_raters = top_k_per_group(
            regular_ratings, ["movie_id"], ["user_id"], PANEL_SIZE
        )
        first_panels = materialize_lazily(
            first_raters.selectExpr(*USER_MOVIE_KEYS, "rating", "0 AS panel")
        )

        n_users = count_rows(blocks.histories) + (
            0 if heavy_users is None else count_rows(heavy_users)
        )
        stats = (
            n_users,
            metrics.n_ratings,
            metrics.mean_rating,
            metrics.n_meetings / max(n_users, 1) ** 2,
        )
        return cls(
            ratings, movies.drop("total"), first_panels, heavy_users, blocks, *stats
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames required by :meth:`restore`, keyed by name."""
        attributes = {
            **vars(self),
            **vars(self.blocks),
            "first_panels": self.first_panels(),
        }
        return {
            name: value
            for name, value in attributes.items()
            if isinstance(value, DataFrame)
        }

    def figures(self) -> dict[str, float | None]:
        """Return the scalar metadata required by :meth:`restore`, keyed by name."""
        stats = {name: getattr(self, name) for name in _FIGURES}
        block_layout = {
            "n_blocks": self.blocks.n_blocks,
            "entries_per_seat": self.blocks.entries_per_seat,
        }
        return {**stats, **block_layout, "panel_size": PANEL_SIZE}

    @classmethod
    def restore(
        cls, tables: Mapping[str, DataFrame], figures: Mapping[str, float | None]
    ) -> RaterIndex:
        """Rebuild an index from the saved output of :meth:`tables` and :meth:`figures`."""
        if figures["panel_size"] != PANEL_SIZE:
            raise ValueError(
                f"The index has panels of {figures['panel_size']} raters instead of {PANEL_SIZE}"
            )
        block_layout = figures["n_blocks"], figures["entries_per_seat"]
        blocks = sweeps.RaterBlocks(
            tables["histories"], tables.get("holders"), *block_layout
        )
        index_tables = (
            tables["ratings"],
            tables["movies"],
            lambda: tables["first_panels"],
            tables.get("outsized"),
        )
        return cls(*index_tables, blocks, *(figures[name] for name in _FIGURES))

    def aggregate_nearest(
        self, pairs: DataFrame, sizes: Sequence[int], figures: Sequence[Column]
    ) -> DataFrame:
        """Return each pair with the aggregate expressions in ``figures`` evaluated over its nearest neighbours.

        ``pairs`` must be distinct and is computed only once. The aggregates see each neighbour's ``similarity``,
        ``rating`` and ``rank``, plus one row in which these are null. That row carries the pair's other columns
        through the aggregation, which avoids joining them back.

        ``sizes`` lists neighbourhood sizes in ascending order, and the last one is ``k``. Neighbours between two
        sizes may be pre-aggregated into one row with their total similarity, weighted mean rating and last rank.
        """
        passthrough_cols = {
            f"_own_{i}": name
            for i, name in enumerate(pairs.columns)
            if name not in USER_MOVIE_KEYS
        }
        pairs = pairs.select(
            *USER_MOVIE_KEYS,
            *(col(name).alias(alias) for alias, name in passthrough_cols.items()),
        )
        pairs_with_counts = salted_join(
            pairs, self.movies.select("movie_id", "n_raters"), "movie_id", "left"
        )
        pairs, scan_cost = _estimate_scan_cost(
            pairs_with_counts.fillna(0, "n_raters"), range(1)
        )
        # Heavy raters are merged into the ranking afterwards, so neighbours cannot be pre-aggregated if any exist.
        search = _NeighborSearch(
            self, sizes if self.outsized is None else range(1, sizes[-1] + 1)
        )
        neighbors = search.run(
            pairs.drop(*passthrough_cols).filter("n_raters > 0"), scan_cost
        )
        passthrough_aggs = (
            any_value(alias, True).alias(name)
            for alias, name in passthrough_cols.items()
        )
        return (
            union_by_name([neighbors, pairs.drop("n_raters")])
            .groupBy(*USER_MOVIE_KEYS)
            .agg(*passthrough_aggs, *figures)
        )

    def ratings_of(self, pairs: DataFrame) -> DataFrame:
        """Return all ratings by the users in ``pairs``."""
        return salted_join(
            self.ratings, pairs.select("user_id").distinct(), "user_id", "left_semi"
        )

    def reach(self, pairs: DataFrame) -> DataFrame:
        """Return the join fan-out, as ``(user_id, reach)``, of each user in ``pairs`` who has ratings."""
        user_ratings = salted_join(
            self.ratings_of(pairs),
            self.movies.select("movie_id", "n_raters"),
            "movie_id",
        )
        return user_ratings.groupBy("user_id").agg(
            expr("sum(double(n_raters)) AS reach")
        )

    def panels(self, movies: DataFrame, numbers: range) -> DataFrame:
        """Return the raters of ``movies`` in the given panel ``numbers``. Other movies may be included too."""
        if numbers == range(1):
            return self.first_panels()
        raters = salted_join(
            _exclude_users(self.ratings, self.outsized),
            movies.select("movie_id"),
            "movie_id",
            "left_semi",
        )
        numbered_raters = with_position(raters, ["user_id"], ["movie_id"])
        panels = numbered_raters.selectExpr(
            *USER_MOVIE_KEYS, "rating", f"int((position - 1) div {PANEL_SIZE}) AS panel"
        )
        return materialize(
            panels.filter(f"panel >= {numbers.start} AND panel < {numbers.stop}")
        )


@dataclass(frozen=True)
class _NeighborSearch:
    index: RaterIndex
    sizes: Sequence[int]

    @property
    def k(self) -> int:
        return self.sizes[-1]

    def run(self, pairs_with_counts: DataFrame, scan_cost: Row) -> DataFrame:
        """Find the ``k`` nearest raters of each materialized pair, given ``n_raters`` and the first scan's cost."""
        pairs = pairs_with_counts.select(*USER_MOVIE_KEYS)
        heavy_users = self.index.outsized
        is_large_batch = scan_cost.n_rows >= max(
            MIN_GATHERED_PAIRS, self.index.n_ratings / RATINGS_PER_GATHERED_PAIR
        )
        use_gather = is_large_batch and self._scan_is_cheaper(scan_cost)
        if not use_gather and self._all_reach_little(pairs):
            results = [self._walk(pairs)]
        else:
            regular_pairs = ensure_materialized(
                _exclude_users(pairs_with_counts, heavy_users)
            )
            if use_gather:
                results = [
                    gatherings.gather(regular_pairs, self.index.blocks, self.sizes)
                ]
            else:
                results = [*self._in_passes(regular_pairs, scan_cost)]
            if heavy_users is not None:
                results.append(
                    self._walk(salted_join(pairs, heavy_users, "user_id", "left_semi"))
                )
        return (
            union_by_name(results)
            if heavy_users is None
            else _top_k_neighbors(
                union_by_name([*results, self._outsized_raters(pairs)]), self.k
            )
        )

    def _in_passes(self, pairs: DataFrame, scan_cost: Row) -> Iterator[DataFrame]:
        """Yield the nearest non-heavy raters for disjoint subsets of pairs, scanning deeper or switching strategy."""
        panel_range = range(1)
        previous_top_k = []
        walk_batches = []
        pending = pairs.withColumn("floor", lit(0.0))
        while self._scan_is_cheaper(scan_cost):
            scan_result = self._scan(pending, panel_range)
            if previous_top_k:
                top_k = materialize(
                    _top_k_neighbors(
                        union_by_name(
                            [_explode_neighbors(scan_result), *previous_top_k]
                        ),
                        self.k,
                    )
                )
                thresholds = top_k.filter(f"rank = {self.k}").selectExpr(
                    *USER_MOVIE_KEYS, "similarity AS floor"
                )
                partly_scanned = pending.filter(
                    f"n_raters > {panel_range.stop * PANEL_SIZE}"
                ).drop("floor")
                unresolved = (
                    partly_scanned.join(thresholds, USER_MOVIE_KEYS, "left")
                    .fillna(0, "floor")
                    .filter(~is_at_least("floor", 1.0))
                )
            else:
                # The first panel resolves most pairs, so yield their neighbours early and skip the joins below.
                scan_result = materialize(scan_result)
                yield _explode_neighbors(scan_result.filter("is_final"))
                unfinished = scan_result.filter("NOT is_final")
                threshold_sql = f"nvl(get(nearest, {self.k - 1}).similarity, 0)"
                top_k = _explode_neighbors(unfinished)
                partly_scanned = counted(
                    unfinished.selectExpr(
                        *USER_MOVIE_KEYS, "n_raters", f"{threshold_sql} AS floor"
                    )
                )
                if not count_rows(partly_scanned):
                    return
                unresolved = salted_join(
                    partly_scanned, self.index.reach(partly_scanned), "user_id"
                )

            panel_range = range(panel_range.stop, panel_range.stop * DEEPENING)
            prefers_scan = expr(
                f"{_raters_scanned_sql(panel_range)} <= reach * {RATERS_PER_JOINED_ROW}"
            )
            unresolved, metrics = observed(
                unresolved,
                rows_saved=F.sum(when(prefers_scan, col("reach"))),
                n_walking=count_if(~prefers_scan),
            )
            yield top_k.join(unresolved, USER_MOVIE_KEYS, "left_anti")
            if (metrics.rows_saved or 0) <= MIN_ROWS_PER_SCAN:
                walk_batches += [unresolved] if metrics.n_rows else []
                break
            walk_batches += (
                [unresolved.filter(~prefers_scan)] if metrics.n_walking else []
            )
            pending, scan_cost = _estimate_scan_cost(
                unresolved.filter(prefers_scan), panel_range
            )
            previous_top_k = [top_k.join(pending, USER_MOVIE_KEYS, "left_semi")]
        else:
            yield self._sweep(pending, scan_cost)
        if walk_batches:
            yield self._walk(union_by_name(walk_batches))

    def _scan_is_cheaper(self, scan_cost: Row) -> bool:
        """Return whether a scan is cheaper than a sweep, which computes a cosine for every query user and rater.

        A scan computes fewer, but as the overlap between users grows, each costs more and resolves fewer pairs.
        """
        return (
            scan_cost.n_read * max(self.index.mean_overlap, 1)
            <= scan_cost.n_askers * self.index.n_users
        )

    def _sweep(self, pairs: DataFrame, scan_cost: Row) -> DataFrame:
        if scan_cost.n_rows < PAIRS_PER_CONVOY_ASKER * scan_cost.n_askers:
            return sweeps.sweep(pairs, self.index.blocks, self.k)
        histories = self.index.blocks.histories.drop("block")
        return convoys.nearest_by_movie(
            pairs, histories, self.index.movies, self.index.n_ratings, self.k
        )

    def _all_reach_little(self, pairs: DataFrame) -> bool:
        """Return whether a graph walk of all pairs reads fewer ratings than a scan. Skipped for a small index."""
        if self.index.n_ratings <= MIN_ROWS_PER_SCAN:
            return False
        total_fan_out = self.index.reach(pairs).agg(F.sum("reach")).first()[0] or 0
        return total_fan_out * self.index.blocks.entries_per_seat < self.index.n_ratings

    def _scan(self, pairs: DataFrame, panel_range: range) -> DataFrame:
        """Return the nearest raters above each pair's ``floor`` per group of panels, in the ``LISTS`` schema."""
        is_first_pass = panel_range.start == 0
        entries_per_panel = PANEL_SIZE * max(self.index.blocks.entries_per_seat, 1)
        panels_per_read = max(
            min(
                int(ENTRIES_PER_READING / entries_per_panel),
                DEEPENING,
                len(panel_range),
            ),
            1,
        )
        measure_workload = partial(
            observed,
            pairs.groupBy("movie_id", "n_raters")
            .agg(count("*").alias("n_askers"))
            .withColumn("n_read", expr(_raters_scanned_sql(panel_range)))
            .withColumn(
                "n_panels", expr(f"int(ceil(n_read / {PANEL_SIZE * panels_per_read}))")
            )
            .withColumn(
                "n_shares",
                expr(f"int(ceil(n_askers / {ASKERS_PER_SHARE * panels_per_read}))"),
            ),
            n_seats=expr("coalesce(sum(n_askers * n_panels + n_read * n_shares), 0)"),
            n_found=expr(
                f"coalesce(sum(n_askers * n_panels * least(n_read, {self.k})), 0)"
            ),
        )
        (movie_workload, metrics), _ = run_concurrently(
            pairs.sparkSession, measure_workload, self.index.first_panels
        )
        n_entries = (
            metrics.n_seats * self.index.blocks.entries_per_seat + metrics.n_found
        )
        n_tiles = seating.choose_tile_count(pairs.sparkSession, n_entries)

        queries = salted_join(
            pairs.select(*USER_MOVIE_KEYS, "floor"), movie_workload, "movie_id"
        ).select(
            *USER_MOVIE_KEYS,
            "floor",
            "n_raters",
            expr("explode(sequence(0, n_panels - 1)) AS panel"),
            hash_bucket(col("n_shares"), "user_id").alias("share"),
        )
        raters = salted_join(
            self.index.panels(movie_workload, panel_range), movie_workload, "movie_id"
        ).selectExpr(
            *USER_MOVIE_KEYS,
            f"int((panel - {panel_range.start}) div {panels_per_read}) AS panel",
            "explode(sequence(0, n_shares - 1)) AS share",
            "rating",
        )
        assignments = union_by_name([queries, raters]).withColumn(
            "_tile", hash_bucket(n_tiles, "movie_id", "panel", "share")
        )
        histories = self.index.blocks.histories.drop("block")
        return seating.map_tile_assignments(
            assignments,
            histories,
            n_tiles,
            partial(read_tile, self.sizes, PANEL_SIZE, is_first_pass),
            LISTS,
        )

    def _walk(self, pairs: DataFrame) -> DataFrame:
        """Find the ``k`` nearest non-heavy raters of each pair by joining through co-rated movies."""
        regular_ratings = _exclude_users(self.index.ratings, self.index.outsized)
        similarities = materialize(
            user_similarity(self.index.ratings_of(pairs), regular_ratings).drop(
                "support"
            )
        )
        candidates = salted_join(
            regular_ratings,
            pairs.select("movie_id").distinct(),
            "movie_id",
            "left_semi",
        )
        candidates = candidates.withColumnRenamed("user_id", "neighbor_id")
        n_pairs, n_users = pairs.agg(
            count("*"), approx_count_distinct("user_id")
        ).first()
        if n_pairs <= MAX_LOOKUPS_PER_USER * n_users:
            lookups = salted_join(
                similarities, pairs.select(*USER_MOVIE_KEYS), "user_id"
            )
            return _top_k_neighbors(
                lookups.join(candidates, ["neighbor_id", "movie_id"]), self.k
            )
        scored_candidates = salted_join(candidates, similarities, "neighbor_id")
        return _top_k_neighbors(
            scored_candidates.join(
                pairs.select(*USER_MOVIE_KEYS), USER_MOVIE_KEYS, "left_semi"
            ),
            self.k,
        )

    def _outsized_raters(self, pairs: DataFrame) -> DataFrame:
        heavy_ratings = salted_join(
            self.index.ratings, self.index.outsized, "user_id", "left_semi"
        )
        similarities = user_similarity(
            heavy_ratings, self.index.ratings_of(pairs)
        ).selectExpr("neighbor_id AS user_id", "user_id AS neighbor_id", "similarity")
        candidates = salted_join(
            pairs.select(*USER_MOVIE_KEYS),
            heavy_ratings.withColumnRenamed("user_id", "neighbor_id"),
            "movie_id",
        )
        return salted_join(
            candidates, materialize(similarities), ["user_id", "neighbor_id"]
        )


def _raters_scanned_sql(panel_range: range) -> str:
    """Return a SQL expression for how many of a movie's ``n_raters`` fall within ``panel_range``."""
    return f"least(n_raters, {panel_range.stop * PANEL_SIZE}) - {panel_range.start * PANEL_SIZE}"


def _estimate_scan_cost(pairs: DataFrame, panel_range: range) -> tuple[DataFrame, Row]:
    """Return the materialized pairs and scan metrics: approximate query users and raters read in ``panel_range``."""
    n_read = expr(f"coalesce(sum({_raters_scanned_sql(panel_range)}), 0)")
    return observed(pairs, n_askers=approx_count_distinct("user_id"), n_read=n_read)


def _find_heavy_users(ratings: DataFrame, n_ratings: int) -> DataFrame | None:
    # Check hash buckets first: they are far cheaper to count, and a bucket's count is an upper bound for its users.
    bucket_counts = ratings.groupBy(
        hash_bucket(8 * n_ratings // seating.MAX_HISTORY + 1, "user_id")
    ).count()
    if bucket_counts.filter(f"count > {seating.MAX_HISTORY}").isEmpty():
        return None
    heavy_users = counted(
        ratings.groupBy("user_id")
        .count()
        .filter(f"count > {seating.MAX_HISTORY}")
        .select("user_id")
    )
    return heavy_users if count_rows(heavy_users) else None


def _exclude_users(rows: DataFrame, users: DataFrame | None) -> DataFrame:
    return rows if users is None else salted_join(rows, users, "user_id", "left_anti")


def _top_k_neighbors(neighbors: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        neighbors.drop("rank"),
        USER_MOVIE_KEYS,
        [highest("similarity"), "neighbor_id"],
        k,
    )


def _explode_neighbors(lists: DataFrame) -> DataFrame:
    return lists.selectExpr(*USER_MOVIE_KEYS, "inline(nearest)")
