"""User-based collaborative filtering: a rating is estimated from the most similar users who rated the movie.

Neighbours are selected per user-movie pair, and their ratings are weighted by similarity.
The search is implemented in :mod:`reelwise.operators.neighbor_search`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, when

from reelwise.functions.scores import clip_to_scale
from reelwise.operators.joins import salted_join
from reelwise.operators.neighbor_search import RaterIndex, user_similarity

# Number of neighbours used for each estimate.
DEFAULT_NUM_NEIGHBORS = 40


def similar_users(
    users: DataFrame, train: DataFrame, min_support: int = 1
) -> DataFrame:
    """Compute the similarity of each user in ``users`` to every other user with a co-rated movie."""
    user_ratings = salted_join(train, users.select("user_id"), "user_id", "left_semi")
    return user_similarity(user_ratings, train, min_support).filter(
        "user_id <> neighbor_id"
    )


@dataclass(frozen=True)
class NeighborModel:
    """A user-based k-nearest-neighbours model backed by an index of the training ratings."""

    index: RaterIndex

    @classmethod
    def fit(cls, train: DataFrame) -> NeighborModel:
        """Index the current ratings. ``train`` is read several times, so it should be materialized."""
        return cls(RaterIndex.of(train))

    @property
    def mean(self) -> float | None:
        """The mean training rating, or None if there are no ratings."""
        return self.index.mean_rating

    def predict(
        self, pairs: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS, min_k: int = 1
    ) -> DataFrame:
        """Add ``estimate``, ``actual_k`` and ``was_impossible`` to distinct user-movie pairs.

        With fewer than ``min_k`` neighbours, the estimate falls back to the training mean (null if there are no ratings).
        A user who rated the movie in the training set is not excluded from their own neighbours.
        """
        return self.predict_sizes(pairs, [k], min_k).drop("k")

    def predict_sizes(
        self, pairs: DataFrame, k_values: Sequence[int], min_k: int = 1
    ) -> DataFrame:
        """Like :meth:`predict`, but return one row per pair and ``k`` in ``k_values``, using a single search."""
        if min(*k_values, min_k) < 1:
            raise ValueError("Neighbour counts must be at least 1")
        k_values = sorted(set(k_values))
        agg_exprs = [
            expr("nvl(max(rank), 0) AS n_found"),
            *map(_weighted_mean, k_values),
        ]
        structs_by_k = ", ".join(
            f"struct({k} AS k, mean_of_{k} AS weighted_mean)" for k in k_values
        )
        neighbor_stats = (
            self.index.aggregate_nearest(pairs, k_values, agg_exprs)
            .selectExpr(*pairs.columns, "n_found", f"inline(array({structs_by_k}))")
            .withColumn("was_impossible", least("n_found", "k") < min_k)
        )
        fallback = when(col("was_impossible"), lit(self.mean).cast("double"))
        return neighbor_stats.select(
            *pairs.columns,
            "k",
            fallback.otherwise(clip_to_scale(col("weighted_mean"))).alias("estimate"),
            expr("int(if(was_impossible, 0, least(n_found, k))) AS actual_k"),
            "was_impossible",
        )


def _weighted_mean(k: int) -> Column:
    weight = f"if(rank <= {k}, similarity, 0)"
    return expr(f"try_divide(sum({weight} * rating), sum({weight})) AS mean_of_{k}")
