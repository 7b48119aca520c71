"""Iterative algorithms on the bipartite user-movie graph, whose edges are ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, expr, lit

from reelwise.functions.scores import hash_bucket, highest, is_valid_rating
from reelwise.operators.components import find_component_roots
from reelwise.operators.joins import (
    salted_join,
    repartition_for_parallelism,
    union_by_name,
)
from reelwise.operators.ranking import LIST_LENGTH, top_k_per_group, with_position
from reelwise.operators.ratings import (
    USER_MOVIE_KEYS,
    filter_to_catalogue,
    likes,
    most_rated_movie_per_user,
    rated_pairs,
)
from reelwise.session import run_concurrently
from reelwise.sources.files import count_rows, discard, materialize, materialize_all

# Nodes with more edges than this are salted to spread their edges across tasks.
LINKS_PER_SALT = 100_000

# Maximum number of rows of high-degree movies to broadcast per step instead of shuffling them once per edge.
HUB_ROWS = 20_000

# Bias fitting: the number of iterations and the shrinkage for each node type.
BIAS_SWEEPS = 10
BIAS_DAMPING = {"movie_id": 10, "user_id": 15}

# Random walk: the number of steps, the damping factor, and the number of walks batched into one row.
WALK_STEPS = 10
WALK_ON = 0.85
WALKS_PER_ROW = 32

_OTHER = {"user_id": "movie_id", "movie_id": "user_id"}


class BipartiteGraph:
    """Distinct user-movie edges, annotated with the degrees of both endpoints.

    Inside a ``with`` block the edges are cached twice, partitioned and salted once by user and once by movie, so
    an iteration shuffles only node state. Lost partitions are recomputed from the materialized edges.
    """

    def __init__(self, edges: DataFrame):
        edges = materialize(edges)
        degrees = materialize_all(
            *(
                edges.groupBy(side).agg(count("*").alias(f"{side}_degree"))
                for side in USER_MOVIE_KEYS
            )
        )
        for side, side_degrees in zip(USER_MOVIE_KEYS, degrees):
            edges = salted_join(edges, side_degrees, side)
        self.links = edges
        self._movie_degrees = degrees[1]
        self._by_side = {
            side: self._partitioned(side, side_degrees)
            for side, side_degrees in zip(USER_MOVIE_KEYS, degrees)
        }

    def __enter__(self) -> BipartiteGraph:
        # Populate the caches eagerly: the planner only uses a cache's partitioning once it is populated.
        run_concurrently(
            self.links.sparkSession,
            *(edges.persist().count for edges in self._by_side.values()),
        )
        return self

    def __exit__(self, *_: object) -> None:
        for edges in self._by_side.values():
            edges.unpersist()

    def send(self, nodes: DataFrame, side: str) -> DataFrame:
        """Emit each row of ``nodes`` once per incident edge. Requires the ``side`` id column and ``degree``."""
        edges, join_keys = self._by_side[side], [side]
        if "_salt" in edges.columns:
            salt_expr = f"explode(sequence(0, int(ceil(degree / {LINKS_PER_SALT})) - 1)) AS _salt"
            nodes = nodes.selectExpr("*", salt_expr)
            join_keys = [side, "_salt"]
        return edges.join(nodes.hint("shuffle_hash"), join_keys)

    def hub_degree(self, n_hubs: int) -> int:
        """Return a degree threshold that at most ``n_hubs`` movies exceed."""
        top_degrees = self._movie_degrees.orderBy(desc("movie_id_degree")).limit(
            n_hubs + 1
        )
        return top_degrees.agg(F.min("movie_id_degree")).first()[0] or 0

    def send_to_users(
        self, movies: DataFrame, hub_degree: int, *extra_messages: DataFrame
    ) -> DataFrame:
        """Like :meth:`send` from movies, plus ``extra_messages``, partitioned so that per-user sums need no shuffle.

        Movies above ``hub_degree`` account for most edges, so they are broadcast-joined to the user-partitioned edges.
        """
        user_edges = self._by_side["user_id"]
        is_hub = col("degree") > hub_degree
        hub_messages = user_edges.drop("_salt").join(
            broadcast(movies.filter(is_hub)), "movie_id"
        )
        other_messages = union_by_name(
            [
                self.send(movies.filter(~is_hub), "movie_id").drop("_salt"),
                *extra_messages,
            ]
        )
        if "_salt" not in user_edges.columns:
            other_messages = other_messages.repartition(
                user_edges.rdd.getNumPartitions(), "user_id"
            )
        return union_by_name([hub_messages, other_messages])

    def _partitioned(self, side: str, degrees: DataFrame) -> DataFrame:
        if degrees.filter(f"{side}_degree > {LINKS_PER_SALT}").isEmpty():
            return repartition_for_parallelism(self.links, side)
        salt = hash_bucket(
            expr(f"int(ceil({side}_degree / {LINKS_PER_SALT}))"), _OTHER[side]
        )
        return repartition_for_parallelism(
            self.links.withColumn("_salt", salt), side, "_salt"
        )


def rating_biases(ratings: DataFrame, n_iterations: int = BIAS_SWEEPS) -> DataFrame:
    """Fit user and movie biases, as offsets from the global mean of the current ratings.

    Each iteration updates the movie biases with the user biases held fixed, then the reverse.
    """
    with BipartiteGraph(ratings) as graph:
        global_mean = graph.links.agg(avg("rating")).first()[0] or 0.0

        def update_biases(messages: DataFrame, side: str) -> DataFrame:
            bias_expr = f"sum(rating - {global_mean}D - bias) / ({BIAS_DAMPING[side]} + count(*)) AS bias"
            return messages.groupBy(side).agg(
                count("*").alias("degree"), expr(bias_expr)
            )

        hub_degree = graph.hub_degree(HUB_ROWS)
        messages, stale = graph.links.withColumn("bias", lit(0.0)), []
        for _ in range(n_iterations):
            movie_biases = materialize(update_biases(messages, "movie_id"))
            discard(*stale)
            stale = [movie_biases]
            user_biases = update_biases(
                graph.send_to_users(movie_biases, hub_degree), "user_id"
            )
            messages = graph.send(user_biases, "user_id")
        user_biases = materialize(user_biases)
    return _union_entities(user_biases, movie_biases, ["degree AS n", "bias"])


def random_walk(
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = LIST_LENGTH,
    steps: int = WALK_STEPS,
) -> DataFrame:
    """Return each given user's top ``n`` unrated movies by random walk with restart over the graph of likes.

    In each step a node distributes 85% of its probability mass evenly to its neighbours and returns the rest to the
    source user. Up to 32 walks are batched (``convoy``) as columns of one row (``lane``), so they share every join.
    """
    with BipartiteGraph(likes(ratings)) as graph:
        user_degrees = graph.links.selectExpr(
            "user_id", "user_id_degree AS degree"
        ).distinct()
        source_users = with_position(
            user_degrees.join(users.select("user_id").distinct(), "user_id"),
            ["user_id"],
        ).selectExpr(
            "user_id",
            "degree",
            f"(position - 1) div {WALKS_PER_ROW} AS convoy",
            f"int((position - 1) % {WALKS_PER_ROW}) AS lane",
        )
        mass_cols = [
            f"lane_{i}"
            for i in range(min(max(count_rows(source_users), 1), WALKS_PER_ROW))
        ]
        movie_mass = _walk(graph, source_users, mass_cols, steps)

    scores = (
        filter_to_catalogue(movie_mass, movies)
        .selectExpr(
            "convoy",
            "movie_id",
            f"posexplode(array({', '.join(mass_cols)})) AS (lane, score)",
        )
        .filter("score > 0")
    )
    user_scores = salted_join(scores, source_users, ["convoy", "lane"])
    unrated = user_scores.join(
        rated_pairs(ratings, source_users), USER_MOVIE_KEYS, "left_anti"
    )
    ranked = top_k_per_group(
        unrated, ["user_id"], [highest("score", 12), "movie_id"], n
    )
    return ranked.select("user_id", "rank", "movie_id", "score")


def _walk(
    graph: BipartiteGraph, source_users: DataFrame, mass_cols: list[str], steps: int
) -> DataFrame:
    """Return the final mass on each movie. Only alternate steps of each side affect it, so the rest are skipped."""

    def initialize_mass(mass: float) -> DataFrame:
        mass_exprs = (
            f"if(lane = {i}, {mass}D, 0D) AS {col_name}"
            for i, col_name in enumerate(mass_cols)
        )
        return source_users.selectExpr("convoy", "user_id", "degree", *mass_exprs)

    def split_mass(nodes: DataFrame, side: str) -> DataFrame:
        mass_exprs = (
            f"{WALK_ON}D * {col_name} / degree AS {col_name}" for col_name in mass_cols
        )
        return nodes.selectExpr("convoy", side, "degree", *mass_exprs)

    def aggregate_messages(messages: DataFrame, side: str) -> DataFrame:
        agg_exprs = [
            f"max({side}_degree) AS degree",
            *(f"sum({col_name}) AS {col_name}" for col_name in mass_cols),
        ]
        return messages.groupBy("convoy", side).agg(*map(expr, agg_exprs))

    def propagate_to_movies(users: DataFrame) -> DataFrame:
        return materialize(
            aggregate_messages(
                graph.send(split_mass(users, "user_id"), "user_id"), "movie_id"
            )
        )

    restart_mass = initialize_mass(1 - WALK_ON)
    restart_messages = restart_mass.withColumnRenamed("degree", "user_id_degree")
    hub_degree = graph.hub_degree(
        HUB_ROWS // max(math.ceil(count_rows(source_users) / WALKS_PER_ROW), 1)
    )
    movie_mass = propagate_to_movies(
        initialize_mass(1.0) if steps % 2 else restart_mass
    )
    for _ in range((steps - 1) // 2):
        user_mass = aggregate_messages(
            graph.send_to_users(
                split_mass(movie_mass, "movie_id"), hub_degree, restart_messages
            ),
            "user_id",
        )
        previous = movie_mass
        movie_mass = propagate_to_movies(user_mass)
        discard(previous)
    return movie_mass


def connected_components(ratings: DataFrame) -> DataFrame:
    """Label every user and movie that has a valid rating with its component's id (lowest ``user_id``) and size.

    Each user is first merged into the most rated of their movies, which leaves a much smaller movie-only graph.
    """
    edges = materialize(rated_pairs(ratings.filter(is_valid_rating())))
    anchors = materialize(most_rated_movie_per_user(edges))
    roots = find_component_roots(
        salted_join(edges, anchors, "user_id").selectExpr(
            "anchor_id AS a", "movie_id AS b"
        )
    )
    movies = materialize(
        edges.select("movie_id")
        .distinct()
        .join(roots.withColumnRenamed("node", "movie_id"), "movie_id", "left")
        .selectExpr("movie_id", "coalesce(root, movie_id) AS root")
    )
    users = salted_join(
        anchors, movies.withColumnRenamed("movie_id", "anchor_id"), "anchor_id"
    )
    nodes = materialize(_union_entities(users, movies, ["root"]))
    components = nodes.groupBy("root").agg(
        expr("min(entity_id) FILTER (WHERE kind = 'user') AS component_id"),
        expr("count_if(kind = 'user') AS n_users"),
        expr("count_if(kind = 'movie') AS n_movies"),
    )
    return salted_join(nodes, materialize(components), "root").drop("root")


def _union_entities(
    users: DataFrame, movies: DataFrame, values: Sequence[str]
) -> DataFrame:
    return users.selectExpr(
        "'user' AS kind", "user_id AS entity_id", *values
    ).unionByName(
        movies.selectExpr("'movie' AS kind", "movie_id AS entity_id", *values)
    )
