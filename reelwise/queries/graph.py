"""Rating biases, random walks and connected components of the user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import graph
from reelwise.operators.ratings import current_ratings
from reelwise.queries.sql_parts import LIKES_CTE, SPLIT_CTE, rank
from reelwise.sources.inputs import read_table, read_tables


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regularized user and movie rating biases, each adjusted for the other."""
    return graph.rating_biases(current_ratings(read_table(spark, data_dir, "ratings")))


_SWEEPS = ",".join(
    f"""
movie_{iteration} AS (
    SELECT movie_id, count(*) AS n, sum(deviation - bias) / (10 + count(*)) AS bias
    FROM centred JOIN user_{iteration - 1} USING (user_id) GROUP BY movie_id),
user_{iteration} AS (
    SELECT user_id, count(*) AS n, sum(deviation - bias) / (15 + count(*)) AS bias
    FROM centred JOIN movie_{iteration} USING (movie_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

RATING_BIASES_SQL = f"""WITH {SPLIT_CTE},
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER () AS deviation FROM current),
user_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM current), {_SWEEPS}
SELECT 'user' AS kind, user_id AS entity_id, n, bias FROM user_10
UNION ALL SELECT 'movie', movie_id, n, bias FROM movie_10"""


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unrated movies per target user, scored by a random walk with restart on the likes graph."""
    return graph.random_walk(
        *read_tables(spark, data_dir, "target_users", "ratings", "movies")
    )


RANDOM_WALK_RECOMMENDATIONS_SQL = f"""WITH RECURSIVE {LIKES_CTE},
moves AS (
    SELECT *, 0.85e0 / count(*) OVER (PARTITION BY kind, node) AS part
    FROM (SELECT 'user' AS kind, user_id AS node, 'movie' AS to_kind, movie_id AS to_node FROM likes
          UNION ALL SELECT 'movie', movie_id, 'user', user_id FROM likes)),
options AS (FROM moves UNION ALL SELECT DISTINCT kind, node, 'user', NULL, 0.15e0 FROM moves),
walk(step, user_id, kind, node, mass) AS (
    SELECT DISTINCT 0, user_id, 'user', user_id, 1e0 FROM target_users
    UNION ALL
    SELECT step + 1, user_id, to_kind, coalesce(to_node, user_id), sum(mass * part)
    FROM walk JOIN options USING (kind, node) WHERE step < 10 GROUP BY ALL),
scores AS (SELECT user_id, node AS movie_id, mass AS score FROM walk WHERE step = 10 AND kind = 'movie')
SELECT user_id, {rank("user_id", "score", decimals=12)}, movie_id, score
FROM scores SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 10"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the bipartite user-movie rating graph."""
    return graph.connected_components(read_table(spark, data_dir, "ratings"))
