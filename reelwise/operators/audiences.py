"""Cluster users by genre preference with Spark ML's k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, from_json, struct, to_json
from pyspark.sql.types import StructType

from reelwise.functions.scores import SEED
from reelwise.operators import tfidf
from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import with_position
from reelwise.sources.files import materialize

N_CLUSTERS = 8


def cluster_user_profiles(
    profiles: DataFrame, k: int = N_CLUSTERS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``(user_id, terms, weights)`` vectors, keeping them sparse regardless of vocabulary size.

    Returns ``(user_id, cluster_id, distance)`` and ``(cluster_id, n_users, centre)``, where ``centre`` is the
    centroid as a map from each term in the cluster to its mean weight.
    """
    weights = tfidf.explode_vectors(materialize(profiles), "user_id")
    assignments = _assign_clusters(weights, k, seed)
    cluster_sizes = assignments.groupBy("cluster_id").agg(count("*").alias("n_users"))
    member_weights = materialize(weights.join(assignments, "user_id"))
    sums = member_weights.groupBy("cluster_id", "term").agg(
        F.sum("weight").alias("total")
    )
    means = materialize(
        sums.join(broadcast(cluster_sizes), "cluster_id").withColumn(
            "mean", expr("total / n_users")
        )
    )

    agg_templates = ("sum(mean * mean) AS {}_square", "count(*) AS {}_terms")
    centroid_stats = means.groupBy("cluster_id").agg(
        *(expr(template.format("centre")) for template in agg_templates)
    )
    # Centroid terms that a user lacks add their squared mean. If there are none, use exactly 0 to avoid rounding error.
    missing_terms_sum = (
        "if(own_terms = centre_terms, 0, greatest(centre_square - own_square, 0))"
    )
    distances = (
        salted_join(member_weights, means, ["cluster_id", "term"])
        .groupBy("user_id", "cluster_id")
        .agg(
            expr("sum(pow(weight - mean, 2)) AS gap"),
            *(expr(template.format("own")) for template in agg_templates),
        )
        .join(broadcast(centroid_stats), "cluster_id")
        .selectExpr(
            "user_id", "cluster_id", f"sqrt(gap + {missing_terms_sum}) AS distance"
        )
    )
    centroid = expr(
        "map_from_entries(sort_array(collect_list(struct(term, mean)))) AS centre"
    )
    return distances, means.groupBy("cluster_id", "n_users").agg(centroid)


def _assign_clusters(weights: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit k-means and return the ``(user_id, cluster_id)`` assignments."""
    terms = with_position(weights.select("term").distinct(), ["term"])
    n_terms = terms.count()
    if not n_terms:
        return weights.selectExpr("user_id", "0 AS cluster_id")
    entries = expr(
        "sort_array(collect_list(struct(position - 1 AS place, weight))) AS entries"
    )
    # No built-in function creates a sparse vector, but Spark can parse one from its JSON representation.
    fields = f"struct(0 AS type, {n_terms} AS size, entries.place AS indices, entries.weight AS values) AS features"
    parsed = from_json(
        to_json(struct(expr(fields))), StructType().add("features", VectorUDT())
    )
    vectors = salted_join(weights, terms, "term").groupBy("user_id").agg(entries)
    # K-means samples its initial centroids by row position, so sort the rows for deterministic results.
    points = materialize(
        vectors.select(
            "user_id", parsed.features.alias("features")
        ).sortWithinPartitions("user_id")
    )
    k_means = KMeans(k=k, seed=seed, maxIter=30, tol=1e-3, predictionCol="cluster_id")
    return materialize(k_means.fit(points).transform(points).drop("features"))
