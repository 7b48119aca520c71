"""Predict a movie's genre from the genres of its actors' and raters' other movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, lit, size

from reelwise.functions.scores import highest, is_held_out, is_valid_rating
from reelwise.functions.text import genre_labels
from reelwise.operators.joins import salted_join, union_by_name
from reelwise.operators.ranking import top_k_per_group
from reelwise.session import run_concurrently
from reelwise.sources.files import materialize

# Shrinkage of a person's genre affinity, as a pseudo-count of uninformative movies.
DAMPING = 2

# Shrinkage of a movie's vote, as a pseudo-count of people with no genre affinity.
EVIDENCE_DAMPING = 0.5

# Raters are less genre-specific than actors, so their affinities are weaker and are scaled up.
AUDIENCE_WEIGHT = 3.0


def suggest_genres(
    labels: DataFrame, targets: DataFrame, credits: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add the most likely ``genre`` to each movie in ``targets``, learned from ``(movie_id, genre)`` ``labels``.

    A person's affinity for a genre is how far its frequency among their movies exceeds its prior (overall share).
    Each movie gets the genre that maximizes the sum of the prior and the mean affinities of its cast and its raters.
    A movie with no cast or raters falls back to the most common genre.
    """
    labels = materialize(labels)
    n_labelled = labels.agg(count_distinct("movie_id")).scalar()
    priors = materialize(
        labels.groupBy("genre")
        .count()
        .select("genre", (col("count") / n_labelled).alias("share"))
    )

    cast = credits.selectExpr("actor_id AS person", "movie_id")
    audience = ratings.filter(is_valid_rating()).selectExpr(
        "user_id AS person", "movie_id"
    )
    votes = run_concurrently(
        labels.sparkSession,
        lambda: _compute_genre_votes(cast, labels, targets, priors, 1.0),
        lambda: _compute_genre_votes(
            audience, labels, targets, priors, AUDIENCE_WEIGHT
        ),
    )
    most_common_genre = (
        priors.orderBy(desc("share"), "genre").limit(1).select("genre").scalar()
    )
    fallback_votes = targets.select(
        "movie_id", most_common_genre.alias("genre"), lit(0.0).alias("vote")
    )
    scores = (
        union_by_name([*votes, fallback_votes])
        .groupBy("movie_id", "genre")
        .agg(F.sum("vote").alias("vote"))
        .join(priors, "genre")
        .withColumn("score", expr("share + vote"))
    )
    predictions = top_k_per_group(scores, ["movie_id"], [highest("score"), "genre"], 1)
    return targets.join(predictions.select("movie_id", "genre"), "movie_id", "left")


def suggest_missing_genres(
    movies: DataFrame, credits: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return ``(movie_id, is_test, genre)`` for the unlabelled movies and a 20% holdout of the labelled ones."""
    movie_labels = movies.select("movie_id", genre_labels().alias("labels"))
    with_test_flag = movie_labels.withColumn(
        "is_test", (size("labels") > 0) & is_held_out("movie_id")
    )
    train_labels = with_test_flag.filter("NOT is_test").selectExpr(
        "movie_id", "explode(labels) AS genre"
    )
    targets = with_test_flag.filter("is_test OR size(labels) = 0").select(
        "movie_id", "is_test"
    )
    return suggest_genres(train_labels, targets, credits, ratings)


def _compute_genre_votes(
    edges: DataFrame,
    labels: DataFrame,
    targets: DataFrame,
    priors: DataFrame,
    weight: float,
) -> DataFrame:
    """Return ``(movie_id, genre, vote)``: the mean genre affinity of the people linked to each target movie."""
    edges = materialize(edges.dropna().distinct())
    # Add a null-genre row per movie so that the same aggregation also counts each person's labelled movies.
    padded_labels = materialize(
        union_by_name([labels, labels.select("movie_id").distinct()])
    )
    genre_counts = materialize(
        salted_join(edges, padded_labels, "movie_id").groupBy("person", "genre").count()
    )
    totals = genre_counts.filter("genre IS NULL").selectExpr(
        "person", "count AS n_movies"
    )
    genre_frequencies = genre_counts.join(totals, "person").selectExpr(
        "person", "genre", f"count / (n_movies + {DAMPING}) AS part"
    )

    target_edges = salted_join(
        edges, targets.select("movie_id"), "movie_id", "left_semi"
    )
    contributions = salted_join(target_edges, materialize(genre_frequencies), "person")
    sums = materialize(
        contributions.groupBy("movie_id", "genre").agg(F.sum("part").alias("part"))
    )
    evidence = sums.filter("genre IS NULL").selectExpr("movie_id", "part AS evidence")
    vote_expr = f"{weight}D * (part - share * evidence) / (evidence + {EVIDENCE_DAMPING}D) AS vote"
    return (
        salted_join(sums, priors, "genre")
        .join(evidence, "movie_id")
        .selectExpr("movie_id", "genre", vote_expr)
    )
