"""Watch-next recommendations: sessionize viewing history and count movie transitions within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, greatest, lit

from reelwise.functions.times import MICROS_PER_SECOND, epoch_micros
from reelwise.operators.ranking import LIST_LENGTH, top_k_per_group, with_previous_row
from reelwise.operators.ratings import USER_MOVIE_KEYS, filter_to_catalogue
from reelwise.operators.titles import with_titles
from reelwise.sources.files import materialize

# Maximum inactivity gap between consecutive plays in the same session.
SESSION_GAP_SECONDS = 30 * 60


def session_transitions(
    viewings: DataFrame, movies: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return ``(user_id, seed_id, movie_id)`` for each pair of consecutive plays of different movies in a session.

    A user's plays are ordered by ``viewed_at``, then ``view_id``. Each lasts ``seconds_watched`` if positive, else zero.
    Plays without a user, timestamp or catalogue movie are dropped first, along with duplicates.
    """
    start = epoch_micros("viewed_at")
    end = (
        start
        + greatest(col("seconds_watched").cast("long"), lit(0)) * MICROS_PER_SECOND
    )
    plays = (
        viewings.select(
            *USER_MOVIE_KEYS, "view_id", start.alias("start"), end.alias("end")
        )
        .dropna()
        .distinct()
    )
    return (
        with_previous_row(
            filter_to_catalogue(plays, movies), ["start", "view_id"], ["user_id"]
        )
        .filter(
            f"start - previous.end <= {max_gap_seconds * MICROS_PER_SECOND} AND previous.movie_id <> movie_id"
        )
        .selectExpr("user_id", "previous.movie_id AS seed_id", "movie_id")
    )


def watch_next(
    viewings: DataFrame,
    movies: DataFrame,
    n: int = LIST_LENGTH,
    max_gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return the top ``n`` next movies per ``seed_id`` by user count, with their ``share`` of users who transitioned."""
    transitions = materialize(
        session_transitions(viewings, movies, max_gap_seconds).distinct()
    )
    counts = transitions.groupBy("seed_id", "movie_id").agg(count("*").alias("n_users"))
    users_per_seed = transitions.groupBy("seed_id").agg(
        count_distinct("user_id").alias("n_movers")
    )
    top_movies = top_k_per_group(
        counts, ["seed_id"], [desc("n_users"), "movie_id"], n
    ).join(users_per_seed, "seed_id")
    return with_titles(top_movies, movies).selectExpr(
        "seed_id", "rank", "movie_id", "title", "n_users", "n_users / n_movers AS share"
    )
