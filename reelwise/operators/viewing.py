"""Aggregations over play events that can be applied incrementally, as in the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    last,
    struct,
)

from reelwise.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    floor_divide,
)
from reelwise.operators.joins import salted_join
from reelwise.operators.popularity import CHART_LENGTH
from reelwise.operators.ranking import top_k_per_group
from reelwise.operators.ratings import USER_MOVIE_KEYS
from reelwise.sources.files import materialize

# Length of a trending period, and the allowed lateness of a play, measured from its start time.
PERIOD_DAYS = 7
MAX_DELAY_SECONDS = SECONDS_PER_DAY

# Maximum time after a play within which a rating is attributed to it.
ATTRIBUTION_WINDOW_SECONDS = SECONDS_PER_DAY


def plays_to_history(plays: DataFrame) -> DataFrame:
    """Convert each deduplicated play to a single-play history row for :func:`merge_histories`."""
    return plays.selectExpr(
        *USER_MOVIE_KEYS,
        "1L AS n_plays",
        "bigint(coalesce(seconds_watched, 0)) AS total_seconds",
        "viewed_at AS first_viewed_at",
        "viewed_at AS last_viewed_at",
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Aggregate partial histories into one row per user and movie."""
    return histories.groupBy(*USER_MOVIE_KEYS).agg(
        F.sum("n_plays").alias("n_plays"),
        F.sum("total_seconds").alias("total_seconds"),
        F.min("first_viewed_at").alias("first_viewed_at"),
        F.max("last_viewed_at").alias("last_viewed_at"),
    )


def latest_plays(plays: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest play per key by ``viewed_at``, then highest ``view_id``. Null timestamps count as oldest."""
    return top_k_per_group(
        plays, keys, [desc_nulls_last("viewed_at"), desc("view_id")], 1
    ).drop("rank")


def is_late() -> Column:
    """Return whether a play arrived too long after its start time to count towards trending."""
    return (
        epoch_micros("received_at") - epoch_micros("viewed_at")
        > MAX_DELAY_SECONDS * MICROS_PER_SECOND
    )


def merge_daily_plays(counts: DataFrame) -> DataFrame:
    """Sum ``n_plays`` per ``day`` and movie."""
    return counts.groupBy("day", "movie_id").agg(F.sum("n_plays").alias("n_plays"))


def _explode_periods(days: DataFrame) -> DataFrame:
    """Explode each row into one row per ``period_start`` whose period contains its ``day``."""
    with_offsets = days.withColumn(
        "_back", expr(f"explode(sequence(0, {PERIOD_DAYS - 1}))")
    )
    return with_offsets.withColumn("period_start", date_sub("day", "_back")).drop(
        "_back"
    )


def periods_for_days(days: DataFrame) -> DataFrame:
    """Return the distinct periods that contain any of the given days."""
    return (
        _explode_periods(days.select("day").distinct())
        .select("period_start")
        .distinct()
    )


def days_in_periods(periods: DataFrame) -> DataFrame:
    """Return the distinct days in the given periods."""
    with_offsets = periods.selectExpr(
        "period_start", f"explode(sequence(0, {PERIOD_DAYS - 1})) AS ahead"
    )
    return with_offsets.selectExpr("date_add(period_start, ahead) AS day").distinct()


def rank_trending_movies(
    daily_plays: DataFrame, periods: DataFrame, n: int = CHART_LENGTH
) -> DataFrame:
    """Return the ``n`` most played movies in each given period. Only the daily counts are replicated per period."""
    totals = (
        salted_join(_explode_periods(daily_plays), periods, "period_start", "left_semi")
        .groupBy("period_start", "movie_id")
        .agg(F.sum("n_plays").alias("n_plays"))
    )
    return top_k_per_group(totals, ["period_start"], [desc("n_plays"), "movie_id"], n)


def attribute_ratings_to_plays(plays: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add to each play the ``change_id`` and ``rating`` of the user's next rating of the movie within a day, or nulls.

    This is an as-of join, implemented with a window in descending time order. Both sides are reduced to one
    row per second and partitioned by day, so no partition exceeds a few days' worth of seconds, even for a hot
    user-movie key. Each rating is replicated to its own day and the previous one, so plays on either can match it.
    """
    viewed_at_micros = epoch_micros("viewed_at")
    plays_with_bounds = plays.withColumns(
        {
            "second": -floor_divide(-viewed_at_micros, MICROS_PER_SECOND),
            "deadline": floor_divide(viewed_at_micros, MICROS_PER_SECOND)
            + ATTRIBUTION_WINDOW_SECONDS,
        }
    )
    day = floor_divide(col("second"), ATTRIBUTION_WINDOW_SECONDS)
    play_keys = (
        plays_with_bounds.select(*USER_MOVIE_KEYS, "second")
        .distinct()
        .withColumn("day", day)
    )
    candidate_ratings = (
        ratings.groupBy(*USER_MOVIE_KEYS, col("rated_at").alias("second"))
        .agg(F.min(struct("rated_at", "change_id", "rating")).alias("verdict"))
        .withColumn("day", explode(array(day - 1, day)))
    )
    descending_window = (
        Window.partitionBy(*USER_MOVIE_KEYS, "day")
        .orderBy(desc("second"), isnull("verdict"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_ratings = (
        play_keys.unionByName(candidate_ratings, allowMissingColumns=True)
        .withColumn("next", last("verdict", ignorenulls=True).over(descending_window))
        .filter("verdict IS NULL AND next IS NOT NULL")
        .select(*USER_MOVIE_KEYS, "second", "next")
    )
    return (
        salted_join(
            plays_with_bounds,
            materialize(next_ratings),
            [*USER_MOVIE_KEYS, "second"],
            "left",
        )
        .withColumn("next", expr("if(next.rated_at <= deadline, next, NULL)"))
        .select(*plays.columns, "next.change_id", "next.rating")
    )
