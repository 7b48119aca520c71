"""Tables maintained incrementally from the stream of play events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from reelwise.functions.times import MICROS_PER_SECOND, epoch_micros, floor_divide
from reelwise.operators import viewing
from reelwise.operators.changes import live_ratings, valid_rating_changes
from reelwise.operators.content import GenreModel
from reelwise.operators.joins import salted_join
from reelwise.operators.popularity import CHART_LENGTH
from reelwise.operators.ranking import LIST_LENGTH
from reelwise.operators.ratings import USER_MOVIE_KEYS, filter_to_catalogue
from reelwise.operators.tastes import recommend_like
from reelwise.operators.titles import with_titles
from reelwise.session import run_concurrently
from reelwise.sources.files import materialize
from reelwise.sources.tables import DayPartitionedLog, UpsertTable, Table
from reelwise.streaming.runtime import (
    ListTable,
    batch_label,
    newest_rows_table,
    start_batches,
)


def deduplicate_plays(
    plays: DataFrame, seen_ids: DayPartitionedLog, batch_id: int
) -> DataFrame:
    """Deduplicate plays by ``view_id``, both within the batch and against earlier batches.

    A duplicate can arrive at any time but has the same ``received_at``, so only the IDs for the batch's days are read.
    """
    view_ids = plays.selectExpr(
        "view_id", "bigint(unix_date(date(received_at))) AS day"
    )
    new_plays = plays.dropDuplicates(["view_id"]).join(
        seen_ids.around(view_ids, batch_id).distinct(), "view_id", "left_anti"
    )
    new_plays = materialize(new_plays)
    seen_ids.add(view_ids.distinct(), batch_id)
    return new_plays


class ViewingHistory:
    """Upserts play count, seconds watched and first and last play times per user and movie into ``history``."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.seen = DayPartitionedLog(spark, f"{output}/view_ids")
        self.history = UpsertTable(
            spark, f"{output}/history", USER_MOVIE_KEYS, viewing.merge_histories
        )

    def start(self, viewings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of plays, counting each ``view_id`` once."""

        def process_batch(plays: DataFrame, batch_id: int) -> None:
            self.history.append(
                viewing.plays_to_history(deduplicate_plays(plays, self.seen, batch_id)),
                batch_label(batch_id),
            )

        return start_batches(
            viewings.dropna(subset=USER_MOVIE_KEYS),
            self.output,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per user and movie played so far."""
        return self.history.read()


class TrendingMovies:
    """Maintains ``charts`` of the most played movies per rolling week, and routes late events to ``late_plays``.

    Incomplete weeks are included, and each batch recomputes only the weeks that contain its plays.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.seen = DayPartitionedLog(spark, f"{output}/view_ids")
        self.late_plays = Table(spark, f"{output}/late_plays")
        self.daily = UpsertTable(
            spark,
            f"{output}/daily_plays",
            ["day", "movie_id"],
            viewing.merge_daily_plays,
        )
        self.charts = ListTable(spark, f"{output}/charts", "period_start")

    def start(
        self,
        viewings: DataFrame,
        movies: DataFrame,
        n: int = CHART_LENGTH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming a stream of plays, which may arrive out of order."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            plays = deduplicate_plays(batch_df, self.seen, batch_id)
            if batch_id and plays.isEmpty():
                return
            on_time_plays = plays.filter(~viewing.is_late()).selectExpr(
                "date(viewed_at) AS day", "movie_id", "1 AS n_plays"
            )
            daily_delta, _ = run_concurrently(
                self.spark,
                lambda: self.daily.append(on_time_plays, batch_label(batch_id)),
                lambda: self.late_plays.append(
                    plays.filter(viewing.is_late()), batch_label(batch_id)
                ),
            )
            periods = materialize(viewing.periods_for_days(daily_delta))
            ranked = viewing.rank_trending_movies(
                self.daily.lookup(viewing.days_in_periods(periods)), periods, n
            )
            self.charts.replace(periods, with_titles(ranked, movies), batch_id)

        return start_batches(
            viewings.dropna(subset=["movie_id", "viewed_at"]),
            self.output,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the chart for every week that has plays."""
        return self.charts.read().select(
            "period_start", "rank", "movie_id", "title", "n_plays"
        )


class PlayRatingAttribution:
    """Maintains ``links`` from each play to the rating its viewer gave within a day.

    Ratings can arrive years late. A stream-stream join would drop those at the watermark and hold back the most
    recent unmatched plays. Instead, both streams are appended to a single ``events`` log, and each batch recomputes
    attribution for the affected user-movie pairs, reading only its own and adjacent days.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.events = DayPartitionedLog(spark, f"{output}/events")
        self.links = newest_rows_table(spark, f"{output}/links", "view_id")

    def start(
        self, viewings: DataFrame, changes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of plays and a stream of rating changes."""
        plays = viewings.select("view_id", *USER_MOVIE_KEYS, "viewed_at").dropna()
        ratings = live_ratings(valid_rating_changes(changes)).dropna()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            event_seconds = coalesce(
                "rated_at", floor_divide(epoch_micros("viewed_at"), MICROS_PER_SECOND)
            )
            new_events = batch_df.withColumn(
                "day", floor_divide(event_seconds, viewing.ATTRIBUTION_WINDOW_SECONDS)
            )
            # A rating affects plays on the same or previous day, whose other candidate ratings are within a day of it.
            nearby_events = self.events.around(
                new_events, batch_id, reach=1
            ).unionByName(new_events)
            related_events = materialize(
                salted_join(
                    nearby_events,
                    batch_df.select(*USER_MOVIE_KEYS).distinct(),
                    USER_MOVIE_KEYS,
                    "left_semi",
                ).distinct()
            )
            self.events.add(new_events, batch_id)

            affected_keys = new_events.selectExpr(
                *USER_MOVIE_KEYS,
                "explode(sequence(day - int(isnull(view_id)), day)) AS day",
            ).distinct()
            affected_plays = salted_join(
                related_events.filter("view_id IS NOT NULL"),
                affected_keys,
                affected_keys.columns,
                "left_semi",
            )
            attributed_plays = viewing.attribute_ratings_to_plays(
                materialize(affected_plays.select(*plays.columns)),
                related_events.filter("view_id IS NULL"),
            )
            self.links.append(
                attributed_plays.withColumn("version", lit(batch_id).cast("long")),
                batch_label(batch_id),
            )

        return start_batches(
            plays.unionByName(ratings, allowMissingColumns=True),
            self.output,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        """Return every play so far with its attributed rating, or nulls if it has none yet."""
        return self.links.read().select(
            "view_id", *USER_MOVIE_KEYS, "change_id", "rating"
        )


class BecauseYouWatched:
    """Maintains ``lists`` of unwatched movies similar to each user's latest play, refreshed as new plays arrive."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.seen = UpsertTable(
            spark,
            f"{output}/seen",
            USER_MOVIE_KEYS,
            lambda plays: viewing.latest_plays(plays, USER_MOVIE_KEYS),
        )
        self.lists = ListTable(spark, f"{output}/lists", "user_id")

    def start(
        self,
        viewings: DataFrame,
        model: GenreModel,
        n: int = LIST_LENGTH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming a stream of plays, ignoring movies that are not in the model."""

        def process_batch(plays: DataFrame, batch_id: int) -> None:
            new_plays = self.seen.append(
                filter_to_catalogue(plays, model.members), batch_label(batch_id)
            )
            affected_users = new_plays.select("user_id").distinct()
            watched = materialize(self.seen.lookup(affected_users))
            last_played = materialize(
                viewing.latest_plays(watched, ["user_id"]).select(*USER_MOVIE_KEYS)
            )
            recommendations = recommend_like(
                model, last_played, watched.select(*USER_MOVIE_KEYS), n
            )
            self.lists.replace(
                last_played,
                recommendations.join(
                    last_played.withColumnRenamed("movie_id", "seed_id"), "user_id"
                ),
                batch_id,
            )

        plays = viewings.dropna(subset=USER_MOVIE_KEYS).select(
            *USER_MOVIE_KEYS, "view_id", "viewed_at"
        )
        return start_batches(plays, self.output, process_batch, interval)

    def read(self) -> DataFrame:
        """Return each user's current recommendations."""
        return self.lists.read().select(
            "user_id", "rank", "seed_id", "movie_id", "similarity"
        )
