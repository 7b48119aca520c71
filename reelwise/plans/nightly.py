"""Nightly rebuild that ingests deliveries and change feeds, then publishes a new version of all charts and lists."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from reelwise.operators import changes, popularity
from reelwise.operators.content import GenreModel
from reelwise.operators.item_neighbors import also_liked, cosine_neighbors
from reelwise.operators.joins import union_by_name
from reelwise.operators.ratings import USER_MOVIE_KEYS, watched_pairs
from reelwise.operators.tastes import recommend_for_history
from reelwise.plans import factorization, loading
from reelwise.plans.collaborative import recommend_for_everyone
from reelwise.plans.maintenance import CatalogueStore, RatingStore, delivery_name
from reelwise.session import estimated_bytes, run_concurrently
from reelwise.sources.files import frees_working_tables, short_lived_tables
from reelwise.sources.tables import Table, publish, publish_once, read_published

# Once the stored ratings reach this size, recommenders run sequentially so only one has intermediate data on disk.
MIN_BYTES_FOR_SEQUENTIAL_RUN = 32 << 20


@dataclass(frozen=True)
class NightlyInputs:
    """The initial catalogue and ratings for the first run, plus the data received since the previous run."""

    movies: DataFrame
    ratings: DataFrame
    movie_lines: DataFrame
    rating_lines: DataFrame
    movie_changes: DataFrame
    rating_changes: DataFrame
    viewings: DataFrame


def rebuild(inputs: NightlyInputs, output: str, version: str) -> DataFrame:
    """Build all tables under ``<output>/versions/<version>``, then point ``<output>/release`` at that version.

    The stores and file ledgers under ``<output>/stores`` persist across versions. They keep tombstones and timestamps,
    so a late-arriving older change cannot overwrite a newer one, and redelivered files or changes are applied once.

    Each step writes a table and is skipped if that table exists, so rerunning a version resumes it.
    Readers using :func:`read_released` see the previous version until the new one is complete. Returns
    the release table: ``(version, table_name, n_rows)``.
    """
    build = _VersionBuild(inputs.movies.sparkSession, f"{output}/versions/{version}")
    stores_dir = f"{output}/stores"
    with short_lived_tables(build.spark):
        movies, ratings = build.together(
            movies=lambda: merged_catalogue(inputs, stores_dir),
            ratings=lambda: merged_ratings(inputs, stores_dir),
        )
    with short_lived_tables(build.spark):
        (plays,) = build.together(plays=lambda: watched_pairs(inputs.viewings, movies))
        _refit_models(build, movies, ratings, plays)
    row_counts = union_by_name(
        df.agg(
            lit(version).alias("version"),
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
        )
        for name, df in sorted(build.tables.items())
    )
    return publish(row_counts, f"{output}/release")


def read_released(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a table from the latest released version."""
    version = Table(spark, f"{output}/release").read().first().version
    return read_published(spark, f"{output}/versions/{version}/{name}")


class _VersionBuild:
    """Builds the tables of one version, computing each at most once across runs."""

    def __init__(self, spark: SparkSession, version_dir: str):
        self.spark = spark
        self.home = version_dir
        self.work = f"{version_dir}/work"
        self.tables: dict[str, DataFrame] = {}

    def together(self, **steps: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run the steps concurrently and publish each result under its step name."""
        publish_step = frees_working_tables(publish_once)
        writes = (
            partial(publish_step, self.spark, f"{self.home}/{name}", step)
            for name, step in steps.items()
        )
        published = run_concurrently(self.spark, *writes)
        self.tables.update(zip(steps, published))
        return published

    def in_turn(self, **steps: Callable[[], DataFrame]) -> list[DataFrame]:
        """Like :meth:`together`, but run the steps sequentially."""
        return [self.together(**{name: step})[0] for name, step in steps.items()]


def _refit_models(
    build: _VersionBuild, movies: DataFrame, ratings: DataFrame, plays: DataFrame
) -> None:
    """Fit every recommender on all ratings, with no holdout set, and publish its charts or lists."""
    genre_model = GenreModel.fit(movies)
    rated_pairs = ratings.select(*USER_MOVIE_KEYS)
    run_steps = (
        build.in_turn
        if estimated_bytes(ratings) >= MIN_BYTES_FOR_SEQUENTIAL_RUN
        else build.together
    )
    run_steps(
        neighbor_lists=lambda: recommend_for_everyone(
            ratings, movies, f"{build.work}/neighbors", test_percent=0
        ),
        factor_lists=lambda: factorization.rating_model(
            ratings, f"{build.work}/factors"
        ).recommend(rated_pairs, movies),
        play_lists=lambda: factorization.recommend_by_plays(
            plays, f"{build.work}/plays"
        ),
        item_neighbors=lambda: cosine_neighbors(ratings),
        also_liked=lambda: also_liked(ratings, movies),
        similar_movies=genre_model.similar_movies,
        history_lists=lambda: recommend_for_history(
            genre_model, plays.select(*USER_MOVIE_KEYS)
        ),
        charts=lambda: popularity.charts(popularity.movie_stats(ratings), movies),
        genre_charts=lambda: popularity.top_rated_per_genre(ratings, movies),
    )


def merged_catalogue(inputs: NightlyInputs, stores_dir: str) -> DataFrame:
    """Merge new deliveries and changes into the catalogue store and return the current catalogue.

    Deliveries are insert-only; corrections come through the change feed.
    """
    spark = inputs.movies.sparkSession
    store = CatalogueStore(spark, f"{stores_dir}/catalogue")
    store.start_from(inputs.movies)
    loading.load_movies(inputs.movie_lines, f"{stores_dir}/movie_delivery")

    def select_new_movies(delivered: DataFrame) -> DataFrame:
        return changes.movies_as_state(
            delivered.join(store.state.read(), "movie_id", "left_anti")
        )

    store.state.follow(
        Table(spark, f"{stores_dir}/movie_delivery/movies"), select_new_movies
    )
    store.merge(inputs.movie_changes, delivery_name(inputs.movie_changes))
    return store.movies()


def merged_ratings(inputs: NightlyInputs, stores_dir: str) -> DataFrame:
    """Merge new deliveries and changes into the rating store and return the current ratings."""
    spark = inputs.ratings.sparkSession
    store = RatingStore(spark, f"{stores_dir}/rating_store")
    store.start_from(inputs.ratings)
    loading.load_ratings(inputs.rating_lines, f"{stores_dir}/rating_delivery")
    store.state.follow(
        Table(spark, f"{stores_dir}/rating_delivery/ratings"), changes.ratings_as_state
    )
    store.merge(inputs.rating_changes, delivery_name(inputs.rating_changes))
    return store.ratings().drop("change_id")
