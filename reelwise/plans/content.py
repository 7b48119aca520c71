"""Batch jobs for the content-based genre recommender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.functions.text import GENRE_STOP_WORDS, format_similarity_line
from reelwise.operators.changes import list_changes
from reelwise.operators.content import GenreModel
from reelwise.operators.ranking import LIST_LENGTH
from reelwise.operators.requests import resolve_seed_movies, similar_in_genre
from reelwise.operators.titles import with_titles
from reelwise.session import run_concurrently
from reelwise.sources.csv_files import read_movies
from reelwise.sources.files import frees_working_tables, materialize
from reelwise.sources.tables import publish, publish_all, publish_once


@frees_working_tables
def recommend_by_genre(
    spark: SparkSession,
    movies_csv: str,
    requests: DataFrame,
    output: str,
    n: int = LIST_LENGTH,
    stop_words: Sequence[str] = GENRE_STOP_WORDS,
) -> dict[str, DataFrame]:
    """Recommend movies with similar genres for each requested title, using a catalogue CSV file.

    Publishes and returns the ``model_size``, the ``lists`` and the requests whose title was ``not_found``.
    """
    movies = materialize(read_movies(spark, movies_csv))
    model, seeds = run_concurrently(
        spark,
        lambda: GenreModel.fit(movies, stop_words),
        lambda: resolve_seed_movies(requests, movies),
    )
    lists = similar_in_genre(seeds, model, movies, n)
    results = {
        "model_size": model.size(),
        "lists": lists.withColumn("label", format_similarity_line("similarity_score")),
        "not_found": seeds.filter("seed_id IS NULL").drop("seed_id"),
    }
    return publish_all(results, output)


def similar_lists(movies: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the ``n`` most similar movies by genre for every movie, each with a display label."""
    lists = with_titles(GenreModel.fit(movies).similar_movies(n=n), movies)
    return lists.select(
        "seed_id",
        "rank",
        "movie_id",
        "similarity",
        format_similarity_line("similarity").alias("label"),
    )


@frees_working_tables
def publish_similar_lists(
    movies: DataFrame, path: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Overwrite the table at ``path`` with the catalogue's :func:`similar_lists`."""
    return publish(similar_lists(movies, n), path)


@frees_working_tables
def refresh_similar_lists(
    before: DataFrame, after: DataFrame, path: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Refresh the lists at ``path`` from the ``after`` catalogue, and return the added and removed entries.

    If nothing is published yet, the lists for the ``before`` catalogue are published first. Any catalogue change
    affects every term weight, so all lists are recomputed.
    """
    spark = after.sparkSession
    old_lists, new_lists = run_concurrently(
        spark,
        lambda: publish_once(spark, path, lambda: similar_lists(before, n)),
        lambda: similar_lists(materialize(after), n),
    )
    return list_changes(old_lists, publish(new_lists, path))
