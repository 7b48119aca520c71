"""Streaming recommendations for user-entered titles, served from pre-fitted models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelwise.operators.content import GenreModel
from reelwise.operators.ranking import LIST_LENGTH
from reelwise.operators.recommend import NeighborRecommender
from reelwise.operators.requests import (
    ProxyUserIndex,
    resolve_seed_movies,
    similar_in_genre,
)
from reelwise.operators.titles import distinct_titles
from reelwise.sources.files import materialize
from reelwise.sources.tables import Table
from reelwise.streaming.runtime import batch_label, start_batches


class ContentRequestHandler:
    """Appends the most similar movies by genre to ``answers``, and unmatched requests to ``not_found``."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.answers = Table(spark, f"{output}/answers")
        self.not_found = Table(spark, f"{output}/not_found")

    def start(
        self,
        requests: DataFrame,
        model: GenreModel,
        movies: DataFrame,
        n: int = LIST_LENGTH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start serving a stream of requests from a model fitted on ``movies``."""
        titles = materialize(distinct_titles(movies))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            seeds = resolve_seed_movies(batch_df, movies, titles)
            self.not_found.append(
                seeds.filter("seed_id IS NULL").drop("seed_id"), batch_label(batch_id)
            )
            self.answers.append(
                similar_in_genre(seeds, model, movies, n), batch_label(batch_id)
            )

        return start_batches(requests, self.output, process_batch, interval)

    def read(self) -> DataFrame:
        """Return ``(request_id, rank, seed_id, movie_id, title, similarity_score)`` for all requests so far."""
        return self.answers.read()


class CollaborativeRequestHandler:
    """Appends to ``answers`` a proxy user's recommendations for each request, or a status saying why there are none."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.answers = Table(spark, f"{output}/answers")

    def start(
        self,
        requests: DataFrame,
        recommender: NeighborRecommender,
        n: int = LIST_LENGTH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start serving a stream of requests from a trained recommender. Batches do not rescan the raw ratings."""
        movies = recommender.movies
        titles = materialize(distinct_titles(movies))
        proxy_index = ProxyUserIndex.of(recommender.ratings, movies)
        recommender = replace(recommender, ratings=proxy_index.rated)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            resolved_requests = proxy_index.for_seeds(
                resolve_seed_movies(batch_df, movies, titles)
            )
            self.answers.append(
                recommender.for_requests(resolved_requests, n), batch_label(batch_id)
            )

        return start_batches(requests, self.output, process_batch, interval)

    def read(self) -> DataFrame:
        """Return ``(request_id, rank, status, user_id, movie_id, title, estimate)`` for all requests so far."""
        return self.answers.read()
