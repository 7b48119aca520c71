"""Recommendations for title requests, falling back from hybrid to content-based to popularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from reelwise.functions.text import GENRE_STOP_WORDS
from reelwise.operators.joins import union_by_name
from reelwise.operators.popularity import catalogue_counts
from reelwise.operators.ranking import LIST_LENGTH, top_k
from reelwise.operators.ratings import Split
from reelwise.operators.recommend import CONTENT_WEIGHT
from reelwise.operators.requests import similar_in_genre
from reelwise.operators.titles import with_titles
from reelwise.plans.collaborative import blended_answers
from reelwise.sources.files import frees_working_tables, materialize
from reelwise.sources.tables import publish_all


@frees_working_tables
def answer_requests(
    requests: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    content_weight: float = CONTENT_WEIGHT,
    n: int = LIST_LENGTH,
    stop_words: Sequence[str] = GENRE_STOP_WORDS,
    split: Split = Split(),
) -> dict[str, DataFrame]:
    """Publish and return ``lists`` for all requests, plus those the hybrid model left ``unanswered``, with the reason.

    A list's ``source`` is ``hybrid`` if a user who liked the movie can act as a proxy, ``content`` if only the title
    was matched, and ``popularity`` otherwise. Its ``score`` is the blended score, the genre similarity or the
    rating count, respectively.
    """
    hybrid, resolved_requests, genre_model = blended_answers(
        requests, ratings, movies, content_weight, n, stop_words, split
    )
    unanswered = resolved_requests.filter("status <> 'ok'")
    content = similar_in_genre(unanswered, genre_model, movies, n).withColumnRenamed(
        "similarity_score", "score"
    )
    popular = _most_rated_fallback(
        unanswered.join(content, "request_id", "left_anti"), ratings, movies, n
    )

    recommendations = union_by_name(
        df.select(
            "request_id",
            "rank",
            lit(source).alias("source"),
            "movie_id",
            "title",
            "score",
        )
        for source, df in {
            "hybrid": hybrid,
            "content": content,
            "popularity": popular,
        }.items()
    )
    lists = recommendations.join(resolved_requests, "request_id").select(
        "request_id",
        "rank",
        "status",
        "source",
        "seed_id",
        "movie_id",
        "title",
        "score",
    )
    return publish_all(
        {"lists": lists, "unanswered": unanswered.select("request_id", "status")},
        output,
    )


def _most_rated_fallback(
    seeds: DataFrame, ratings: DataFrame, movies: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` catalogue movies with the most rating rows for each request, excluding its seed movie."""
    most_rated = materialize(
        top_k(
            catalogue_counts(ratings, movies), [desc("num_ratings"), "movie_id"], n + 1
        )
    )
    entry_expr = "struct(rank, movie_id, title, double(num_ratings) AS score)"
    entries = (
        with_titles(most_rated, movies)
        .selectExpr(f"sort_array(collect_list({entry_expr}))")
        .scalar()
    )
    without_seed_expr = (
        f"slice(filter(entries, entry -> NOT entry.movie_id <=> seed_id), 1, {n})"
    )
    exploded = seeds.withColumn("entries", entries).selectExpr(
        "request_id", f"posexplode({without_seed_expr})"
    )
    return exploded.selectExpr(
        "request_id", "pos + 1 AS rank", "col.movie_id", "col.title", "col.score"
    )
