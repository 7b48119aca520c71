"""Sparse TF-IDF vectors. Spark ML's IDF lacks the ``+ 1`` that gives common terms a non-zero weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    expr,
    inline,
    inline_outer,
    isnotnull,
    sort_array,
    struct,
    when,
)

from reelwise.functions.text import GENRE_STOP_WORDS, tokens


def fill_genres(movies: DataFrame) -> DataFrame:
    """Replace null genres with an empty string."""
    return movies.fillna({"genres": ""})


def term_counts(
    documents: DataFrame,
    keys: Sequence[str],
    stop_words: Sequence[str] = GENRE_STOP_WORDS,
    keep_empty: bool = False,
) -> DataFrame:
    """Compute the frequency (``tf``) of each term in each row's ``genres``, without a shuffle.

    With ``keep_empty``, rows without terms are kept with a null term.
    """
    words = array_sort(F.filter(tokens("genres"), lambda word: ~word.isin(*stop_words)))
    tf_expr = "size(words) - size(array_remove(words, word))"
    term_counts_expr = f"transform(array_distinct(words), word -> struct(word AS term, {tf_expr} AS tf))"
    inline_fn = inline_outer if keep_empty else inline
    return documents.withColumn("words", words).select(
        *keys, inline_fn(expr(term_counts_expr))
    )


def with_idf(frequencies: DataFrame, n_documents: int) -> DataFrame:
    """Add ``idf``, the smoothed inverse of the document frequency ``df``. The result is at least 1."""
    return frequencies.withColumn("idf", expr(f"ln({1 + n_documents} / (1 + df)) + 1"))


def build_unit_vectors(weights: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``term`` and ``weight`` rows into one L2-normalised vector per key.

    A vector is a pair of ``terms`` and ``weights`` arrays, both bounded by the vocabulary size. Any extra
    column, such as ``tf``, is collected into an array of the same name.
    """
    extra_columns = [
        column for column in weights.columns if column not in (*keys, "term", "weight")
    ]
    entry = when(isnotnull("term"), struct("term", "weight", *extra_columns))
    return (
        weights.groupBy(*keys)
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            expr("sqrt(sum(weight * weight)) AS length"),
        )
        .selectExpr(
            *keys,
            "entries.term AS terms",
            "transform(entries, entry -> entry.weight / length) AS weights",
            "coalesce(length, 0) AS length",
            *(f"entries.{name} AS {name}" for name in extra_columns),
        )
    )


def explode_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Explode vectors into ``(key, term, weight)`` rows."""
    return vectors.selectExpr(
        key, "inline(arrays_zip(terms, weights)) AS (term, weight)"
    )


def dot_product(left_prefix: str, right_prefix: str) -> Column:
    """Return the dot product of two vectors in the same row, identified by their column prefixes."""
    right_weight = f"get({right_prefix}weights, int(array_position({right_prefix}terms, term)) - 1)"
    products = f"zip_with({left_prefix}terms, {left_prefix}weights, (term, weight) -> weight * coalesce({right_weight}, 0))"
    return expr(f"aggregate({products}, 0D, (total, part) -> total + part)")
