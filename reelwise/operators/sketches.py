"""Approximate profiling with fixed-size sketches, built per task without shuffling the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)

from reelwise.functions.text import genre_labels
from reelwise.functions.times import is_dated, utc_date
from reelwise.operators.joins import salted_join
from reelwise.operators.popularity import rating_counts
from reelwise.operators.profiling import QUARTILES, numeric_columns

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_describe(table: DataFrame) -> DataFrame:
    """Compute exact count, min and max plus approximate quartiles and distinct count of numeric columns in one pass."""
    column_stats = []
    for name in numeric_columns(table):
        as_double = col(name).cast("double")
        is_finite = F.abs(as_double) < float("inf")
        value = when(is_finite, as_double)
        # Hash the original value, since distinct 64-bit ids can collide when cast to double.
        hll_sketch = hll_sketch_agg(when(is_finite, xxhash64(name)), HLL_LOG_REGISTERS)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("n"),
                hll_sketch_estimate(hll_sketch).alias("n_distinct"),
                F.min(value).alias("min_value"),
                percentile_approx(
                    value, list(QUARTILES.values()), QUANTILE_ACCURACY
                ).alias("quartiles"),
                F.max(value).alias("max_value"),
            )
        )
    quartiles = [get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES)]
    return (
        table.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .select("column_name", "n", "n_distinct", "min_value", *quartiles, "max_value")
    )


def approx_distinct_raters(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users per genre, for each UTC year and for the period ``all``.

    The ratings are scanned once: the overall estimate comes from the union of the yearly sketches.
    """
    dated_ratings = ratings.filter(col("user_id").isNotNull() & is_dated()).select(
        "user_id", "movie_id", year(utc_date()).alias("year")
    )
    movie_genres = movies.select("movie_id", explode(genre_labels()).alias("genre"))
    return (
        salted_join(dated_ratings, movie_genres, "movie_id")
        .groupBy("genre", "year")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("user_id", HLL_LOG_REGISTERS).alias("users"),
        )
        .withColumn("period", expr("explode(array(string(year), 'all'))"))
        .groupBy("genre", "period")
        .agg(F.sum("n_rows").alias("n_rows"), hll_union_agg("users").alias("users"))
        # The self-union forces an estimate from the registers alone, which is independent of row order.
        .selectExpr(
            "genre",
            "period",
            "n_rows",
            "hll_sketch_estimate(hll_union(users, users)) AS n_users",
        )
    )


def heavy_hitters(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the movies that account for at least ``min_share`` of the rows, with their counts.

    A frequent-items sketch with ``2 / min_share`` counters has no false negatives, regardless of row order.
    A second pass counts only the sketch's candidates, whose number also bounds the broadcast size.
    """
    movie_ids = ratings.select("movie_id").dropna()
    candidates = movie_ids.freqItems(["movie_id"], min_share / 2).selectExpr(
        "explode(movie_id_freqItems) AS movie_id"
    )
    counts = rating_counts(
        movie_ids.join(broadcast(candidates), "movie_id", "left_semi")
    )
    return counts.filter(
        col("num_ratings") / movie_ids.agg(count("*")).scalar() >= min_share
    )
