"""Tests that skew-resistant join and ranking operators match their naive equivalents."""

import random
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from reelwise.operators import ranking
from reelwise.operators.joins import fits_broadcast, salted_join
from reelwise.operators.tiles import tile_grid
from reelwise.session import broadcast_threshold
from tests.support import assert_rows_equal, collect_rows, table

# Key 0 is a hot key with a third of the rows, and one row has a null key.
SKEWED_ROWS = [(0 if i % 3 == 0 else i % 17, i) for i in range(600)] + [(None, -1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    skewed_df = table(spark, "key long, value long", SKEWED_ROWS)
    lookup_df = table(
        spark,
        "key long, note string",
        [(0, "a"), (0, "b"), (1, "c"), (99, "d"), (None, "e")],
    )
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "exact copies"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, many_partitions, value
):
    skewed_df = spark.range(600, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"{value} AS value"
    )
    joined_df = salted_join(skewed_df, table(spark, "key long", [(0,)]), "key")
    rows_per_partition = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_chained_salted_joins_compute_their_input_once(spark, no_broadcast):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    skewed_df = table(spark, "key long, value long", SKEWED_ROWS).mapInArrow(
        count_rows, "key long, value long"
    )
    joined_df = salted_join(skewed_df, spark.range(17).toDF("key"), "key")
    joined_df = salted_join(joined_df, spark.range(600).toDF("value"), "value")
    assert joined_df.count() == 600 and rows_evaluated.value == len(SKEWED_ROWS)


def test_fits_broadcast_respects_session_threshold(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64kb")
    try:
        df = spark.range(100_000)
        assert broadcast_threshold(spark) == 65_536
        assert not fits_broadcast(df)
        assert fits_broadcast(df.groupBy(expr("id % 7 AS rest")).count())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tile_grid_produces_each_pair_exactly_once(spark):
    left, right = tile_grid(
        spark.range(23).toDF("a"), spark.range(31).toDF("b"), (5, 7)
    )
    assert_rows_equal(
        left.join(right, "_tile").select("a", "b"), product(range(23), range(31))
    )


@pytest.mark.parametrize(("k", "max_rows"), [(3, 10**6), (3, 1), (1100, 10**6)])
def test_top_k_per_group_with_and_without_prefiltering(spark, monkeypatch, k, max_rows):
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_GROUP", max_rows)
    df = spark.range(0, 3000, numPartitions=8).selectExpr("id % 2 AS key", "id")
    expected = [(key, 2998 + key - 2 * i, i + 1) for key in (0, 1) for i in range(k)]
    assert_rows_equal(ranking.top_k_per_group(df, ["key"], [desc("id")], k), expected)


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    df = table(
        spark,
        "key long, value long",
        SKEWED_ROWS + [(None, value) for value in range(200)],
    )
    expected = []
    for key in {key for key, _ in SKEWED_ROWS}:
        values = sorted(value for row_key, value in collect_rows(df) if row_key == key)
        expected += [
            (key, value, total) for value, total in zip(values, accumulate(values))
        ]
    assert_rows_equal(
        ranking.with_running_totals(df, ["value"], {"total": col("value")}, ["key"]),
        expected,
    )


def test_positions_are_contiguous_across_range_partitions(spark, many_partitions):
    ranked_df = ranking.with_position(spark.range(500), [desc("id")])
    assert_rows_equal(ranked_df, [(i, 500 - i) for i in range(500)])


@pytest.mark.parametrize("head", [20, 97, 500])
def test_top_n_unseen_handles_long_histories(spark, monkeypatch, no_broadcast, head):
    monkeypatch.setattr(ranking, "POSITIONS_PER_ROW", 8)
    monkeypatch.setattr(ranking, "HEAD_POSITIONS", head)
    movies = list(range(100, 200))
    histories = {
        1: movies[:95],
        2: movies[:-2],
        3: movies,
        4: [],
        5: random.Random(1).sample(movies, 50) + [7],
    }
    seen = [(user, movie) for user, history in histories.items() for movie in history]
    recommendations = ranking.top_n_unseen(
        table(spark, "user_id long", [(user,) for user in histories]),
        table(spark, "position long, movie_id long", enumerate(movies, start=1)),
        table(spark, "user_id long, movie_id long", seen + seen[:40] + [(None, 100)]),
        n=4,
    )
    expected = [
        (user, rank, movie)
        for user, history in histories.items()
        for rank, movie in enumerate(
            [movie for movie in movies if movie not in history][:4], start=1
        )
    ]
    assert_rows_equal(recommendations, expected)
