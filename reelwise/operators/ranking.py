"""Skew-safe top-k rankings and running totals that avoid collecting a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    count,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from reelwise.operators.joins import salt_column, salted_join
from reelwise.session import shuffle_partitions
from reelwise.sources.files import materialize

Order = Sequence[Column | str]

# Default number of recommendations per list.
LIST_LENGTH = 10

# Maximum rows that one group may shuffle to a single task during ranking.
MAX_ROWS_PER_GROUP = 1_000_000

# Maximum positions exploded from one row, and the base size of a shared ranking's broadcast head.
POSITIONS_PER_ROW = 4096
HEAD_POSITIONS = 500


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Only each task's local top ``k`` rows are merged."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so hot keys cost no more than others.
    A salted top-k runs first when that is not enough: when ``k`` rows from every task are still too many,
    or when ``k`` exceeds the threshold for Spark's window group limit optimization.
    """

    def limit_per_group(rows: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return rows.withColumn("rank", rank).filter(f"rank <= {k}")

    spark = df.sparkSession
    n_tasks, salt = shuffle_partitions(spark), None
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = salt_column(df, n_tasks)
    elif k * n_tasks > MAX_ROWS_PER_GROUP:
        salt = spark_partition_id() % math.isqrt(n_tasks)
    if salt is not None:
        df = limit_per_group(df.withColumn("_part", salt), *keys, "_part").drop(
            "rank", "_part"
        )
    return limit_per_group(df, *keys)


def with_running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add running totals ordered by ``order``, which must be unique within each group of ``keys``.

    Rows are range-partitioned and summed within each partition. Only a partition's first group can start in
    an earlier partition, so there is at most one offset row to carry over per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    segment_cols = [*keys, "_range"]
    # Join on a struct so that null keys also match.
    join_key = struct(*segment_cols).alias("_piece")
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*segment_cols)
        .agg(*(F.sum(value).alias(f"_{name}") for name, value in totals.items()))
        .select(
            join_key,
            *(
                F.sum(f"_{name}").over(offset_window).alias(f"_{name}")
                for name in totals
            ),
        )
        .dropna("all", subset=[f"_{name}" for name in totals])
    )
    running_window = (
        Window.partitionBy(*segment_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    by_range = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_range"
    )
    with_offsets = by_range.select("*", join_key).join(
        broadcast(offsets), "_piece", "left"
    )
    return with_offsets.select(
        *df.columns,
        *(
            (F.sum(value).over(running_window) + coalesce(f"_{name}", lit(0))).alias(
                name
            )
            for name, value in totals.items()
        ),
    )


def with_previous_row(
    df: DataFrame, order: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Add the ``previous`` row as a struct, ordered by ``order``, which must be unique within each group of ``keys``.

    Rows are range-partitioned, and each partition's last row is copied to the next so the lag crosses boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    row = struct(*keys, *order, *df.drop(*keys, *order).columns)
    last_rows = partitioned.groupBy("_range").agg(F.max(row).alias("_last"))
    boundary_rows = last_rows.select(
        "_last.*", lead("_range").over(Window.orderBy("_range")).alias("_range")
    )
    combined = partitioned.unionByName(
        boundary_rows.dropna(subset="_range").withColumn("_lent", lit(True)),
        allowMissingColumns=True,
    )
    by_range = combined.repartitionById(shuffle_partitions(df.sparkSession), "_range")
    previous = lag(row).over(Window.partitionBy("_range", *keys).orderBy(*order))
    return (
        by_range.withColumn("previous", previous)
        .filter("_lent IS NULL")
        .select(*df.columns, "previous")
    )


def with_position(df: DataFrame, order: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number as ``position``, globally or per group, without a single-partition sort."""
    if keys:
        return with_running_totals(df, order, {"position": lit(1)}, keys)
    # The id stores the partition id in its upper bits and the row's offset within the partition in the lower 33.
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(ordered.withColumn("_id", monotonically_increasing_id()))
    sizes = dict(partitioned.groupBy(shiftright("_id", 33)).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(shiftright(_id, 33))]"
    return partitioned.selectExpr(
        *df.columns, f"{offset_expr} + (_id & {2**33 - 1}) AS position"
    )


def explode_positions(df: DataFrame, length: str) -> DataFrame:
    """Explode a positive ``length`` column into one row per 1-based ``position``, splitting long sequences across tasks."""
    other_cols = [column for column in df.columns if column != length]
    return (
        df.selectExpr(
            "*", f"explode(sequence(1L, `{length}`, {POSITIONS_PER_ROW}L)) AS _first"
        )
        .repartition(shuffle_partitions(df.sparkSession), *other_cols, "_first")
        .selectExpr(
            *other_cols,
            f"explode(sequence(_first, least(`{length}`, _first + {POSITIONS_PER_ROW - 1}))) AS position",
        )
    )


def with_search_depth(users: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """Add ``depth``, the number of ranking entries to scan to guarantee ``n`` that are not in a user's ``seen`` rows."""
    seen_counts = users.join(
        seen.groupBy("user_id").agg(count("*").alias("depth")), "user_id", "left"
    )
    return seen_counts.withColumn("depth", expr(f"coalesce(depth, 0) + {n}"))


def top_n_unseen(
    users: DataFrame, ranking: DataFrame, seen: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` movies of a shared ranking that are not in ``seen``, for each of the distinct ``users``.

    ``ranking`` must have a ``movie_id`` and come from :func:`with_position`. Most users need only its head, whose
    fixed size bounds both the broadcast and each user's group. The rest fall back to searching the full ranking.
    """
    head_size = HEAD_POSITIONS + n
    head = broadcast(ranking.filter(f"position <= {head_size}"))
    seen_positions = (
        seen.join(head, "movie_id")
        .groupBy("user_id")
        .agg(collect_set("position").alias("taken"))
    )
    unseen_expr = f"slice(array_except(sequence(1L, least(size(taken) + {n}, {head_size})), taken), 1, {n}) AS free"
    unseen_positions = materialize(
        users.join(seen_positions, "user_id", "left")
        .withColumn("taken", expr("coalesce(taken, array())"))
        .selectExpr("user_id", unseen_expr)
    )
    recommendations = (
        unseen_positions.filter(f"size(free) = {n}")
        .selectExpr("user_id", "posexplode(free) AS (place, position)")
        .selectExpr("user_id", "place + 1 AS rank", "position")
        .join(head, "position")
    )
    fallback_users = unseen_positions.filter(f"size(free) < {n}").select("user_id")
    if not fallback_users.isEmpty():
        recommendations = recommendations.unionByName(
            _top_n_unseen_distributed(fallback_users, ranking, seen, n)
        )
    return recommendations.drop("position")


def _top_n_unseen_distributed(
    users: DataFrame, ranking: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Find ``n`` unseen movies in the first ``n + s`` positions, split across tasks, for a user who has seen ``s``."""
    seen_pairs = salted_join(
        seen.select("user_id", "movie_id"), users, "user_id", "left_semi"
    ).distinct()
    seen_positions = salted_join(seen_pairs, ranking, "movie_id").select(
        "user_id", "position"
    )
    unseen_positions = explode_positions(
        with_search_depth(users, seen_positions, n), "depth"
    ).join(seen_positions, ["user_id", "position"], "left_anti")
    return salted_join(
        top_k_per_group(unseen_positions, ["user_id"], ["position"], n),
        ranking,
        "position",
    )
