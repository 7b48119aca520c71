"""Partition the pairwise comparison of two tables into tiles of bounded size, as in block matrix multiplication.

A tile holds the rows from both sides that one task compares. The task searches it with vectorised code and emits
only the top rows, so the full set of pairs is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.functions.scores import hash_bucket
from reelwise.session import shuffle_partitions, task_slots
from reelwise.sources.files import count_rows

# Tasks are capped at this many per slot, or at the shuffle partition count if higher. Past the cap, a task runs several tiles.
MAX_TASKS_PER_SLOT = 16

TileFunction = Callable[[pa.Table, pa.Table], pa.Table]


def tile_grid(
    left: DataFrame,
    right: DataFrame,
    block_rows: tuple[int, int],
    sizes: tuple[int, int] | None = None,
    widen: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Split both sides into blocks of about ``block_rows`` rows, and assign each pair of blocks to one ``_tile``.

    Rows are hash-partitioned on their first column, which should be unique. Both sides are counted first,
    unless ``sizes`` gives upper bounds on their row counts. If there would be fewer tiles than task slots, the larger
    side is split into more blocks, or the left side if ``widen`` is false.
    """
    n_slots = task_slots(left.sparkSession)
    n_left, n_right = sizes or (count_rows(left), count_rows(right))
    if not (n_left and n_right):
        return left.limit(0).withColumn("_tile", lit(0)), right.limit(0).withColumn(
            "_tile", lit(0)
        )
    height = math.ceil(n_left / block_rows[0])
    width = math.ceil(n_right / block_rows[1])
    if n_left >= n_right or not widen:
        height = max(height, math.ceil(n_slots / width))
    else:
        width = max(width, math.ceil(n_slots / height))

    row_start = hash_bucket(height, left.columns[0]) * width
    left_tile_ids = sequence(row_start, row_start + (width - 1))
    right_tile_ids = sequence(
        hash_bucket(width, right.columns[0]), lit(height * width - 1), lit(width)
    )
    return (
        repartition_by_tile(
            left.withColumn("_tile", explode(left_tile_ids)), height * width
        ),
        repartition_by_tile(
            right.withColumn("_tile", explode(right_tile_ids)), height * width
        ),
    )


def repartition_by_tile(df: DataFrame, n_tiles: int) -> DataFrame:
    """Distribute tiles evenly across tasks by their zero-based ``_tile`` id. Hash partitioning would cause collisions."""
    spark = df.sparkSession
    max_tasks = max(shuffle_partitions(spark), MAX_TASKS_PER_SLOT * task_slots(spark))
    return df.repartitionById(min(n_tiles, max_tasks), "_tile")


def map_tiles(
    left: DataFrame, right: DataFrame, search_fn: TileFunction, schema: str
) -> DataFrame:
    """Cogroup both sides by ``_tile`` and apply ``search_fn`` to every tile that has rows from both."""
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not (left_rows.num_rows and right_rows.num_rows):
            return empty_table
        result = search_fn(left_rows, right_rows)
        return (
            result.select(empty_table.column_names).cast(empty_table.schema)
            if result.num_rows
            else empty_table
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same table.
    left = left.toDF(*left.columns)
    right = right.toDF(*right.columns)
    return (
        left.groupBy("_tile")
        .cogroup(right.groupBy("_tile"))
        .applyInArrow(process_tile, schema)
    )
