"""Skew-resistant joins, plus union and repartitioning helpers."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from reelwise.functions.scores import hash_bucket
from reelwise.session import (
    broadcast_threshold,
    estimated_bytes,
    plan_node_names,
    shuffle_partitions,
    task_slots,
)
from reelwise.sources.files import materialize

# Lower bounds on the amount of data per salt and per task.
MIN_ROWS_PER_SALT = 10_000
MIN_BYTES_PER_TASK = 1 << 20

# Target number of ratings per task in a high-cardinality aggregation.
ROWS_PER_GROUPING = 500_000

# Plans with only _SIZED_STEPS nodes have a known size; those with only _CHEAP_STEPS nodes are cheap to recompute.
_SIZED_STEPS = {"Relation", "LocalRelation", "Range", "Project", "Union"}
_CHEAP_STEPS = _SIZED_STEPS | {"Filter", "Generate"}

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], dict[int, int]]] = (
    WeakKeyDictionary()
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its plan consists only of scans and cheap row-wise transformations."""
    return df if plan_node_names(df) <= _CHEAP_STEPS else materialize(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold. Runs a job only if its size is unknown."""
    threshold = broadcast_threshold(df.sparkSession)
    if estimated_bytes(df) <= threshold:
        return True
    if threshold < 0 or plan_node_names(df) <= _SIZED_STEPS:
        return False
    row_size_sql = " + ".join(_field_size_sql(field) for field in df.schema)
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0] <= threshold


def _field_size_sql(field: StructField) -> str:
    dtype = field.dataType
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"16L + coalesce(8L * array_size(`{field.name}`), 0)"
    if isinstance(dtype, (ArrayType, MapType, StringType, StructType)):
        return f"8L + coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
    return "8L"


def salt_column(df: DataFrame, n_salts: int | Column) -> Column:
    """Return a salt in ``[0, n_salts)`` for each row of ``df`` that is stable across task retries.

    The hash includes the partition ID so that even duplicate rows can get different salts. Floating-point columns
    are excluded because a recomputed sum can differ in its last bits.
    """
    stable_cols = [f"`{field.name}`" for field in df.schema if _is_hash_stable(field)]
    return hash_bucket(n_salts, spark_partition_id(), *stable_cols)


def _is_hash_stable(field: StructField) -> bool:
    dtype = field.dataType
    return (
        all(map(_is_hash_stable, dtype))
        if isinstance(dtype, StructType)
        else isinstance(dtype, (IntegralType, StringType))
    )


def salted_join(
    large_df: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates skewed join keys in ``large_df``.

    If ``other_df`` fits, it is broadcast and ``large_df`` is not shuffled. Otherwise each hot key is salted in
    proportion to its row count, and only the matching rows of ``other_df`` are replicated. A side that has to be
    measured or counted is materialized first to avoid recomputing it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if 0 <= broadcast_threshold(other_df.sparkSession) < estimated_bytes(other_df):
        other_df = ensure_materialized(other_df)
    if fits_broadcast(other_df):
        return large_df.join(broadcast(other_df), keys, how)

    large_df = ensure_materialized(large_df)
    cached_hot_keys = _hot_key_cache.setdefault(large_df, {})
    if tuple(keys) not in cached_hot_keys:
        cached_hot_keys[tuple(keys)] = _find_hot_keys(large_df, keys)
    if not cached_hot_keys[tuple(keys)]:
        return large_df.join(other_df, keys, how)

    hot_keys_array = from_json(
        lit(json.dumps([*cached_hot_keys[tuple(keys)].items()])), "array<array<long>>"
    )
    hot_keys_df = large_df.sparkSession.range(1, numPartitions=1).select(
        explode(hot_keys_array).alias("_hot")
    )
    key_hash = xxhash64(
        *(col(key).try_cast(large_df.schema[key].dataType) for key in keys)
    )
    n_salts = expr("int(coalesce(_hot[1], 1))")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys_df), key_hash == col("_hot")[0], "left")
            .withColumn("_salt", salt)
            .drop("_hot")
        )

    salted_df = add_salt(large_df, salt_column(large_df, n_salts))
    replicated_df = add_salt(other_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(table: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map the hash of each hot key in a materialized table to the number of salts it needs.

    At most four keys per shuffle partition are returned, so a key dropped by that limit holds no more than a
    quarter of an average partition.
    """
    if estimated_bytes(table) <= 8 * MIN_ROWS_PER_SALT:
        return {}
    max_hot_keys = 4 * shuffle_partitions(table.sparkSession)
    key_counts = (
        table.groupBy(xxhash64(*keys)).count().filter(f"count > {MIN_ROWS_PER_SALT}")
    )
    hot_keys = key_counts.orderBy(desc("count")).limit(max_hot_keys).collect()
    return {
        key_hash: min(math.ceil(n_rows / MIN_ROWS_PER_SALT), max_hot_keys)
        for key_hash, n_rows in hot_keys
    }


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` ahead of a high-cardinality aggregation, sizing partitions from ``n_rows`` source rows.

    Partial aggregation before the shuffle would barely reduce the data and would buffer nearly one group per row.
    """
    return df.repartition(
        max(task_slots(df.sparkSession), math.ceil(n_rows / ROWS_PER_GROUPING)), *keys
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` into at least one partition per task slot, ahead of a compute-heavy step.

    An explicit partition count stops adaptive query execution from coalescing partitions based on size alone.
    """
    spark = df.sparkSession
    partitions_by_size = min(
        shuffle_partitions(spark), estimated_bytes(df) // MIN_BYTES_PER_TASK
    )
    return df.repartition(max(task_slots(spark), partitions_by_size), *keys)
