"""Spark session setup, and helpers for reading the settings used to size jobs."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Performance tuning only. Results do not depend on these settings, so any other session works too.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches repeat the same stages, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of the cleanup setting's value on entry to each active short_lived_shuffles block.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelwise").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent tasks, which is the minimum partition count for expensive stages."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, which is negative when broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as that query finishes.

    Otherwise they remain until garbage collection triggers their cleanup, and a multi-step job can fill the disks.
    Blocks may overlap across threads; the last one to exit restores the session's original setting.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


class _PickleByValue:
    """Wrapper that serializes a value and its classes with cloudpickle, like a task closure. Unpickles to the value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size without requiring this package to be installed on the workers."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, far too high after a join or aggregation."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs, ignoring those whose size Spark does not know."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < 2**63 - 1)


def plan_node_names(df: DataFrame) -> set[str]:
    """Return the node names in a DataFrame's optimized logical plan, such as ``Filter`` or ``Join``."""
    return set(
        re.findall(
            r"^[ :+-]*(\w+)",
            df._jdf.queryExecution().optimizedPlan().treeString(),
            re.MULTILINE,
        )
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks in one step do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
