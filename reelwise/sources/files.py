"""Hadoop file system helpers, and materialization of intermediate tables in a shared directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial, wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from reelwise.session import run_concurrently, short_lived_shuffles

P = ParamSpec("P")
T = TypeVar("T")

_SCRATCH_NAME = f"scratch-{uuid.uuid4().hex}"
_scratch_folders: set[str] = set()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_short_lived_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing every file, directory or glob pattern that has no match."""
    missing = []
    for path in paths:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        if not file_system.globStatus(hadoop_path):
            missing.append(path)
    if missing:
        raise FileNotFoundError(f"Input not found: {', '.join(missing)}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith("."))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would scatter data over
    machine-local disks, so there the setting is required.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelwise-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique output path under the shared directory."""
    return path or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


def _scratch_folder(spark: SparkSession) -> str:
    """Get or create this process's scratch directory, which is deleted when the application exits."""
    path = f"{shared_folder(spark)}/{_SCRATCH_NAME}"
    if path not in _scratch_folders:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _scratch_folders.add(path)
    return path


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so that they do not accumulate in long-running jobs."""
    path = f"{_scratch_folder(spark)}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    token = _short_lived_folder.set(path)
    try:
        yield
    finally:
        _short_lived_folder.reset(token)
        file_system.delete(hadoop_path, True)


def frees_working_tables(job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job to run inside :func:`short_lived_tables`.

    The job must take a SparkSession or DataFrame argument and return only published tables.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        spark_or_df = next(
            arg
            for arg in (*args, *kwargs.values())
            if isinstance(arg, (SparkSession, DataFrame))
        )
        with short_lived_tables(
            spark_or_df
            if isinstance(spark_or_df, SparkSession)
            else spark_or_df.sparkSession
        ):
            return job(*args, **kwargs)

    return wrapper


def materialize(
    frame: DataFrame, reader: SparkSession | None = None, lasting: bool = False
) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back, using the ``reader`` session if given.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the result is columnar and has a
    known size, which enables column pruning and join planning from real statistics. With ``lasting``, the result
    outlives :func:`short_lived_tables`. Shuffle files produced by the write are deleted immediately.
    """
    spark = reader or frame.sparkSession
    folder = None if lasting else _short_lived_folder.get()
    path = f"{folder or _scratch_folder(spark)}/{uuid.uuid4().hex}"
    with short_lived_shuffles(frame.sparkSession):
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    materialized = spark.read.schema(frame.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_lazily(frame: DataFrame) -> Callable[[], DataFrame]:
    """Defer :func:`materialize` until the first call. The result has the same lifetime as if it were created now."""
    context = copy_context()
    return cache(lambda: context.copy().run(materialize, frame))


def observed(frame: DataFrame, **figures: Column) -> tuple[DataFrame, Row]:
    """Materialize ``frame`` and return it with metrics observed during the write: ``n_rows`` and any ``figures``."""
    observation = Observation()
    aggregates = {"n_rows": count("*"), **figures}
    materialized = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    metrics = Row(**observation.get)
    _row_counts[materialized] = metrics.n_rows
    return materialized, metrics


def counted(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and cache its row count for :func:`count_rows`."""
    return observed(frame)[0]


def count_rows(frame: DataFrame) -> int:
    """Return the memoized row count. Only the first call triggers a Spark job, and none does if it was observed."""
    if frame not in _row_counts:
        _row_counts[frame] = frame.count()
    return _row_counts[frame]


def discard(*frames: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for frame in frames:
        if path := _materialized_paths.pop(frame, None):
            file_system, hadoop_path = _resolve_hadoop_path(frame.sparkSession, path)
            file_system.delete(hadoop_path, True)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )
