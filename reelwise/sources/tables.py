"""Output tables with atomic commits, which stay consistent if a job fails mid-write.

A table is a directory of numbered Parquet directories. A write is committed only once its empty marker file exists
in ``_commits``, so readers never see partial writes and labeled writes are idempotent. Nothing is overwritten or
deleted; directories older than the latest snapshot can be expired by a storage lifecycle policy.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from reelwise.functions.scores import hash_bucket
from reelwise.operators.joins import salted_join
from reelwise.session import (
    estimated_bytes,
    input_bytes,
    run_concurrently,
    short_lived_shuffles,
)
from reelwise.sources.files import exists, list_names, touch

# An upsert table is compacted once it has enough deltas and they reach a fraction of its base size, or at MAX_DELTAS.
MIN_DELTAS_TO_COMPACT = 16
GROWTH_TO_COMPACT = 0.25
MAX_DELTAS = 1024

# Commit markers are grouped into pages of this size. All pages but the last are immutable, so their listing is cached.
COMMITS_PER_PAGE = 100

# Large upsert table writes are hash-bucketed on the first key, into a power-of-two number of buckets of about this size.
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16

# A lookup pushes up to MAX_LISTED_KEYS values of the first key down to the scan as an IN filter. Larger sets are
# reduced to at most KEY_MARKS hashes, which are broadcast to filter out non-matching rows before the shuffle.
MAX_LISTED_KEYS = 1000
KEY_MARKS = 1 << 20

# Logs are partitioned by day modulo this value, which bounds the partition count for any range of timestamps.
DAY_FOLDERS = 4096

_SNAPSHOT = "snapshot"
_DELTA = "delta"
_BUCKETS = "buckets-"


class Commit(NamedTuple):
    """A committed write: either a full snapshot of the table or a delta on top of earlier commits."""

    number: str
    kind: str
    label: str = ""

    @property
    def name(self) -> str:
        return "-".join(part for part in self if part)


class Table:
    """A table that supports atomic replacement and idempotent appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema = None
        self._closed_pages: dict[str, list[Commit]] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        pages = list_names(self.spark, f"{self.path}/_commits")
        commits_by_page = [
            self._closed_pages.get(page) or self._read_page(page) for page in pages
        ]
        self._closed_pages.update(zip(pages[:-1], commits_by_page))
        return [commit for page in commits_by_page for commit in page]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        return self._scan([self._write(rows, _SNAPSHOT, "")])

    def replace_folder(self, write_fn: Callable[[str], object]) -> str:
        """Commit a snapshot of arbitrary files, such as a model, written by ``write_fn``. Return its directory."""
        self._commit(write_fn, _SNAPSHOT, "")
        return self.folder()

    def folder(self) -> str:
        """Return the directory of the latest commit."""
        return self._folders(self.commits())[-1]

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append ``rows`` unless ``label`` is already committed. Return the rows stored under the label."""
        if not re.fullmatch(r"[A-Za-z0-9_]+(-[A-Za-z0-9_]+)*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and inner '-', not {label!r}"
            )
        if not self.has(label):
            self._write(rows, _DELTA, label)
        return self.added(label)

    def added(self, label: str) -> DataFrame:
        """Return the rows appended under ``label``."""
        return self._scan(
            [commit for commit in self.commits() if commit.label == label]
        )

    def behind(self, source: Table) -> list[str]:
        """Return the labels appended to ``source`` but not yet to this table, oldest first."""
        committed_labels = {commit.label for commit in self.commits()}
        return [
            commit.label
            for commit in source.commits()
            if commit.kind == _DELTA and commit.label not in committed_labels
        ]

    def follow(
        self, source: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Sync incrementally from ``source``: apply ``transform`` to each unprocessed delta and append the result."""
        for label in self.behind(source):
            self.append(transform(source.added(label)), label)

    def read(self) -> DataFrame:
        """Return the current contents. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live_commits())

    def compact(self) -> DataFrame:
        """Compact the table into a single snapshot and return it. Committed labels are retained."""
        return self.replace(self.read())

    def _read_page(self, page: str) -> list[Commit]:
        return [
            Commit(*name.split("-", 2))
            for name in list_names(self.spark, f"{self.path}/_commits/{page}")
        ]

    def _live_commits(self, before: str | None = None) -> list[Commit]:
        commits = list(takewhile(lambda commit: commit.label != before, self.commits()))
        snapshot_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT),
            default=0,
        )
        return commits[snapshot_index:]

    def _folders(self, commits: Sequence[Commit]) -> list[str]:
        if not commits:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return [f"{self.path}/{commit.name}" for commit in commits]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        return self._read_folders(self._folders(commits))

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _write(self, rows: DataFrame, kind: str, label: str) -> Commit:
        with short_lived_shuffles(rows.sparkSession):
            commit = self._commit(partial(self._fill, rows), kind, label)
        self._schema = rows.schema
        return commit

    def _fill(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _commit(
        self, write_fn: Callable[[str], object], kind: str, label: str
    ) -> Commit:
        next_number = (
            max((int(commit.number) for commit in self.commits()[-1:]), default=0) + 1
        )
        # On retry, skip any directories left behind by uncommitted writes.
        candidates = (
            Commit(f"{number:010d}", kind, label) for number in count(next_number)
        )
        commit = next(
            candidate
            for candidate in candidates
            if not exists(self.spark, f"{self.path}/{candidate.name}")
        )
        write_fn(f"{self.path}/{commit.name}")
        touch(
            self.spark,
            f"{self.path}/_commits/page-{int(commit.number) // COMMITS_PER_PAGE:010d}/{commit.name}",
        )
        return commit


class UpsertTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    ``combine`` reduces its input to one row per key, and must be associative and commutative.
    Readers apply it to the keys updated since the last snapshot. Large writes are bucketed and files are sorted
    by key, so that a lookup can prune buckets and skip row groups that cannot match.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.combine = combine
        self._bucket_counts: dict[str, int] = {}

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Upsert ``rows`` unless ``label`` is already committed. Return the rows stored under the label."""
        stored_df = super().append(self.combine(rows), label)
        if self._is_worth_compacting():
            self.compact()
        return stored_df

    def read(self) -> DataFrame:
        commits = self._live_commits()
        base_df = self._scan(commits[:1])
        if len(commits) == 1:
            return base_df
        deltas_df = self._scan(commits[1:])
        updated_keys = deltas_df.select(*self.keys)
        merged_df = self.combine(
            base_df.join(updated_keys, self.keys, "left_semi").unionByName(deltas_df)
        )
        return base_df.join(updated_keys, self.keys, "left_anti").unionByName(merged_df)

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns must be a prefix of the table's keys.

        If ``before`` is given, read the table as it was just before that label was committed.
        """
        key = self.keys[0]
        commits = self._live_commits(before)
        self._schema = self._schema or super().read().schema
        values = keys_df.select(
            col(key).try_cast(self._schema[key].dataType).alias(key)
        )
        folders = self._holding(values, self._folders(commits)) if commits else []
        rows = (
            _among(self._read_folders(folders), values)
            if folders
            else super().read().limit(0)
        )
        return self.combine(salted_join(rows, keys_df, keys_df.columns, "left_semi"))

    def _fill(self, rows: DataFrame, folder: str) -> None:
        n_buckets = min(
            1 << (input_bytes(rows) // (2 * BUCKET_BYTES)).bit_length(), MAX_BUCKETS
        )
        if n_buckets == 1 or rows.isEmpty():
            rows.sortWithinPartitions(*self.keys).write.parquet(folder)
        else:
            bucketed_df = rows.withColumn(
                "_bucket", hash_bucket(n_buckets, self.keys[0])
            ).hint("rebalance", "_bucket")
            sorted_df = bucketed_df.sortWithinPartitions("_bucket", *self.keys)
            sorted_df.write.partitionBy("_bucket").parquet(
                f"{folder}/{_BUCKETS}{n_buckets}"
            )

    def _holding(self, values: DataFrame, folders: Sequence[str]) -> list[str]:
        """Prune buckets: return the paths in ``folders`` that may contain any of these values of the first key."""
        for folder in set(folders) - self._bucket_counts.keys():
            bucket_dirs = [
                name
                for name in list_names(self.spark, folder)
                if name.startswith(_BUCKETS)
            ]
            self._bucket_counts[folder] = (
                int(bucket_dirs[0].removeprefix(_BUCKETS)) if bucket_dirs else 1
            )
        bucket_counts = {folder: self._bucket_counts[folder] for folder in folders}
        if max(bucket_counts.values()) == 1:
            return list(folders)
        bucket_ids = (
            values.select(hash_bucket(max(bucket_counts.values()), *values.columns))
            .distinct()
            .collect()
        )
        paths = {
            (
                folder
                if n_buckets == 1
                else f"{folder}/{_BUCKETS}{n_buckets}/_bucket={bucket % n_buckets}"
            )
            for folder, n_buckets in bucket_counts.items()
            for (bucket,) in (bucket_ids if n_buckets > 1 else bucket_ids[:1])
        }
        return sorted(path for path in paths if exists(self.spark, path))

    def _is_worth_compacting(self) -> bool:
        base, *deltas = self._live_commits()
        if len(deltas) < MIN_DELTAS_TO_COMPACT:
            return False
        growth_ratio = estimated_bytes(self._scan(deltas)) / max(
            estimated_bytes(self._scan([base])), 1
        )
        return growth_ratio >= GROWTH_TO_COMPACT or len(deltas) >= MAX_DELTAS


def _among(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``values`` without shuffling them. May include a few false positives."""
    (key,) = values.columns
    key_values = [value for (value,) in values.distinct().head(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return rows.filter(col(key).isin(key_values))
    key_hashes = values.select(hash_bucket(KEY_MARKS, key).alias("_mark")).distinct()
    in_range_df = rows.filter(
        col(key).between(*values.agg(F.min(key), F.max(key)).first())
    )
    return in_range_df.join(
        broadcast(key_hashes), hash_bucket(KEY_MARKS, key) == col("_mark"), "left_semi"
    )


class DayPartitionedLog:
    """An append-only log partitioned by ``day`` number, so that reading a few days does not scan the whole history.

    Writes are at-least-once: a retried batch may append its rows twice, so readers must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch."""
        tagged_df = rows.withColumns(
            {
                "_batch": lit(batch_id).cast("long"),
                "slot": pmod("day", lit(DAY_FOLDERS)),
            }
        )
        tagged_df.hint("rebalance", "slot").write.mode("append").partitionBy(
            "slot"
        ).parquet(self.path)

    def around(self, rows: DataFrame, before: int, reach: int = 0) -> DataFrame:
        """Return the entries within ``reach`` days of any of ``rows``, from batches with an ID below ``before``.

        The result has the columns of ``rows`` and may include other days that share a partition.
        """
        days = rows.selectExpr(
            f"explode(sequence(day - {reach}, day + {reach})) AS day"
        )
        slots = days.select(pmod("day", lit(DAY_FOLDERS))).distinct().collect()
        folders = [
            folder
            for (slot,) in slots
            if exists(self.spark, folder := f"{self.path}/slot={slot}")
        ]
        if not folders:
            return rows.limit(0)
        schema = rows.selectExpr("*", "0L AS _batch").schema
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .filter(f"_batch < {before}")
            .drop("_batch")
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return them read back from storage."""
    return Table(rows.sparkSession, path).replace(rows)


def publish_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, computing and publishing it only if no earlier run committed it."""
    table = Table(spark, path)
    return table.read() if table.exists() else table.replace(compute())


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the :class:`Table` at ``path``."""
    return Table(spark, path).read()


def publish_all(tables: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Atomically replace a set of related tables and return them read back from storage."""
    spark = next(iter(tables.values())).sparkSession

    def write_tables(folder: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in tables.items()
            ),
        )

    with short_lived_shuffles(spark):
        folder = Table(spark, path).replace_folder(write_tables)
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in tables.items()
    }


def read_all_published(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the tables from the latest :func:`publish_all` to ``path``, keyed by name."""
    folder = Table(spark, path).folder()
    return {
        name: spark.read.parquet(f"{folder}/{name}")
        for name in list_names(spark, folder)
    }


def single_row(spark: SparkSession, values: Mapping[str, object]) -> DataFrame:
    """Build a single-row DataFrame, for publishing a model's parameters alongside its tables."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
