"""Shared test helpers."""

from __future__ import annotations

import inspect
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count, pairwise
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.sources import tables
from reelwise.sources.inputs import SCHEMAS


def connect_duckdb(data_dir: str | Path):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def queries_with_sql(*modules: ModuleType) -> dict[str, tuple[Callable, str]]:
    """Return ``{name: (function, sql)}`` for query functions with a matching ``<NAME>_SQL`` constant."""
    return {
        name: (function, getattr(module, f"{name.upper()}_SQL"))
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and hasattr(module, f"{name.upper()}_SQL")
    }


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, comparing floats to nine digits."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(
        (
            collect_rows(expected)
            if isinstance(expected, DataFrame)
            else map(tuple, expected)
        ),
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as a DuckDB query over the tables in ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(expected.columns), f"{df.columns} != {expected.columns}"
    assert_rows_equal(df, expected.fetchall())


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, SCHEMAS.get(schema, schema))


def collect_ranked_lists(df: DataFrame) -> dict[int, list[tuple]]:
    """Collect ``(key, rank, id, score, ...)`` rows into a validated list of ``(id, score, ...)`` per key."""
    ranked_lists = defaultdict(list)
    for key, rank, *entry in sorted(collect_rows(df)):
        ranked_lists[key].append(tuple(entry))
        assert rank == len(ranked_lists[key]), f"ranks of {key} have gaps or repeats"
    for key, entries in ranked_lists.items():
        assert len({entry[0] for entry in entries}) == len(
            entries
        ), f"the list of {key} has a repeat"
        assert all(
            prev[1] >= curr[1] - 1e-9 for prev, curr in pairwise(entries)
        ), f"scores of {key} rise"
    return dict(ranked_lists)


def recall_at_n(
    ranked_lists: dict[int, list[tuple]],
    exact_scores: Iterable[tuple],
    tolerance: float = 1e-9,
    n: int = 10,
) -> float:
    """Compute recall@n against the full set of ground-truth ``(key, id, score, ...)`` rows.

    An entry is a hit if it scores at most ``tolerance`` below the true top-n cutoff. All entries must match the ground truth.
    """
    ground_truth = defaultdict(dict)
    for key, item_id, *values in exact_scores:
        ground_truth[key][item_id] = values
    hits = 0
    for key, entries in ranked_lists.items():
        cutoff = sorted(
            (values[0] for values in ground_truth[key].values()), reverse=True
        )[:n][-1]
        assert len(entries) <= n
        for item_id, *values in entries:
            assert all(
                abs(actual - expected) < 1e-6
                for actual, expected in zip(
                    values, ground_truth[key][item_id], strict=True
                )
            )
            hits += values[0] >= cutoff - tolerance
    return hits / sum(min(len(candidates), n) for candidates in ground_truth.values())


def record_calls(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str
) -> list[tuple]:
    """Spy on a function and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(target, name)

    def spy(*args: object) -> object:
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        replanned_df = df.select("*")
        replanned_df.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def capture_executed_plans(
    monkeypatch: pytest.MonkeyPatch, query: Callable[[], DataFrame]
) -> list[str]:
    """Return the physical plans of a query's intermediate Parquet writes, followed by the plan of its result."""
    writes = record_calls(monkeypatch, DataFrameWriter, "parquet")
    result_df = query()
    dfs = [*(writer._df for writer, _ in writes), result_df]
    return [df._jdf.queryExecution().executedPlan().toString() for df in dfs]


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(monkeypatch: pytest.MonkeyPatch, after_commits: int) -> Iterator[None]:
    """Allow ``after_commits`` table commits. Later writes produce their files but fail just before committing."""
    commit_counter = count()
    original_touch = tables.touch

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        if next(commit_counter) >= after_commits:
            raise Stopped(path)
        original_touch(spark, path)

    with monkeypatch.context() as patch:
        patch.setattr(tables, "touch", touch_or_fail)
        yield


def run_selected_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[tuple, Future]:
    """Run ``check`` in a thread pool on the parameters of the module's selected tests that use this fixture.

    Small Spark jobs are dominated by query planning, so this is several times faster than running them sequentially.
    """
    cases = [
        tuple(value for _, value in sorted(item.callspec.params.items()))
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(check, *case) for case in cases}
