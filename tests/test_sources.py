"""Tests for CSV I/O, file ingestion, output tables and the shared directory."""

import csv
import io
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelwise.plans import loading
from reelwise.sources import csv_files, deliveries, tables
from reelwise.sources.files import (
    discard,
    exists,
    materialize,
    materialize_all,
    materialize_lazily,
    require_inputs,
    shared_folder,
    short_lived_tables,
)
from reelwise.sources.inputs import read_table
from reelwise.sources.tables import (
    DayPartitionedLog,
    UpsertTable,
    Table,
    read_published,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    record_calls,
    collect_rows,
    count_scanned_rows,
    stopping,
    table,
)

RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp"


def test_csv_round_trip_preserves_edge_case_rows(spark, odd_dir, tmp_path):
    csv_files.write_movies(read_table(spark, odd_dir, "movies"), f"{tmp_path}/movies")
    csv_files.write_ratings(
        read_table(spark, odd_dir, "ratings"), f"{tmp_path}/ratings"
    )
    movies, ratings = csv_files.load_dataset(
        spark, f"{tmp_path}/movies", f"{tmp_path}/ratings"
    )
    blanks_as_nulls = "SELECT movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres FROM movies"
    assert_matches_sql(movies, odd_dir, blanks_as_nulls)
    assert_matches_sql(ratings, odd_dir, "FROM ratings")


def test_parses_numeric_formats_from_other_tools(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        f"\ufeff{RATINGS_CSV_HEADER}\r\n7.0,NA,nan,null\r\n\r\n 8,9,N/A,nan\r\n",
        newline="",
    )
    expected = [(7, None, float("nan"), None), (8, 9, None, None)]
    assert_rows_equal(
        csv_files.read_ratings(spark, f"{tmp_path}/ratings.csv"), expected
    )


def test_error_lists_all_missing_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="movies.csv, .*ratings.csv"):
        csv_files.load_dataset(
            spark, f"{tmp_path}/movies.csv", f"{tmp_path}/ratings.csv"
        )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("movieId,userId,rating,timestamp\n1,2,3,4", "FAILED_READ_FILE"),
        (f"{RATINGS_CSV_HEADER}\n1,2,3,4,5", "FAILED_READ_FILE"),
        (f"{RATINGS_CSV_HEADER}\n1,2,great,4", "Not a number in column rating: great"),
        (f"{RATINGS_CSV_HEADER}\n1.5,2,3,4", "Not a number in column userId: 1.5"),
    ],
)
def test_strict_reader_rejects_malformed_file(spark, tmp_path, text, complaint):
    (tmp_path / "ratings.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        csv_files.read_ratings(spark, f"{tmp_path}/ratings.csv").collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a b+c.csv": [
            f"line {number}" if number % 7 else "" for number in range(1, 400)
        ],
        "z.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines_df = deliveries.read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name in files
        for line in enumerate(files[name], start=1)
    ]
    assert_rows_equal(
        lines_df, [(*line, line_id) for line_id, line in enumerate(expected, start=1)]
    )


def test_loads_files_with_same_name_from_different_directories(spark, tmp_path):
    for user in (1, 2, 1):
        (tmp_path / f"day{user}").mkdir(exist_ok=True)
        (tmp_path / f"day{user}/ratings.csv").write_text(
            f"{RATINGS_CSV_HEADER}\n{user},2,3,4\n"
        )
        loaded_df = loading.load_ratings(
            deliveries.read_lines(spark, f"{tmp_path}/day{user}"), f"{tmp_path}/out"
        )
    assert_rows_equal(loaded_df.select("user_id"), [(1,), (2,)])


def test_files_remain_splittable_when_one_has_multiline_title(spark, tmp_path):
    (tmp_path / "a b.csv").write_text('movieId,title,genres\n0,"Two\nlines",Drama\n')
    (tmp_path / "c.csv").write_text(
        "movieId,title,genres\n" + "".join(f"{n},Plain,War\n" for n in range(1, 200))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = (
            csv_files.read_movies(spark, str(tmp_path))
            .select("title", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        sorted(title for title, _ in rows) == ["Plain"] * 199 + ["Two\nlines"]
        and len(set(rows)) > 4
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path, ending):
    fields = [
        "Plain",
        '"A, B"',
        '5" Floppy',
        '"Two\nlines"',
        '"\n\n"',
        '"a\r\nb"',
        '"say ""hi""\n9,""x"",War\n"',
        "",
    ]
    fields += ['"' + "no quote here\n" * 60 + '"', '"ends with a comma,\n"', " NA "]
    rng = random.Random(1)
    records = [
        f"{movie_id},{rng.choice(fields)},{rng.choice(fields)}"
        for movie_id in range(120)
    ]
    text = ending.join(["movieId,title,genres", *records[:50], "", *records[50:]])
    (tmp_path / "movies.csv").write_text(f"\ufeff{text}", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        movies = materialize(
            csv_files.read_movies(spark, str(tmp_path)).withColumn(
                "task", spark_partition_id()
            )
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    _, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert_rows_equal(
        movies.drop("task"),
        [(int(key), title or None, genres or None) for key, title, genres in expected],
    )
    assert movies.select("task").distinct().count() > 4


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            'movieId,title,genres\n1,"Never\nclosed,War\n2,Plain,War',
            "quote is not closed",
        ),
        ('id,title,genres\n1,"Two\nlines",War', "header"),
        ('movieId,title,genres\n1,"Two\nlines",War,more', "MALFORMED"),
    ],
)
def test_strict_reader_rejects_malformed_multiline_file(
    spark, tmp_path, text, complaint
):
    (tmp_path / "movies.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        csv_files.read_movies(spark, str(tmp_path)).collect()


def test_rejected_lines_are_quarantined_with_reasons(spark, tmp_path):
    # These lines are intentionally malformed.
    texts = [
        RATINGS_CSV_HEADER,
        "1,2,3,4",
        "",
        RATINGS_CSV_HEADER,
        "1,2,3",
        "1,x,3,4",
        f"{2**63},2,3,4",
    ]
    lines = [
        (number, "a", number, text) for number, text in enumerate(texts, start=1)
    ] + [(9, "b", 2, "1,2,3,4")]
    assert_rows_equal(
        loading.load_ratings(table(spark, "rating_lines", lines), str(tmp_path)),
        [(2, 1, 2, 3.0, 4)],
    )
    reasons = enumerate(
        ["repeated_header", "malformed_record", "not_a_number", "number_too_large"],
        start=4,
    )
    expected = [("a", *reason) for reason in reasons] + [("b", 2, "wrong_header")]
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/quarantine").drop("line_text"), expected
    )


@pytest.mark.parametrize(
    ("name", "load", "commits"),
    [
        ("rating_lines", loading.load_ratings, 0),
        ("rating_lines", loading.load_ratings, 2),
        ("movie_lines", loading.load_movies, 1),
    ],
)
def test_interrupted_load_resumes_and_ingests_files_exactly_once(
    spark, odd_dir, monkeypatch, tmp_path, name, load, commits
):
    lines = read_table(spark, odd_dir, name)
    expected = collect_rows(load(lines, f"{tmp_path}/whole"))
    with stopping(monkeypatch, commits), pytest.raises(Stopped):
        load(lines.filter("file_name = 'a.csv'"), f"{tmp_path}/parts")
    load(lines, f"{tmp_path}/parts")
    assert_rows_equal(load(lines, f"{tmp_path}/parts"), expected)
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/parts/journal").select("line_id"),
        lines.select("line_id"),
    )
    assert_rows_equal(
        *(
            read_published(spark, f"{tmp_path}/{run}/quarantine")
            for run in ("parts", "whole")
        )
    )


def test_uncommitted_write_is_not_visible(spark, monkeypatch, tmp_path):
    output_table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output_table.read()
    first_snapshot = output_table.replace(spark.range(1))
    with stopping(monkeypatch, after_commits=0), pytest.raises(Stopped):
        output_table.replace(spark.range(2))
    assert output_table.read().count() == 1
    assert (
        output_table.replace(spark.range(3)).count(),
        output_table.read().count(),
        first_snapshot.count(),
    ) == (3, 3, 1)


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")


def test_upserts_are_idempotent_across_compaction(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "MIN_DELTAS_TO_COMPACT", 2)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    totals = UpsertTable(spark, str(tmp_path), ["key"], sum_by_key)
    for batch_id in (1, 2, 1, 3, 4, 2):
        totals.append(
            table(spark, "key long, n long", [(0, batch_id), (batch_id, 1)]),
            f"part-{batch_id}",
        )
    assert [commit.kind for commit in totals.commits()].count("snapshot") == 1
    assert_rows_equal(totals.read(), [(0, 10), (1, 1), (2, 1), (3, 1), (4, 1)])
    assert_rows_equal(
        totals.lookup(table(spark, "key long", [(0,)]), before="part-3"), [(0, 3)]
    )


def test_full_commit_log_pages_are_listed_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "COMMITS_PER_PAGE", 4)
    output_table = Table(spark, str(tmp_path))
    for _ in range(18):
        output_table.replace_folder(lambda directory: None)
    list_calls = record_calls(monkeypatch, tables, "list_names")
    assert [int(commit.number) for commit in output_table.commits()] == list(
        range(1, 19)
    ) and len(list_calls) == 2
    assert Table(spark, str(tmp_path)).commits() == output_table.commits()


def test_small_batch_scan_size_is_independent_of_unrelated_history(spark, tmp_path):
    scanned_counts = []
    for size in (100_000, 1_000_000):
        history = spark.range(size, numPartitions=1).selectExpr(
            "id AS key", "id div 25000 AS day"
        )
        upsert_table = UpsertTable(
            spark, f"{tmp_path}/keyed{size}", ["key"], lambda df: df.distinct()
        )
        log = DayPartitionedLog(spark, f"{tmp_path}/log{size}")
        upsert_table.replace(history.sortWithinPartitions(F.hash("key")))
        log.add(history, 0)
        batch = table(spark, "key long, day long", [(30_000, 1)])
        lookup_df = upsert_table.lookup(batch.select("key"))
        lookback_df = log.around(batch, before=1)
        assert (
            collect_rows(lookup_df) == [(30_000, 1)]
            and lookback_df.count() == 25_000
            and log.around(batch, before=0).isEmpty()
        )
        scanned_counts.append(
            (count_scanned_rows(lookup_df), count_scanned_rows(lookback_df))
        )
    assert scanned_counts[0] == scanned_counts[1] and 0 < scanned_counts[0][0] < 50_000


def test_lookup_prunes_buckets_for_thousands_of_scattered_keys(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 100_000)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    for label, size in ("large", 1_000_000), ("smaller", 200_000), ("small", 1000):
        UpsertTable(spark, str(tmp_path), ["key"], sum_by_key).append(
            spark.range(size).selectExpr("id key", "1L n"), label
        )
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], sum_by_key)
    filter_calls = record_calls(monkeypatch, tables, "_among")
    lookup_keys = materialize(
        spark.range(0, 1_000_000, 6).toDF("key").filter("pmod(xxhash64(key), 64) < 2")
    )
    expected = [
        (key, 1 + (key < 200_000) + (key < 1000)) for (key,) in lookup_keys.collect()
    ]
    assert_rows_equal(
        upsert_table.lookup(lookup_keys.selectExpr("int(key) AS key")), expected
    )
    assert len(expected) > 5000 and upsert_table.read().count() == 1_000_000
    assert filter_calls[0][0].count() < 60_000 and tables._among(
        *filter_calls[0]
    ).count() < 3 * len(expected)


def test_discard_deletes_only_materialized_tables(spark, odd_dir):
    materialized_df = materialize(spark.range(1))
    source_df = read_table(spark, odd_dir, "movies")
    files = materialized_df.inputFiles()
    discard(materialized_df, source_df)
    assert source_df.count() > 0 and not exists(spark, files[0])


def test_intermediate_tables_are_written_to_shared_directory(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(1)).inputFiles()
    )


def test_scope_exit_deletes_temporary_tables_and_keeps_persistent_ones(spark):
    with short_lived_tables(spark):
        (temporary_df,), persistent_df = materialize_all(spark.range(1)), materialize(
            spark.range(2), lasting=True
        )
        files = temporary_df.inputFiles()
    assert persistent_df.count() == 2
    with pytest.raises(FileNotFoundError):
        require_inputs(spark, files[0])


def test_lazy_materialization_runs_once_and_survives_scope_exit(spark):
    get_materialized = materialize_lazily(spark.range(3))
    with short_lived_tables(spark):
        first_df = get_materialized()
    assert get_materialized() is first_df and first_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)
