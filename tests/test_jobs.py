"""Tests for the table stores, data profiling, the nightly rebuild and the CLI."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelwise import cli
from reelwise.operators import profiling
from reelwise.plans.exploration import explore
from reelwise.plans.nightly import (
    NightlyInputs,
    merged_catalogue,
    merged_ratings,
    read_released,
)
from reelwise.queries import upkeep
from reelwise.sources.csv_files import load_dataset
from reelwise.sources.files import materialize, shared_folder
from reelwise.sources.inputs import read_tables
from reelwise.sources.tables import Table, read_all_published
from tests.odd_tables import START
from tests.support import Stopped, assert_rows_equal, collect_rows, stopping, table

# Synthetic movie catalog and ratings.
MOVIES_CSV = """movieId,title,genres
1,Paper Moonrise (1995),Adventure|Comedy
2,Paper Moonrise 2 (1999),Adventure|Comedy
3,"Harbor, The (2001)",Drama
"""
RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,4.0,1000
2,1,5.0,1003
2,2,4.5,1004
3,3,1.0,1008
"""


def test_failed_rebuild_releases_nothing_and_resumes_on_retry(
    spark, odd_dir, monkeypatch, tmp_path
):
    output_dir = str(tmp_path)
    with stopping(monkeypatch, after_commits=17), pytest.raises(Stopped):
        upkeep.nightly_rebuild(spark, odd_dir, output_dir, "monday")
    with pytest.raises(FileNotFoundError):
        read_released(spark, output_dir, "ratings")

    manifest = collect_rows(
        upkeep.nightly_rebuild(spark, odd_dir, output_dir, "monday")
    )
    assert {"charts", "similar_movies", "neighbor_lists", "factor_lists"} <= {
        name for _, name, _ in manifest
    }
    for version, name, n_rows in manifest:
        assert read_released(spark, output_dir, name).count() == n_rows
        assert (
            len(Table(spark, f"{output_dir}/versions/{version}/{name}").commits()) == 1
        )
    movies, ratings = (
        read_released(spark, output_dir, name) for name in ("movies", "ratings")
    )
    assert movies.filter("movie_id IN (-10, 300)").count() == 2
    for name in ("neighbor_lists", "factor_lists"):
        recommendations = read_released(spark, output_dir, name)
        unrated_df = recommendations.join(ratings, ["user_id", "movie_id"], "left_anti")
        assert (
            unrated_df.join(movies, "movie_id").count() == recommendations.count() > 0
        )


def test_nightly_merge_preserves_state_across_runs(spark, tmp_path):
    def run_nightly_merge(movies, ratings, movie_changes, rating_changes):
        movie_lines = ["movieId,title,genres", "2,Delivered again,War", "3,New,War"]
        rating_lines = ["userId,movieId,rating,timestamp", "5,1,2,1"]
        inputs = NightlyInputs(
            movies,
            ratings,
            table(
                spark,
                "movie_lines",
                [(i, "m.csv", i, line) for i, line in enumerate(movie_lines, 1)],
            ),
            table(
                spark,
                "rating_lines",
                [(i, "r.csv", i, line) for i, line in enumerate(rating_lines, 1)],
            ),
            table(spark, "movie_changes", movie_changes),
            table(spark, "rating_changes", rating_changes),
            table(spark, "viewings", []),
        )
        return merged_catalogue(inputs, str(tmp_path)), merged_ratings(
            inputs, str(tmp_path)
        )

    first_run = run_nightly_merge(
        table(spark, "movies", [(1, "Old", None), (2, "Doomed", None)]),
        table(spark, "ratings", [(1, 1, 4.0, 10)]),
        [(1, 1, "Corrected", None, False, START), (2, 2, None, None, True, START)],
        [(1, 1, 1, None, 30, True, START)],
    )
    stale_changes = [
        (3 + movie, movie, "Stale", None, False, START - timedelta(days=1))
        for movie in (1, 2)
    ]
    movies, ratings = run_nightly_merge(
        *first_run,
        stale_changes,
        [(2, 1, 1, 5.0, 20, False, START), (3, 2, 1, 3.0, 20, False, START)],
    )
    assert_rows_equal(movies, [(1, "Corrected", None), (3, "New", "War")])
    assert_rows_equal(ratings, [(2, 1, 3.0, 20), (5, 1, 2.0, 1)])
    for entity in "movie", "rating":
        assert len(Table(spark, f"{tmp_path}/{entity}_delivery/journal").commits()) == 1


@pytest.fixture
def files(tmp_path):
    (tmp_path / "movies.csv").write_text(MOVIES_CSV)
    (tmp_path / "ratings.csv").write_text(RATINGS_CSV)
    return [
        "--output",
        f"{tmp_path}/out",
        "--movies",
        f"{tmp_path}/movies.csv",
        "--ratings",
        f"{tmp_path}/ratings.csv",
    ]


def test_explore_publishes_every_table(spark, files):
    assert cli.main(["explore", *files]) == 0
    tables = read_all_published(spark, files[1])
    assert set(tables) == {
        "movies_preview",
        "ratings_preview",
        "columns",
        "numeric",
        "report",
    }
    assert tables["report"].filter("section = 'average_rating'").first().value == 3.625


def test_explore_matches_standalone_profiling(spark, files):
    published = explore(spark, files[3], files[5], files[1])
    movies, ratings = load_dataset(spark, files[3], files[5])
    tables = {"movies": movies, "ratings": ratings}
    assert_rows_equal(
        published["columns"], profiling.profile_tables(tables, profiling.column_info)
    )
    assert_rows_equal(published["numeric"], profiling.describe(tables))
    assert_rows_equal(published["report"], profiling.report(ratings, movies))


def test_job_cleans_up_only_its_own_scratch_tables(spark, files):
    existing_df = materialize(spark.range(3))
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    paths_before = set(shared_dir.glob("scratch-*/*"))
    published = explore(spark, files[3], files[5], files[1])
    assert set(shared_dir.glob("scratch-*/*")) == paths_before
    assert existing_df.count() == 3 and published["columns"].count() == 7


def test_popular_command_respects_chart_options(spark, files):
    assert cli.main(["popular", *files, "--length", "1", "--min-ratings", "2"]) == 0
    tables = read_all_published(spark, files[1])
    assert_rows_equal(tables["shapes"], [("movies", 3, 3), ("ratings", 4, 4)])
    assert_rows_equal(
        tables["charts"].drop("title", "genres"),
        [("most_rated", 1, 1, 2, None), ("top_rated", 1, 1, 2, 4.5)],
    )


def test_similar_command_prints_similar_titles(spark, files, capsys):
    assert (
        cli.main(
            [
                "similar",
                *files[:4],
                "--title",
                "Paper Moonrise",
                "--title",
                "zzz",
                "--length",
                "1",
            ]
        )
        == 0
    )
    assert "- Paper Moonrise 2 (1999) (Similarity: 1.000)" in capsys.readouterr().out
    assert_rows_equal(read_all_published(spark, files[1])["not_found"], [(2, "zzz")])


def test_collaborative_command_prints_recommendations(spark, files, capsys):
    assert (
        cli.main(
            [
                "collaborative",
                *files,
                "--title",
                "Paper Moonrise",
                "--title",
                "Harbor, The",
            ]
        )
        == 0
    )
    assert (
        "- Paper Moonrise 2 (1999) (Estimated Rating: 4.50)" in capsys.readouterr().out
    )
    assert_rows_equal(
        read_all_published(spark, files[1])["unanswered"], [(2, "no_high_rater")]
    )


def test_hybrid_command_reports_unanswered_requests(spark, files):
    options = ["--english-stop-words", "--test-percent", "0", "--seed", "1"]
    assert (
        cli.main(
            ["hybrid", *files, *options, "--title", "Paper Moonrise", "--title", "zzz"]
        )
        == 0
    )
    tables = read_all_published(spark, files[1])
    assert_rows_equal(
        tables["lists"].select("request_id", "rank", "movie_id"), [(1, 1, 2), (1, 2, 3)]
    )
    assert_rows_equal(tables["unanswered"], [(2, "title_not_found")])


def test_query_command_runs_named_query(spark, odd_dir, tmp_path, capsys):
    assert (
        cli.main(["query", "genre_tfidf", "--data", odd_dir, "--output", str(tmp_path)])
        == 0
    )
    assert "drama" in capsys.readouterr().out


def test_load_command_ingests_csv_files(spark, files):
    assert cli.main(["load", "movies", *files[:2], "--files", files[3]]) == 0
    assert (3, "Harbor, The (2001)") in collect_rows(
        Table(spark, f"{files[1]}/movies").read().select("movie_id", "title")
    )


def test_stream_command_processes_available_files(spark, odd_dir, tmp_path, capsys):
    read_tables(spark, odd_dir, "ratings")[0].write.parquet(f"{tmp_path}/ratings")
    path_args = [
        "--feeds",
        str(tmp_path),
        "--data",
        odd_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main(["stream", "popularity_charts", *path_args]) == 0
    assert "Paper Moonrise (1995)" in capsys.readouterr().out


def test_missing_input_file_exits_with_error_message(spark, files, capsys):
    assert cli.main(["popular", *files[:5], "absent.csv"]) == 1
    assert "Input not found: absent.csv" in capsys.readouterr().err
