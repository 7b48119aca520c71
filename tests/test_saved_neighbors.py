"""Tests for the saved neighbour model: reuse in later batches and rejection of corrupt or mismatched models."""

import shutil
from pathlib import Path

import pytest

from reelwise.cli import main
from reelwise.queries.neighbors import REQUEST_STATUS_SQL, USER_RECOMMENDATIONS_SQL
from reelwise.sources.tables import read_all_published
from tests.support import assert_rows_equal


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_cli_ask_reuses_model_saved_by_fit(spark, tmp_path, capsys):
    (tmp_path / "movies.csv").write_text(
        "movieId,title,genres\n1,First,War\n2,Second,War\n"
    )
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n7,1,5,1\n8,1,3,1\n8,2,2,1\n"
    )
    input_args = [
        "--movies",
        f"{tmp_path}/movies.csv",
        "--ratings",
        f"{tmp_path}/ratings.csv",
    ]
    assert (
        main(
            ["fit", *input_args, "--test-percent", "0", "--output", f"{tmp_path}/model"]
        )
        == 0
    )
    ask_args = [
        "ask",
        "--model",
        f"{tmp_path}/model",
        "--output",
        f"{tmp_path}/answers",
    ]
    assert main([*ask_args, "--title", "Frist"]) == 0
    assert_rows_equal(
        read_all_published(spark, f"{tmp_path}/answers")["lists"],
        [(1, 1, 7, 2, "Second", 2.0, 1)],
    )
    assert (
        main([*ask_args, "--user", "7", "--origin", "other data"]) == 1
        and "3 ratings" in capsys.readouterr().err
    )
