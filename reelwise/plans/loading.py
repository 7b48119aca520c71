"""Exactly-once ingestion of CSV deliveries into tables.

Each load first commits all its lines, with their validation status, to a ``journal``. The loaded rows, the
``quarantine`` table and the ``files`` ledger are derived from that commit, so a run interrupted at any point is
completed by the next one. Files whose names are already in the ledger are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelwise.session import run_concurrently
from reelwise.sources.deliveries import (
    classify_movie_lines,
    classify_rating_lines,
    file_accounts,
    rejected_lines,
)
from reelwise.sources.files import frees_working_tables
from reelwise.sources.tables import Table

Derivations = Mapping[str, Callable[[DataFrame], DataFrame]]


def _select_loaded_rows(classified: DataFrame) -> DataFrame:
    return classified.filter("status = 'loaded'").drop("line_text", "reason", "status")


def _rating_file_stats(classified: DataFrame) -> DataFrame:
    return file_accounts(
        classified, expr("avg(if(status = 'loaded', rating, NULL)) AS average_rating")
    )


RATING_TABLES: Derivations = {
    "ratings": _select_loaded_rows,
    "quarantine": rejected_lines,
    "files": _rating_file_stats,
}
MOVIE_TABLES: Derivations = {
    "movies": _select_loaded_rows,
    "quarantine": rejected_lines,
    "files": file_accounts,
}


def load_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Load the new files in a ratings delivery and return the full ``ratings`` table."""
    _load(lines, output, classify_rating_lines, RATING_TABLES)
    ratings = Table(lines.sparkSession, f"{output}/ratings").read()
    return ratings.select("line_id", "user_id", "movie_id", "rating", "rated_at")


def load_movies(lines: DataFrame, output: str) -> DataFrame:
    """Load the new files in a catalogue delivery and return the full ``movies`` table."""
    movies_table = Table(lines.sparkSession, f"{output}/movies")

    def classify(new_lines: DataFrame) -> DataFrame:
        return classify_movie_lines(
            new_lines, movies_table.read() if movies_table.exists() else None
        )

    _load(lines, output, classify, MOVIE_TABLES)
    return movies_table.read().select("movie_id", "title", "genres", "line_id")


@frees_working_tables
def _load(
    lines: DataFrame,
    output: str,
    classify: Callable[[DataFrame], DataFrame],
    derived: Derivations,
) -> None:
    spark = lines.sparkSession
    journal = Table(spark, f"{output}/journal")
    tables = {name: Table(spark, f"{output}/{name}") for name in derived}

    def sync_derived_tables() -> None:
        run_concurrently(
            spark,
            *(
                partial(tables[name].follow, journal, derive)
                for name, derive in derived.items()
            ),
        )

    if journal.exists():
        sync_derived_tables()
        lines = lines.join(tables["files"].read(), "file_name", "left_anti")
        if lines.isEmpty():
            return
    journal.append(classify(lines), f"load-{len(journal.commits()) + 1}")
    sync_derived_tables()
