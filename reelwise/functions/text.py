"""Column expressions for title queries, genres and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

# Placeholder that the catalog uses for movies without genres.
NO_GENRES = "(no genres listed)"

# A term is a run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# The only English stop word that occurs in genre labels. To model free text, pass a full list instead, such
# as Spark ML's StopWordsRemover.loadDefaultStopWords("english").
GENRE_STOP_WORDS = ("no",)


def strip_whitespace(col_name: str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(col_name, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def has_text(col_name: str) -> Column:
    """Check whether a string is neither null nor empty."""
    return expr(f"`{col_name}` IS NOT NULL AND `{col_name}` <> ''")


def tokens(col_name: str) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates. ``Sci-Fi`` yields ``sci`` and ``fi``."""
    return regexp_extract_all(lower(coalesce(col_name, lit(""))), lit(TERM_PATTERN), 0)


def genre_labels(col_name: str = "genres") -> Column:
    """Return a movie's distinct genre labels, trimmed and lowercased, excluding the ``NO_GENRES`` placeholder."""
    labels = transform(
        split(lower(coalesce(col_name, lit(""))), r"\|"), lambda label: trim(label)
    )
    return array_except(labels, lit(["", NO_GENRES]))


def character_ngrams(text: Column, n: int) -> Column:
    """Extract all overlapping character n-grams in a single pass."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))"), 1)


def format_display_line(
    title_col: str, score_col: str, label: str, decimals: int
) -> Column:
    """Format a line such as ``- Heat (1995) (Similarity: 0.500)``, or return null if the movie has no title."""
    formatted_score = col(score_col).try_cast(f"decimal(38, {decimals})").cast("string")
    return when(
        has_text(title_col),
        concat(lit("- "), title_col, lit(f" ({label}: "), formatted_score, lit(")")),
    )


def format_similarity_line(score_col: str) -> Column:
    """Format a movie's title and similarity score for display."""
    return format_display_line("title", score_col, "Similarity", 3)


def format_estimate_line(score_col: str = "estimate") -> Column:
    """Format a movie's title and estimated rating for display."""
    return format_display_line("title", score_col, "Estimated Rating", 2)
