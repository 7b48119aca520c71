"""Column expressions and helpers shared by the corpus operators.

A corpus is a table with ``doc_id`` and ``text`` columns. Operators read only the columns they name and pass the rest
through in a single struct, so input columns cannot collide with intermediate columns.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    expr,
    inline,
    lit,
    regexp_replace,
    split,
    struct,
    translate,
    xxhash64,
)

from reelwise.operators.ranking import POSITIONS_PER_ROW, explode_positions

# ASCII whitespace, which is what ``\s`` matches in Spark.
WHITESPACE = " \t\n\x0b\x0c\r"

# Characters that make up most prose: lowercase and caseless letters, combining marks and whitespace.
# The most common are also listed explicitly, because Java matches a literal list several times faster than ranges or classes.
_PLAIN_RUN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_PLAIN_ASCII_RUN = f"[{ascii_lowercase} ]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_into_words(text: Column, separator: str = r"\s") -> Column:
    """Split a text on the separator pattern, preserving order and dropping empty strings."""
    return array_remove(split(text, separator), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_marked_characters(text: Column) -> Column:
    """Extract uppercase letters, digits, punctuation and symbols. These are rare in prose, so the result is cheap to scan."""
    return regexp_replace(regexp_replace(text, _PLAIN_ASCII_RUN, ""), _PLAIN_RUN, "")


def row_key(*extra_cols: str | Column) -> Column:
    """Build a compact ``key`` for joining results back to their rows, even when ``doc_id`` is null or not unique."""
    return struct(
        "doc_id", xxhash64(text_or_empty(), *extra_cols).alias("digest")
    ).alias("key")


def row_struct() -> Column:
    """Pack all columns into a single ``row`` struct."""
    return struct("*").alias("row")


def number_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, copy)`` per row, numbering duplicates from 1. Large groups are distributed across tasks."""
    counts = docs.groupBy("doc_id", "text").count()
    small_groups = counts.filter(f"count <= {POSITIONS_PER_ROW}").withColumn(
        "count", expr("explode(sequence(1L, count))")
    )
    large_groups = explode_positions(
        counts.filter(f"count > {POSITIONS_PER_ROW}"), "count"
    )
    return small_groups.union(large_groups).toDF("doc_id", "text", "copy")


def in_fold(n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id``, cast to string, is a multiple of ``n_folds``. False for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0, lit(False)
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Spark may inline a regular column's expression into downstream filters and lambdas, which could, for example, split
    a text again for every word. A generator acts as an optimization barrier that prevents this.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
