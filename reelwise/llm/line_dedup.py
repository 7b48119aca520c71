"""Removing lines that many documents share, such as menus and footers, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    posexplode,
    when,
)

from reelwise.llm.corpus import (
    WHITESPACE,
    ascii_lower,
    row_struct,
    row_key,
    text_or_empty,
    with_columns_evaluated_once,
)
from reelwise.operators.joins import salted_join
from reelwise.sources.files import discard, materialize

# A line counts as shared if it has this many characters and stands in this many documents.
MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3


def dedup_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Per row: ``doc_id``, its ``n_lines``, the ``n_dropped`` of them that are shared, and the ``text`` without those.

    Lines are compared without the white space at their ends and with A to Z in lower case. A shared line stays
    only in the largest ``doc_id`` that holds it, as often as it stands there. Kept lines are unchanged and in order.

    A null or empty text is one empty line, and long texts take linear time. Rows with the same id, null included,
    count as one document, and each gets a result; a null id is the smallest. Other columns are ignored, and an
    empty table gives an empty result.
    """
    cleaned = _rebuild_texts(
        docs.select("doc_id", "text"), min_characters, min_documents
    )
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", "text")


def remove_duplicate_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """All rows and columns of ``docs`` after :func:`dedup_lines`, with ``n_chars`` kept true if there is one.

    A row that loses no line is returned as it was, even with a null text. One that loses all has an empty text.
    """
    changed = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", length("text").cast("long"))
    row = when(col("n_dropped") > 0, changed).otherwise(col("row"))
    return _rebuild_texts(docs, min_characters, min_documents).select(
        inline(array(row))
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _find_duplicate_line_positions(
    docs: DataFrame, min_characters: int, min_documents: int
) -> DataFrame:
    """The ``dropped`` line positions of each row that has any. Lines are shuffled as 128-bit hashes, not as text."""
    exploded = with_columns_evaluated_once(
        docs.select("doc_id", "text"), key=row_key()
    ).select("key", posexplode(_split_lines(text_or_empty())).alias("position", "line"))
    normalised = with_columns_evaluated_once(
        exploded, normal=ascii_lower(btrim("line", lit(WHITESPACE)))
    )
    line_hash = ["hash_a", "hash_b"]
    lines = materialize(
        normalised.filter(length("normal") >= min_characters).selectExpr(
            "key",
            "position",
            "xxhash64(normal) AS hash_a",
            "xxhash64(1, normal) AS hash_b",
        )
    )
    shared = materialize(
        lines.select(*line_hash, "key.doc_id")
        .distinct()
        .groupBy(*line_hash)
        .agg(count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    surplus = salted_join(lines, shared, line_hash).filter("NOT key.doc_id <=> keeper")
    dropped = materialize(
        surplus.groupBy("key").agg(collect_set("position").alias("dropped"))
    )
    discard(lines, shared)
    return dropped


def _rebuild_texts(
    docs: DataFrame, min_characters: int, min_documents: int
) -> DataFrame:
    dropped = _find_duplicate_line_positions(docs, min_characters, min_documents)
    marked = docs.select(row_key(), row_struct()).join(dropped, "key", "left")
    split = with_columns_evaluated_once(
        marked.selectExpr("row", "coalesce(dropped, array()) AS dropped"),
        lines=_split_lines(coalesce(col("row.text").cast("string"), lit(""))),
    )
    return split.selectExpr(
        "row",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(dropped)) AS n_dropped",
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at]), '\n') AS text",
    )
