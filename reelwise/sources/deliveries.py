"""Parse and validate CSV deliveries that may contain invalid lines.

A delivery is a table of ``(file_name, line_no, line_text)``. Every line gets exactly one ``status``:
``header``, ``skipped`` (empty), ``loaded``, or ``rejected`` with a ``reason``. Lines are validated with regular
expressions because Spark's CSV reader silently repairs stray quotes and padded numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    split,
    when,
)

from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import with_position
from reelwise.sources.csv_files import MOVIE_FIELDS, RATING_FIELDS
from reelwise.sources.files import materialize, require_inputs

_INTEGER_PATTERN = r"-?[0-9]++"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?"
_TEXT_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'

_RATING_FIELD_PATTERNS = [
    rf'(?:"(?:{pattern})?"|{pattern})?'
    for pattern in (
        _INTEGER_PATTERN,
        _INTEGER_PATTERN,
        _DECIMAL_PATTERN,
        _INTEGER_PATTERN,
    )
]
_RATING_RECORD_PATTERN = rf"\A{','.join(_RATING_FIELD_PATTERNS)}\z"
_MOVIE_RECORD_PATTERN = rf"\A({_TEXT_PATTERN}),({_TEXT_PATTERN}),({_TEXT_PATTERN})\z"


def with_source_metadata(text_df: DataFrame, full_path: bool = False) -> DataFrame:
    """Add the source file name (or full path) and split offset to rows from a batch or streaming text source."""
    source_col = "_metadata.file_path" if full_path else "_metadata.file_name"
    file_name_expr = f"url_decode(replace({source_col}, '+', '%2B')) AS file_name"
    return text_df.selectExpr(
        file_name_expr, "_metadata.file_block_start AS split", "value AS line_text"
    )


def with_read_order(df: DataFrame) -> DataFrame:
    """Add ``read_order`` to :func:`with_source_metadata` rows. Must be applied before any shuffle, then materialized."""
    return df.withColumn("read_order", monotonically_increasing_id())


def number_lines(df: DataFrame) -> DataFrame:
    """Derive ``line_no`` from the materialized read order, keeping large files distributed across tasks."""
    split_keys = ["file_name", "split"]
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*split_keys)
        .agg(F.min("read_order").alias("first"), count("*").alias("n_lines"))
        .select(
            *split_keys,
            (
                coalesce(F.sum("n_lines").over(preceding_window), lit(0)) - col("first")
            ).alias("offset"),
        )
    )
    return df.join(offsets, split_keys).selectExpr(
        "file_name", "read_order + offset + 1 AS line_no", "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a delivery, with full paths as file names and a ``line_id`` ordered by file and line."""
    require_inputs(spark, path)
    lines = number_lines(
        materialize(
            with_read_order(with_source_metadata(spark.read.text(path), full_path=True))
        )
    )
    return with_position(lines, ["file_name", "line_no"]).withColumnRenamed(
        "position", "line_id"
    )


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the four rating columns, ``reason`` and ``status``. Empty fields are null."""
    fields = when(
        col("line_text").rlike(_RATING_RECORD_PATTERN),
        split(replace("line_text", lit('"')), ","),
    )
    indexed_columns = list(enumerate(RATING_FIELDS.values()))
    parsed = lines.withColumn("fields", fields).selectExpr(
        "*",
        *(
            f"try_cast(fields[{i}] AS {data_type}) AS {name}"
            for i, (name, data_type) in indexed_columns
        ),
    )
    overflow_condition = " OR ".join(
        f"(fields[{i}] <> '' AND {name} IS NULL)" for i, (name, _) in indexed_columns
    )
    parse_error = (
        when(isnotnull("fields"), when(expr(overflow_condition), "number_too_large"))
        .when(
            col("line_text").rlike(
                rf"\A(?:(?:{_TEXT_PATTERN}),){{3}}(?:{_TEXT_PATTERN})\z"
            ),
            "not_a_number",
        )
        .otherwise("malformed_record")
    )
    return _with_load_status(parsed, ",".join(RATING_FIELDS), parse_error).drop(
        "fields"
    )


def classify_movie_lines(
    lines: DataFrame, existing_movies: DataFrame | None = None
) -> DataFrame:
    """Add the three movie columns, ``reason`` and ``status``. Empty fields are null.

    Valid lines are deduplicated by ``movie_id``, keeping the lowest ``line_id``. Duplicates and ids already in
    ``existing_movies`` are rejected.
    """

    def unquote(name: str) -> Column:
        unescaped = replace(
            col(name).substr(lit(2), length(name) - 2), lit('""'), lit('"')
        )
        return nullif(
            when(col(name).startswith('"'), unescaped).otherwise(col(name)), lit("")
        )

    columns = [name for name, _ in MOVIE_FIELDS.values()]
    parsed = (
        lines.withColumns(
            {
                name: regexp_extract("line_text", _MOVIE_RECORD_PATTERN, i + 1)
                for i, name in enumerate(columns)
            }
        )
        .withColumns({name: unquote(name) for name in columns})
        .withColumn(
            "movie_id",
            regexp_extract("movie_id", rf"\A{_INTEGER_PATTERN}\z", 0).try_cast("long"),
        )
    )
    parse_error = when(
        ~col("line_text").rlike(_MOVIE_RECORD_PATTERN), "malformed_record"
    ).when(isnull("movie_id"), "bad_id")
    classified = materialize(
        _with_load_status(parsed, ",".join(MOVIE_FIELDS), parse_error)
    )

    first_occurrences = (
        classified.filter("status = 'loaded'")
        .groupBy("movie_id")
        .agg(F.min("line_id").alias("line_id"))
    )
    if existing_movies is not None:
        first_occurrences = first_occurrences.join(
            existing_movies, "movie_id", "left_anti"
        )
    is_duplicate = "status = 'loaded' AND is_first IS NULL"
    return (
        classified.join(
            first_occurrences.selectExpr("line_id", "true AS is_first"),
            "line_id",
            "left",
        )
        .withColumn("reason", expr(f"if({is_duplicate}, 'repeated_id', reason)"))
        .withColumn("status", expr(f"if({is_duplicate}, 'rejected', status)"))
        .drop("is_first")
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine."""
    return classified.filter("status = 'rejected'").select(
        "file_name", "line_no", "reason", "line_text"
    )


def file_accounts(classified: DataFrame, *figures: Column) -> DataFrame:
    """Summarize each file: header validity, loaded and rejected record counts, and any aggregates in ``figures``."""
    return classified.groupBy("file_name").agg(
        expr("bool_or(status = 'header') AS header_ok"),
        expr("count_if(status = 'loaded') AS n_loaded"),
        expr("count_if(status = 'rejected' AND line_no > 1) AS n_rejected"),
        *figures,
    )


def _with_load_status(lines: DataFrame, header: str, parse_error: Column) -> DataFrame:
    header_lines = lines.filter((col("line_no") == 1) & (col("line_text") == header))
    valid_files = header_lines.selectExpr("file_name", "true AS header_ok").distinct()
    reason = (
        when(col("line_text") == "", lit(None))
        .when(isnull("header_ok"), "wrong_header")
        .when(col("line_text") == header, when(col("line_no") != 1, "repeated_header"))
        .otherwise(parse_error)
    )
    status = (
        when(isnotnull("reason"), "rejected")
        .when(col("line_text") == "", "skipped")
        .when(col("line_text") == header, "header")
        .otherwise("loaded")
    )
    with_reason = salted_join(lines, valid_files, "file_name", "left").withColumn(
        "reason", reason
    )
    return with_reason.withColumn("status", status).drop("header_ok")
