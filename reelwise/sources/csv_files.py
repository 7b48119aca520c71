"""Read and write the catalogue and ratings as well-formed CSV files.

The readers fail fast on an unexpected header or a malformed value. For deliveries that may contain invalid lines, see
:mod:`reelwise.sources.deliveries`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    lower,
    raise_error,
    regexp_replace,
    replace,
    trim,
    when,
)

from reelwise.session import run_concurrently
from reelwise.sources.csv_records import has_quoted_line_breaks, read_records
from reelwise.sources.files import counted, materialize, require_inputs

# Map each CSV header name to its target column name and data type.
MOVIE_FIELDS = {
    "movieId": ("movie_id", "long"),
    "title": ("title", "string"),
    "genres": ("genres", "string"),
}
RATING_FIELDS = {
    "userId": ("user_id", "long"),
    "movieId": ("movie_id", "long"),
    "rating": ("rating", "double"),
    "timestamp": ("rated_at", "long"),
}

# Placeholders that export tools write for missing numeric values.
NUMERIC_NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

FieldMapping = dict[str, tuple[str, str]]

# Quotes are escaped by doubling rather than with a backslash, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue file or directory. String fields are null only when empty, so the title ``NA`` is preserved.

    Large files are split across tasks even when a quoted title spans multiple lines.
    """
    require_inputs(spark, path)
    return (_read_multiline_csv if has_quoted_line_breaks(spark, path) else _read_csv)(
        spark, path, MOVIE_FIELDS
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings file or directory."""
    require_inputs(spark, path)
    return _read_csv(spark, path, RATING_FIELDS)


def load_dataset(
    spark: SparkSession, movies_csv: str, ratings_csv: str
) -> list[DataFrame]:
    """Load and materialize the catalogue and ratings, so that they are fully validated and parsed only once."""
    require_inputs(spark, movies_csv, ratings_csv)
    return run_concurrently(
        spark,
        lambda: counted(read_movies(spark, movies_csv)),
        lambda: materialize(read_ratings(spark, ratings_csv)),
    )


def write_movies(movies: DataFrame, path: str) -> None:
    """Export a catalogue to a new directory that :func:`read_movies` can read."""
    _write(movies, path, MOVIE_FIELDS)


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Export ratings to a new directory that :func:`read_ratings` can read."""
    _write(ratings, path, RATING_FIELDS)


def _read_csv(spark: SparkSession, path: str, fields: FieldMapping) -> DataFrame:
    return _cast_fields(
        spark.read.csv(
            path,
            _string_schema(fields),
            enforceSchema=False,
            mode="FAILFAST",
            **_CSV_OPTIONS,
        ),
        fields,
    )


def _read_multiline_csv(
    spark: SparkSession, path: str, fields: FieldMapping
) -> DataFrame:
    options = {
        name: str(value) for name, value in _CSV_OPTIONS.items() if name != "header"
    }
    parsed_record = from_csv(
        "text", _string_schema(fields), {**options, "mode": "FAILFAST"}
    )
    records = read_records(spark, path)
    is_header = lower(replace("text", lit('"'))) == ",".join(fields).lower()
    if invalid_header := records.filter(col("is_first") & ~is_header).first():
        raise ValueError(
            f"The header of {invalid_header.file} is not {','.join(fields)}"
        )
    return _cast_fields(
        records.filter("NOT is_first")
        .select(parsed_record.alias("record"))
        .select("record.*"),
        fields,
    )


def _string_schema(fields: FieldMapping) -> str:
    return ", ".join(f"`{header}` string" for header in fields)


def _cast_fields(df: DataFrame, fields: FieldMapping) -> DataFrame:
    return df.select(
        *(
            _cast_field(header, data_type).alias(column)
            for header, (column, data_type) in fields.items()
        )
    )


def _cast_field(header: str, data_type: str) -> Column:
    """Cast a field to ``data_type``. Accepts integers like ``7.0``, as written by tools that store nulls as floats."""
    raw_value = col(header)
    if data_type == "string":
        return raw_value
    cast_error = raise_error(
        concat(lit(f"Not a number in column {header}: "), raw_value)
    )
    fallback = coalesce(
        regexp_replace(raw_value, r"\.0+\z", "").try_cast(data_type), cast_error
    )
    return coalesce(
        raw_value.try_cast(data_type),
        when(~trim(raw_value).isin(*NUMERIC_NULL_VALUES), fallback),
    )


def _write(df: DataFrame, path: str, fields: FieldMapping) -> None:
    df.select(*(column for column, _ in fields.values())).toDF(*fields).write.csv(
        path, **_CSV_OPTIONS
    )
