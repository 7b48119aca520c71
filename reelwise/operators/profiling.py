"""Exact table profiling: shapes, column metadata, distributions and summary statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    nanvl,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from reelwise.functions.scores import finite_or_null
from reelwise.operators import popularity
from reelwise.operators.joins import union_by_name
from reelwise.operators.ranking import with_position, with_running_totals
from reelwise.session import run_concurrently
from reelwise.sources.files import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
COLUMN_KEY = ["table_name", "column_name"]
COLUMN_INFO = [*COLUMN_KEY, "position", "data_type", "non_null", "n_rows", "n_columns"]

# The sketch's relative rank error is at most 1 / BRACKET_ACCURACY. The margin on each side is ten times that.
BRACKET_ACCURACY = 2000
BRACKET_MARGIN = 0.005

PREVIEW_ROWS = 5
REPORT_LIST_LENGTH = 10

Tables = Mapping[str, DataFrame]


def profile_tables(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results, labelled by ``table_name``."""
    return union_by_name(
        profile_fn(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def numeric_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def preview(table: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, since Spark does not guarantee row order from files."""
    return table.orderBy(*(asc_nulls_last(column) for column in table.columns)).limit(n)


def shape(table: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return table.agg(
        count("*").alias("n_rows"), lit(len(table.columns)).alias("n_columns")
    )


def column_info(table: DataFrame) -> DataFrame:
    """Compute each column's position, type and non-null count in one pass. NaN is treated as null."""
    return _aggregate_per_column(table, _non_null_count_exprs(table))


def column_profiles(tables: Tables) -> DataFrame:
    """Materialize each column's :func:`column_info` and the moments of its finite values, in one pass per table."""
    return materialize(profile_tables(tables, _profile_table))


def describe(tables: Tables, profiles: DataFrame | None = None) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles over the finite values of numeric columns.

    Spark's exact percentile collects every distinct value in one task. Instead, the first pass brackets each
    quartile using a sketch with bounded error. The second pass builds a histogram that is exact only inside
    the brackets, and a distributed running total finds the two values to interpolate for each quartile.
    Pass the tables' :func:`column_profiles` as ``profiles`` to skip the first pass.
    """
    if profiles is None:
        profiles = column_profiles(
            {
                name: table.select(numeric_columns(table))
                for name, table in tables.items()
            }
        )
    moments = profiles.filter("is_numeric")
    brackets = {
        (row.table_name, row.column_name): row.brackets for row in moments.collect()
    }
    counts = union_by_name(
        _value_counts(name, table, brackets) for name, table in tables.items()
    )
    histogram = with_running_totals(
        counts, ["value"], {"up_to": col("count")}, COLUMN_KEY
    )

    def interpolate_quantile(quantile: float) -> Column:
        rank = quantile * (col("n") - 1)
        lower = F.min(when(col("up_to") > floor(rank), col("value")))
        upper = F.min(when(col("up_to") > ceil(rank), col("value")))
        return lower + (upper - lower) * (rank - floor(rank))

    # Safe to broadcast: moments has only one row per column.
    quartiles = (
        histogram.join(broadcast(moments.select(*COLUMN_KEY, "n")), COLUMN_KEY)
        .groupBy(*COLUMN_KEY, "n")
        .agg(
            *(
                interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            )
        )
    )
    return moments.join(quartiles.drop("n"), COLUMN_KEY, "left").select(
        *COLUMN_KEY, "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def _finite_values(table: DataFrame) -> DataFrame:
    names = numeric_columns(table)
    doubles = table.select(*(col(name).cast("double") for name in names))
    return doubles.select(*(finite_or_null(name).alias(name) for name in names))


def _non_null_count_exprs(table: DataFrame) -> list[list[Column]]:
    """Build expressions for each column's name, position, type and non-null count."""
    column_exprs = []
    for position, field in enumerate(table.schema, start=1):
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        column_exprs.append(
            [
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count(nanvl(field.name, lit(None)) if is_float else field.name).alias(
                    "non_null"
                ),
            ]
        )
    return column_exprs


def _moment_exprs(name: str) -> list[Column]:
    bracket_quantiles = [
        quantile + sign * BRACKET_MARGIN
        for quantile in QUARTILES.values()
        for sign in (-1, 1)
    ]
    brackets = percentile_approx(name, bracket_quantiles, BRACKET_ACCURACY)
    return [
        count(name).alias("n"),
        avg(name).alias("mean"),
        stddev_samp(name).alias("std"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
        when(count(name) >= BRACKET_ACCURACY, brackets).alias("brackets"),
    ]


def _aggregate_per_column(
    table: DataFrame, column_exprs: list[list[Column]]
) -> DataFrame:
    """Evaluate ``column_exprs`` in a single aggregation and return one row per column."""
    aggregated = table.agg(
        array(*map(struct, column_exprs)).alias("columns"), count("*").alias("n_rows")
    )
    return aggregated.select(
        inline("columns"), "n_rows", lit(len(column_exprs)).alias("n_columns")
    )


def _profile_table(table: DataFrame) -> DataFrame:
    numeric_cols = numeric_columns(table)
    doubles = table.withColumns(
        {name: col(name).cast("double") for name in numeric_cols}
    )
    finite_cols = {
        f"_finite_{name}": (
            finite_or_null(name) if name in numeric_cols else expr("double(NULL)")
        )
        for name in table.columns
    }
    column_exprs = [
        [
            *info_exprs,
            lit(name in numeric_cols).alias("is_numeric"),
            *_moment_exprs(finite_col),
        ]
        for name, info_exprs, finite_col in zip(
            table.columns, _non_null_count_exprs(table), finite_cols
        )
    ]
    return _aggregate_per_column(doubles.withColumns(finite_cols), column_exprs)


def _value_counts(
    name: str, table: DataFrame, brackets: Mapping[tuple[str, str], list[float] | None]
) -> DataFrame:
    def clamp_to_brackets(column: str) -> Column:
        """Clamp values outside the brackets to a bracket bound, preserving the ranks of the values inside."""
        bounds = brackets[name, column]
        if bounds is None:
            return col(column)
        value = when(isnull(column), lit(None))
        for low, high in zip(bounds[::2], bounds[1::2]):
            value = value.when(col(column) <= high, greatest(column, lit(low)))
        return value.otherwise(bounds[-1]).alias(column)

    columns = numeric_columns(table)
    values = (
        _finite_values(table)
        .select(*map(clamp_to_brackets, columns))
        .unpivot([], columns, "column_name", "value")
    )
    return (
        values.dropna()
        .groupBy(lit(name).alias("table_name"), "column_name", "value")
        .count()
    )


def distinct_count(table: DataFrame, column: str) -> DataFrame:
    """Return a single row with the exact count of distinct non-null values in a column."""
    return table.agg(
        lit(column).alias("column_name"), count_distinct(column).alias("n_distinct")
    )


def mean_rating(ratings: DataFrame) -> DataFrame:
    """Return a single row with the mean of all finite ratings."""
    return ratings.agg(avg(finite_or_null("rating")).alias("average_rating"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count the rows for each finite rating value."""
    values = ratings.select(finite_or_null("rating").alias("rating")).dropna()
    return values.groupBy("rating").agg(count("*").alias("num_ratings"))


def summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a single row with the user, catalogue movie and rating counts and the mean rating."""
    return ratings.agg(
        count_distinct("user_id").alias("num_users"),
        count("*").alias("total_ratings"),
        avg(finite_or_null("rating")).alias("average_rating"),
    ).select(
        "num_users",
        movies.agg(count("*")).scalar().alias("num_movies"),
        "total_ratings",
        "average_rating",
    )


def _summary_from_profiles(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    return profiles.agg(
        expr("max(n_rows) FILTER (WHERE table_name = 'movies') AS num_movies"),
        expr("max(n_rows) FILTER (WHERE table_name = 'ratings') AS total_ratings"),
        expr(
            "max(mean) FILTER (WHERE table_name = 'ratings' AND column_name = 'rating') AS average_rating"
        ),
    ).select(ratings.agg(count_distinct("user_id")).scalar().alias("num_users"), "*")


def report(
    ratings: DataFrame,
    movies: DataFrame,
    n: int = REPORT_LIST_LENGTH,
    min_ratings: int = popularity.MIN_RATINGS,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Combine summary statistics, the rating distribution and two top-n lists as sections of one table.

    Given the :func:`column_profiles` of ``ratings`` and ``movies``, the summary reuses them and computes only the user count.
    """
    stats = (
        summary(ratings, movies)
        if profiles is None
        else _summary_from_profiles(ratings, profiles)
    )
    summary_rows, histogram, movie_stats = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            stats.unpivot([], stats.columns, "section", "value").withColumn(
                "position", lit(1)
            )
        ),
        lambda: with_position(rating_distribution(ratings), ["rating"]),
        lambda: materialize(popularity.movie_stats(ratings)),
    )
    distribution = histogram.selectExpr(
        "'distribution' AS section",
        "int(position)",
        "rating",
        "double(num_ratings) AS value",
    )
    top_movies = popularity.charts(movie_stats, movies, n, min_ratings).selectExpr(
        "chart AS section",
        "rank AS position",
        "movie_id",
        "title",
        "if(chart = 'top_rated', average_rating, num_ratings) AS value",
    )
    return union_by_name([summary_rows, distribution, top_movies]).select(
        "section", "position", "rating", "movie_id", "title", "value"
    )
