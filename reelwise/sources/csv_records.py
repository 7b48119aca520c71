"""Read CSV files with multiline quoted fields in parallel across their file splits.

Whether a line starts inside quotes depends on all preceding lines. However, a line can only preserve that state,
toggle it, or set it to a fixed value, and the same holds for any sequence of lines. A prefix scan therefore runs
within each split independently, and a second scan over a file's splits gives the initial quote state of each split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import with_running_totals
from reelwise.session import shuffle_partitions, task_slots
from reelwise.sources.files import materialize

# A record with more lines than this is treated as an unclosed quote.
MAX_RECORD_LINES = 10_000

# An opening quote is only recognized at the start of a field. Within a quoted field, "" is an escaped quote.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"[^,]*+|[^",][^,]*+)?,)*+{_QUOTED_PREFIX_PATTERN}\z'

_SPLIT_KEYS = ["file", "split"]


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any record in a file or directory spans multiple lines."""
    return not spark.read.text(path).filter(_ends_inside_quotes(col("value"))).isEmpty()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, is_first, text)`` for each non-blank record. Raises ``ValueError`` on an unclosed quote."""
    lines = _read_lines_with_quote_state(spark, path)
    is_fragment = col("starts_inside") | col("flips")
    fragments = materialize(lines.filter(is_fragment))
    record_starts = {"record": (~col("starts_inside")).cast("long")}
    by_record = materialize(
        with_running_totals(fragments, ["split", "place"], record_starts, ["file"])
    ).groupBy("file", "record")

    is_closed = expr(
        f"bool_or(starts_inside AND flips <> fixes) AND count(*) <= {MAX_RECORD_LINES} AS is_closed"
    )
    if unclosed := by_record.agg(is_closed).filter("NOT is_closed").first():
        raise ValueError(f"A quote is not closed in {unclosed.file}")
    multiline_records = by_record.agg(
        bool_or("is_first").alias("is_first"),
        array_join(
            sort_array(collect_list(struct("split", "place", "value"))).value, "\n"
        ).alias("value"),
    )
    all_records = (
        lines.filter(~is_fragment & _is_non_blank())
        .select("file", "is_first", "value")
        .union(multiline_records.drop("record"))
    )
    return all_records.select(
        "file", "is_first", regexp_replace("value", r"\r\z", "").alias("text")
    )


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _is_non_blank() -> Column:
    return col("value").rlike(r"\S")


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its ``file``, ``split``, ``place``, quote state transition and ``starts_inside`` flag."""
    state_from_outside, state_from_inside = (
        _ends_inside_quotes(concat(lit(prefix), "value")) for prefix in ("", '"')
    )
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("place"),
        state_from_outside.alias("flips"),
        (state_from_outside == state_from_inside).alias("fixes"),
    )
    split_window = Window.partitionBy("task", *_SPLIT_KEYS).orderBy("place")
    is_first = (
        (col("split") == 0)
        & _is_non_blank()
        & (count_if(_is_non_blank()).over(split_window) == 1)
    )
    by_task = lines.repartitionById(
        max(shuffle_partitions(spark), task_slots(spark)), "task"
    )
    line_states = materialize(
        _with_cumulative_quote_state(by_task, split_window).withColumn(
            "is_first", is_first
        )
    )

    split_transitions = line_states.groupBy(*_SPLIT_KEYS).agg(
        expr("max_by(if(fixes, flips, flips <> flipped), place) AS flips"),
        bool_or("fixes").alias("fixes"),
    )
    initial_states = _with_cumulative_quote_state(
        split_transitions, Window.partitionBy("file").orderBy("split")
    ).selectExpr(*_SPLIT_KEYS, "flipped AS entered")
    return salted_join(line_states, initial_states, _SPLIT_KEYS).selectExpr(
        "*", "flipped <> (entered AND NOT fixed) AS starts_inside"
    )


def _with_cumulative_quote_state(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add the combined effect of all preceding transitions as ``fixed`` and ``flipped``.

    ``fixed`` means the state no longer depends on the initial state. ``flipped`` means it is inside quotes, assuming
    it started outside. A transition that ``fixes`` the state ends inside quotes if and only if it also ``flips``.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_flip_count = transitions.withColumn(
        "_flips", count_if("flips").over(preceding_window)
    )
    flips_at_last_reset = F.max(when(col("fixes"), col("_flips"))).over(
        preceding_window
    )
    flipped = (col("_flips") - coalesce(flips_at_last_reset, lit(0))) % 2 == 1
    return with_flip_count.withColumns(
        {"fixed": flips_at_last_reset.isNotNull(), "flipped": flipped}
    ).drop("_flips")
