"""Mix sources to target weights using full epochs, then weighted sampling without replacement for the remainder.

Sampling follows Efraimidis and Spirakis (2006). Each document gets an exponentially distributed key divided by its
quality, and a source's documents are selected in key order until their cumulative size reaches the remaining target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
)

from reelwise.llm.corpus import (
    extract_marked_characters,
    row_struct,
    row_key,
    text_or_empty,
    split_into_words,
)
from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import with_position, with_running_totals
from reelwise.sources.files import materialize

# Null, NaN and lower quality values are clamped to this minimum, so those documents are sampled last.
MIN_QUALITY = 1e-9


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return F.size(split_into_words(text_or_empty()))


def prose_share() -> Column:
    """Return the fraction of lowercase letters and spaces in ``text``: near 1 for prose, lower for all caps or symbols."""
    return 1 - try_divide(
        length(extract_marked_characters(text_or_empty())), length(text_or_empty())
    )


@dataclass(frozen=True)
class MixConfig:
    """Sizing and sampling options for a mix. ``size`` and ``quality`` can be any column expressions over the documents.

    ``budget`` defaults to the total corpus size. Each document is included at most ``max_epochs`` times.
    """

    budget: float | None = None
    max_epochs: int = 3
    size: Column = field(default_factory=word_count)
    quality: Column = field(default_factory=prose_share)
    seed: int = 42


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    numbered = with_position(
        materialize(docs.select(_source_column()).distinct()),
        [asc_nulls_last("source")],
    )
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add a ``target`` to each ``(source, source_size)`` row: its weighted share of the budget, capped at its capacity.

    Uses water-filling to redistribute the excess from saturated sources. Sources saturate in order of capacity per
    unit weight, so running totals in that order give the level that exhausts the budget, for any number of sources.
    """
    grouped_weights = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        _source_join_key()
    )
    sources = materialize(
        sizes.select(
            _source_join_key(),
            "source_size",
            (col("source_size") * max_epochs).alias("capacity"),
        )
        .join(
            grouped_weights.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    total_budget = (
        sources.agg(F.sum("source_size")).scalar()
        if budget is None
        else lit(float(budget))
    )
    # Accumulate in reverse saturation order, since subtracting from a total would lose small weights to rounding.
    running_totals = with_running_totals(
        sources.filter("weight > 0"),
        [expr("capacity / weight").desc(), "source_key"],
        {"open_weight": col("weight"), "open_capacity": col("capacity")},
    )
    total_capacity = sources.filter("weight > 0").agg(F.sum("capacity")).scalar()
    levels = running_totals.select(
        (
            (total_budget - (total_capacity - col("open_capacity")))
            / col("open_weight")
        ).alias("level")
    )
    level = levels.agg(F.max("level")).first()[0] or 0.0
    target = least(col("capacity").cast("double"), col("weight") * level)
    return sources.select("source_key.source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight get no copies. Documents are
    never split, so a source misses its target by at most half a document. Sampling depends only on the seed and the rows.

    A null source is treated like any other source. Null and empty texts have size 0 and are still sampled; long texts
    are measured in full. Ties are broken by ``doc_id``, which may be null. Duplicate rows all count towards the size
    and are sampled as a unit. Other columns are ignored, and empty input produces empty output.
    """
    plan = _build_plan(docs, weights, config or MixConfig()).withColumn(
        "repeat", explode(expr("sequence(1L, n_rows)"))
    )
    return plan.select(
        "key.doc_id", "source_key.source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig | None = None
) -> DataFrame:
    """Return the rows of ``docs`` with all columns, each repeated according to its ``copies`` in :func:`plan_mix`."""
    config = config or MixConfig()
    selected = (
        _build_plan(docs, weights, config).filter("copies > 0").select("key", "copies")
    )
    return (
        docs.select(_sampling_key(config), row_struct())
        .join(selected, "key")
        .select(inline(array_repeat("row", "copies")))
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct(_source_column()).alias("source_key")


def _sampling_key(config: MixConfig) -> Column:
    return row_key(_source_column(), "doc_id", lit(config.seed))


def _build_plan(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    if config.max_epochs < 1 or (config.budget or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    doc_metrics = docs.select(
        _sampling_key(config),
        _source_join_key(),
        greatest(config.size.cast("long"), lit(0)).alias("size"),
        greatest(
            nanvl(config.quality.cast("double"), lit(0.0)), lit(MIN_QUALITY)
        ).alias("quality"),
    )
    distinct_rows = materialize(
        doc_metrics.groupBy("key", "source_key").agg(
            F.max("size").alias("size"),
            F.max("quality").alias("quality"),
            count("*").alias("n_rows"),
        )
    )
    group_size = col("size") * col("n_rows")
    sizes = distinct_rows.groupBy("source_key.source").agg(
        F.sum(group_size).alias("source_size")
    )
    targets = allocate_source_targets(sizes, weights, config.budget, config.max_epochs)

    uniform = (shiftrightunsigned("key.digest", 12) + 0.5) / 2.0**52
    with_draws = distinct_rows.withColumn("draw", -log(uniform) / col("quality"))
    running_totals = with_running_totals(
        with_draws, ["draw", "key"], {"reached": group_size}, ["source_key"]
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    is_sampled = col("reached") - group_size / 2 < col("target") - full_epochs * col(
        "source_size"
    )
    with_targets = salted_join(
        running_totals,
        targets.select(_source_join_key(), "source_size", "target"),
        "source_key",
    )
    return with_targets.withColumn(
        "copies", (full_epochs + is_sampled.cast("int")).cast("int")
    )
