"""An inverted index of sparse vectors with positive weights, with score bounds for pruning.

Vectors are sorted by their highest-weighted term, then by the next highest, and split into short fixed-size *runs*.
Adjacent vectors share most of their weight, so a run's minimum and maximum weight per term give tight score bounds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform

from reelwise.functions.arrays import columns, distinct, flat, list_lengths
from reelwise.functions.scores import hash_bucket
from reelwise.operators.ranking import with_position
from reelwise.operators.vector_search import l2_norm

RUN_LENGTH = 32

# Number of hash buckets (term classes) that bounds are tracked for. Collisions only loosen the bounds.
TERM_CLASSES = 512


def term_classes() -> Column:
    """Return the class (hash bucket) of each of a vector's ``terms``."""
    return transform("terms", lambda term: hash_bucket(TERM_CLASSES, term))


def assign_runs(groups: DataFrame) -> DataFrame:
    """Add term ``classes`` and a zero-based ``run`` id to materialized ``(group_id, terms, weights)`` rows."""
    terms_by_weight = expr("sort_array(arrays_zip(weights, terms), false).terms")
    ranked = with_position(
        groups.withColumn("heaviest", terms_by_weight), ["heaviest", "group_id"]
    )
    run_id = expr(f"(position - 1) div {RUN_LENGTH}")
    return ranked.select(
        *groups.columns, term_classes().alias("classes"), run_id.alias("run")
    )


class RunBounds(NamedTuple):
    """The ``lowest`` and ``highest`` weight per run and used term class, and the maximum L2 norm per run (``longest``)."""

    classes: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, groups: DataFrame, n_runs: int) -> RunBounds:
        """Compute the bounds of runs with ids below ``n_runs``. Collects at most one row per run and class."""
        class_weights = (
            groups.select(
                "run",
                "group_id",
                l2_norm("weights").alias("length"),
                "classes",
                "weights",
            )
            .selectExpr(
                "run",
                "group_id",
                "length",
                "inline(arrays_zip(classes, weights)) AS (class, weight)",
            )
            .groupBy("run", "class", "group_id", "length")
            .agg(expr("sqrt(sum(weight * weight)) AS weight"))
        )
        agg_exprs = (
            f"if(count(*) = {RUN_LENGTH}, min(weight), 0)",
            "max(weight)",
            "max(length)",
        )
        summary = (
            class_weights.groupBy("run", "class").agg(*map(expr, agg_exprs)).toArrow()
        )
        run_ids, classes, min_weights, max_weights, norms = columns(
            summary, *summary.column_names
        )
        used_classes = distinct(classes)
        (lowest, highest), longest = np.zeros((2, n_runs, len(used_classes))), np.zeros(
            n_runs
        )
        indices = run_ids, np.searchsorted(used_classes, classes)
        lowest[indices], highest[indices] = min_weights, max_weights
        np.maximum.at(longest, run_ids, norms)
        return cls(used_classes, lowest, highest, longest)

    def only(self, run_ids: np.ndarray) -> RunBounds:
        """Return the bounds of the given runs."""
        return RunBounds(
            self.classes,
            self.lowest[run_ids],
            self.highest[run_ids],
            self.longest[run_ids],
        )

    def limits(
        self, probes: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an approximate lower bound and a guaranteed upper bound on the score for each probe and run.

        A run's minimum weight on terms missing from the probe reduces the norm available to the shared terms.
        """
        squared_weights = np.zeros((len(probes), TERM_CLASSES))
        probe_indices = np.arange(len(probes))
        indices = np.repeat(probe_indices, list_lengths(probes["classes"])), flat(
            probes["classes"]
        )
        np.add.at(squared_weights, indices, flat(probes["weights"]) ** 2)
        squared_weights = squared_weights[:, self.classes]
        weights = np.sqrt(squared_weights)
        residual_sq_norms = (
            self.longest**2 - (squared_weights == 0) @ (self.lowest**2).T
        )
        norm_bounds = np.sqrt(
            (squared_weights @ np.sign(self.highest).T)
            * np.maximum(residual_sq_norms, 0)
        )
        return weights @ self.lowest.T, np.minimum(
            weights @ self.highest.T, norm_bounds
        )
