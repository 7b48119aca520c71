"""Tests for inverted index search: correctness against brute force and effectiveness of upper-bound pruning."""

import numpy as np
import pytest

from reelwise.functions.arrays import levels
from reelwise.operators import term_lists, term_search
from reelwise.queries import content
from tests.support import assert_matches_sql, record_calls, collect_rows, table

TERM_VECTOR_SCHEMA = "terms array<string>, weights array<double>"


@pytest.fixture(autouse=True)
def always_in_lists(monkeypatch):
    monkeypatch.setattr(term_search, "MAX_PLAIN_BLOCKS", 0)


def test_posting_list_search_finds_nearest_groups_and_prunes_most_runs(
    spark, monkeypatch
):
    monkeypatch.setattr(term_search, "BLOCK_ROWS", (50, 400))
    monkeypatch.setattr(term_lists, "RUN_LENGTH", 8)
    rng = np.random.default_rng(1)
    term_probs = 0.9 / np.arange(2, 32) ** 0.7
    vectors = (rng.random((4150, 30)) < term_probs) * (1 - np.log(term_probs))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    rows = [
        (key, [*map(str, np.flatnonzero(vector))], vector[vector > 0].tolist())
        for key, vector in enumerate(vectors)
    ]
    groups = table(
        spark, f"group_id long, {TERM_VECTOR_SCHEMA}", rows[:4000]
    ).selectExpr("*", "1L AS size")
    probes = table(
        spark, f"probe_id long, {TERM_VECTOR_SCHEMA}", rows[4000:]
    ).selectExpr("*", "5 AS depth")
    visit_calls = record_calls(monkeypatch, term_search, "_visit")
    actual = [
        row[:2]
        for row in collect_rows(
            term_search.find_nearest_groups(probes, groups, (150, 4000))
        )
    ]

    scores = levels(vectors[4000:] @ vectors[:4000].T)
    exact_top_k = np.argwhere(scores >= np.maximum(np.sort(scores)[:, -5, None], 1))
    assert len(set(actual)) == len(actual) and {
        (4000 + probe, group) for probe, group in exact_top_k
    } <= set(actual)
    *_, remaining_df, select_fn = visit_calls[-1]
    pending_probes = remaining_df.dropDuplicates(["probe_id"]).toArrow()
    assert (
        0
        < (
            select_fn.args[0].value.limits(pending_probes)[1]
            >= pending_probes["floor"].to_numpy()[:, None]
        ).mean()
        < 0.2
    )


def test_history_recommendations_are_exact_across_multiple_block_batches(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(term_search, "BLOCK_ROWS", (100, 6))
    monkeypatch.setattr(term_search, "BLOCKS_AT_ONCE", 5)
    monkeypatch.setattr(term_lists, "RUN_LENGTH", 3)
    monkeypatch.setattr(term_lists, "TERM_CLASSES", 7)
    recommendations = content.history_recommendations(spark, small_dir)
    assert_matches_sql(recommendations, small_dir, content.HISTORY_RECOMMENDATIONS_SQL)
