"""Tests for fuzzy title matching, using difflib's similarity ratio as the reference."""

import random
from difflib import SequenceMatcher

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from reelwise.operators import titles
from tests.support import assert_rows_equal, record_calls, table

# The code points of "a" and "á" differ by 128, so the two share a character class.
TEXT_STRATEGY = st.text("abá 🎬", max_size=14)


def compute_difflib_ratio(title, query):
    return SequenceMatcher(None, title, query, autojunk=False).ratio()


def test_filter_uses_best_indexed_ratio_as_lower_bound(spark, monkeypatch):
    monkeypatch.setattr(titles, "BLOCK_ROWS", (4, 16))
    monkeypatch.setattr(titles, "CROWDED_TITLES", 5)
    catalogue = [f"The Long Night Of {number}" for number in range(30)] + [
        "The Long Quiz"
    ]
    movies = table(spark, "movie_id long, title string", enumerate(catalogue))
    filter_calls = record_calls(monkeypatch, titles, "_screen")
    matches = titles.approx_match_titles(
        table(spark, "query_text string", [("The Long Night Of Qu",)]), movies
    )
    ((queries_df, _, _, lower_bound),) = filter_calls
    assert_rows_equal(
        queries_df.select(lower_bound),
        [(compute_difflib_ratio("The Long Quiz", "The Long Night Of Qu"),)],
    )
    assert_rows_equal(matches.select("title"), [("The Long Night Of 9",)])


def verify_search_and_count_filter_inputs(spark, monkeypatch, queries, catalogue):
    """Assert that the indexed search finds each query's best title, and return the query count per filter call."""
    monkeypatch.setattr(titles, "SAMPLE_SIZE", 30)
    filter_calls = record_calls(monkeypatch, titles, "_screen")
    movies = table(spark, "movie_id long, title string", enumerate(catalogue))
    matches = titles.approx_match_titles(
        table(spark, "query_text string", zip(queries)), movies, missed_share=0.6
    )
    best_matches = [
        (
            query,
            *max((compute_difflib_ratio(title, query), title) for title in catalogue),
        )
        for query in queries
    ]
    expected = [(*match, catalogue.index(match[2])) for match in best_matches]
    assert_rows_equal(
        matches.select("query_text", "ratio", "title", "movie_id"), expected
    )
    return [queries_df.count() for queries_df, *_ in filter_calls]


def test_frequent_substrings_find_matches_missed_by_rare_substrings(spark, monkeypatch):
    monkeypatch.setattr(titles, "CROWDED_TITLES", 5)
    catalogue = [f"The Long Night Of {number}" for number in range(30)] + [
        "The Long Quiz"
    ]
    queries = [
        f"The Long Night Of Qui{char}"
        for char in "ABCDEFGHIJKLMNOPQRSTUVWXYZ!?#%&*+-/:"
    ]
    assert verify_search_and_count_filter_inputs(
        spark, monkeypatch, queries, catalogue
    ) == [30, 0]


def test_falls_back_to_full_scan_when_sample_has_fragmented_matches(spark, monkeypatch):
    rng = random.Random(1)
    catalogue = ["".join(rng.choices("abcdefghiklmnoprstu", k=20)) for _ in range(40)]
    fragmented_titles = [
        "".join(f"_{title[i : i + 2]}" for i in range(0, 20, 2)) + "_"
        for title in catalogue
    ]
    queries = fragmented_titles + [title[1:] for title in catalogue]
    assert verify_search_and_count_filter_inputs(
        spark, monkeypatch, queries, catalogue
    ) == [30, 40]


def test_ties_resolve_by_title_descending_and_cutoff_is_inclusive(spark):
    movies = table(
        spark,
        "movie_id long, title string",
        [(1, "Twin A"), (3, "Twin B"), (2, "Twin B"), (4, "xyzwwww")],
    )
    requests = table(spark, "query_text string", [("Twin C",), ("xyz",), ("xy",)])
    matches = titles.match_titles(requests, movies).select(
        "cleaned", "movie_id", "ratio"
    )
    assert_rows_equal(
        matches, [("Twin C", 2, 5 / 6), ("xyz", 4, 0.6), ("xy", None, None)]
    )
