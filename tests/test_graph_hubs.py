"""Tests for graph iterations that broadcast high-degree movies (hubs) and shuffle the rest."""

from reelwise.operators import graph
from reelwise.queries import graph as queries
from tests.support import assert_matches_sql, record_calls


def test_biases_match_sql_with_hub_movies(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(graph, "HUB_ROWS", 5)
    send_calls = record_calls(monkeypatch, graph.BipartiteGraph, "send_to_users")
    assert_matches_sql(
        queries.rating_biases(spark, odd_dir), odd_dir, queries.RATING_BIASES_SQL
    )
    _, movies, hub_degree = send_calls[-1]
    assert 0 < movies.filter(f"degree > {hub_degree}").count() <= 5


def test_random_walks_match_sql_with_hub_movies(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(graph, "HUB_ROWS", 20)
    monkeypatch.setattr(graph, "WALKS_PER_ROW", 2)
    send_calls = record_calls(monkeypatch, graph.BipartiteGraph, "send_to_users")
    recommendations = queries.random_walk_recommendations(spark, odd_dir)
    assert_matches_sql(
        recommendations, odd_dir, queries.RANDOM_WALK_RECOMMENDATIONS_SQL
    )
    assert send_calls
