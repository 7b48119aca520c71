"""Tests for connected components against a reference DFS, and for iterative algorithms with salted nodes."""

import random
from collections import defaultdict

import pytest

from reelwise.operators import components, graph
from reelwise.queries import graph as queries
from reelwise.sources.inputs import read_table
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows, table


def find_connected_components(ratings):
    adjacency = defaultdict(set)
    for user, movie, rating, _ in ratings:
        if None not in (user, movie, rating) and 0.5 <= rating <= 5:
            adjacency["user", user].add(("movie", movie))
            adjacency["movie", movie].add(("user", user))
    while adjacency:
        stack, component = [next(iter(adjacency))], set()
        while stack:
            component.add(node := stack.pop())
            stack += adjacency.pop(node, ())
        users = [node_id for node_type, node_id in component if node_type == "user"]
        yield from (
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        )


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_handles_edge_cases_and_long_chain(
    spark, odd_dir, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    ids = random.Random(3).sample(range(10_000, 20_000), 150)
    chain = [
        (user, movie, 3.0, 1)
        for user, next_id in zip(ids, ids[1:])
        for movie in (user, next_id)
    ]
    ratings = read_table(spark, odd_dir, "ratings").union(
        table(spark, "ratings", chain + [(ids[0], 1, 9.0, 1)])
    )
    assert_rows_equal(
        graph.connected_components(ratings),
        find_connected_components(collect_rows(ratings)),
    )


@pytest.mark.parametrize("name", ["rating_biases", "random_walk_recommendations"])
def test_salting_nodes_preserves_results(
    spark, odd_dir, monkeypatch, no_broadcast, name
):
    monkeypatch.setattr(graph, "LINKS_PER_SALT", 4)
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir),
        odd_dir,
        getattr(queries, f"{name.upper()}_SQL"),
    )
