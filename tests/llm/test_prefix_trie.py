"""Tests for the conversation trie, compared with a dictionary of all prefixes. All turns defined here are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from reelwise.functions.arrays import lengths_to_offsets
from reelwise.llm import prefix_trie, queries, trie_shards
from reelwise.llm.double_array import NO_NODE, DoubleArrayTrie
from reelwise.llm.inputs import read_input
from reelwise.llm.prefix_trie import PrefixTrie
from tests.support import assert_rows_equal, collect_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PATHS_STRATEGY = st.lists(
    st.lists(st.integers(0, 6) | st.integers(0, 300), max_size=6), max_size=40
)


def group_conversations(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
        if conv_id is not None
    }


def reference_trie_nodes(conversations, size_fn=lambda text: len(text.encode())):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    sizes = {
        prefix: size_fn(prefix[-1][1]) if prefix else 0 for prefix in ids_by_prefix
    }
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    savings = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            savings[prefix[:depth]] += (len(ids) - 1) * sizes[prefix]
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == prefix
        )
        stats = (
            sizes[prefix],
            len(ids),
            n_children[prefix],
            n_leaves[prefix],
            savings[prefix],
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        yield ids[0], len(prefix), parent_id, *stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def branching_rows():
    """Return shuffled turns where at least half of the conversations share a first turn and a third are identical."""
    rng, rows = random.Random(1), []
    for conv_id in range(-20, 280):
        texts = (
            ["hello", "hi", "bye"]
            if conv_id % 3 == 0
            else rng.choices(["a", "bb", "ccé"], k=rng.randint(1, 9))
        )
        system_turns = [("system", "Be brief.")] * (
            conv_id % 2 == 0 or conv_id % 3 == 0
        )
        turns = system_turns + [("user", text) for text in texts]
        rows += [(conv_id, 10 * turn, *message) for turn, message in enumerate(turns)]
    return rng.sample(rows, len(rows))


def test_edge_case_rows(spark):
    rows = [
        *[
            (1, 0, "user", "hi"),
            (1, 1, None, None),
            (2, None, "user", "hi"),
            (2, -5, "", ""),
        ],
        (2, 7, "user", "x" * 10**6),
        *[(3, 0, "user", "b"), (3, 0, "user", "a"), (3, 0, "assistant", "z")],
        *[(4, 0, "user", "hi")] * 2,
        *[
            (5, 0, "a,b", "c"),
            (6, 0, "a", "b,c"),
            (7, None, None, "🎬"),
            (7, None, None, "￿"),
            (None, 0, "user", "hi"),
        ],
        *[
            (2**63 - 1, 0, "user", "hi"),
            (-(2**63), 0, "user", "hi"),
            (10, 0, "user", "hi"),
            (9, 0, "user", "Hi"),
        ],
    ]
    conflicting_columns = (
        "depth",
        "size",
        "label",
        "order",
        "carried",
        "position",
        "number",
        "count",
        "node",
        "path",
        "a.b",
    )
    turns = table(spark, TURNS_SCHEMA, rows).select(
        "*", *(lit("extra").alias(name) for name in conflicting_columns)
    )
    assert_rows_equal(
        PrefixTrie.of(turns).with_end_digests(),
        reference_trie_nodes(group_conversations(rows)),
    )


@pytest.mark.parametrize(
    ("turns_per_shard", "turns_per_path"), [(60, 1024), (150, 4), (1, 1)]
)
def test_skewed_prefixes_and_long_conversations_are_merged_across_shards(
    spark, monkeypatch, many_partitions, no_broadcast, turns_per_shard, turns_per_path
):
    monkeypatch.setattr(trie_shards, "TURNS_PER_SHARD", turns_per_shard)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_PATH", turns_per_path)
    rows = branching_rows()
    trie = PrefixTrie.of(table(spark, TURNS_SCHEMA, rows))
    assert_rows_equal(
        trie.with_end_digests(), reference_trie_nodes(group_conversations(rows))
    )
    member_lists = [members for (members,) in trie.ends.select("members").collect()]
    assert (
        sorted(sum(member_lists, [])) == list(range(-20, 280))
        and max(map(len, member_lists)) < 100
    )


def test_includes_listed_conversations_without_turns_and_supports_custom_size(spark):
    rows = [row for row in branching_rows() if row[0] < 30]
    conv_ids = [*range(0, 40), 5, None]
    trie = PrefixTrie.of(
        table(spark, TURNS_SCHEMA, rows),
        table(spark, "conv_id long", zip(conv_ids)),
        length("text") + 1,
    )
    conversations = {
        conv_id: group_conversations(rows).get(conv_id, ()) for conv_id in range(40)
    }
    assert_rows_equal(
        trie.with_end_digests(),
        reference_trie_nodes(conversations, lambda text: len(text) + 1),
    )


def test_nodes_reconstruct_every_conversation_prefix(spark, small_dir):
    nodes = {
        (node.conv_id, node.depth): node
        for node in queries.conversation_prefixes(spark, small_dir).collect()
    }

    def reconstruct_prefix(node):
        return (
            (
                *reconstruct_prefix(nodes[node.parent_conv_id, node.depth - 1]),
                (node.role, node.text),
            )
            if node.depth
            else ()
        )

    conversations = group_conversations(
        collect_rows(read_input(spark, small_dir, "conversations"))
    ).values()
    prefixes = {
        turns[:depth] for turns in conversations for depth in range(len(turns) + 1)
    }
    assert sorted(map(reconstruct_prefix, nodes.values())) == sorted(prefixes)


def test_empty_tables(spark):
    turns = table(spark, TURNS_SCHEMA, [])
    assert PrefixTrie.of(turns).with_end_digests().isEmpty()
    assert_rows_equal(
        PrefixTrie.of(turns, table(spark, "conv_id long", [(4,)])).with_end_digests(),
        reference_trie_nodes({4: ()}),
    )


def flatten_paths(paths):
    return np.array(sum(paths, []), int), lengths_to_offsets(
        np.array([len(path) for path in paths], int)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(PATHS_STRATEGY, PATHS_STRATEGY)
def test_double_array_assigns_unique_slots_only_to_inserted_prefixes(
    paths, other_paths
):
    def list_prefixes(path_list):
        return [
            tuple(path[: depth + 1]) for path in path_list for depth in range(len(path))
        ]

    trie = DoubleArrayTrie(*flatten_paths(paths))
    slots = dict(zip(list_prefixes(paths), trie.walk(*flatten_paths(paths))))
    assert (
        len(set(slots.values()))
        == len(slots)
        == np.count_nonzero(trie.check != NO_NODE) - 1
    )
    query_paths = paths + other_paths
    assert trie.walk(*flatten_paths(query_paths)).tolist() == [
        slots.get(prefix, NO_NODE) for prefix in list_prefixes(query_paths)
    ]


def test_double_array_is_densely_packed():
    rng = random.Random(2)
    trie = DoubleArrayTrie(
        *flatten_paths([[rng.randrange(3000) for _ in range(5)] for _ in range(10_000)])
    )
    assert (trie.check != NO_NODE).mean() > 0.6
