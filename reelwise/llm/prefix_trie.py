"""A trie of conversation prefixes, used to find shared turns that training or serving only needs to compute once.

Each conversation becomes a *path* of turn digests. Paths are sorted and range-partitioned into shards, so a system
prompt or whole conversation shared by a third of the corpus does not cause skew. Each shard is packed into a
double-array trie and traversed; see :mod:`reelwise.llm.trie_shards`. The few upper nodes shared between shards are then
merged with joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from reelwise.llm.corpus import text_or_empty
from reelwise.llm.trie_shards import DIGEST_BYTES, SHARD_ROWS, shard_rows
from reelwise.operators.joins import salted_join, union_by_name
from reelwise.operators.ranking import with_position, with_running_totals
from reelwise.sources.files import discard, materialize

# Longer conversations are split into multiple paths, so no single row or task has to hold all of their turns.
TURNS_PER_PATH = 1024

# Composite key of a node: the smallest conv_id among its members, and its depth.
NODE = ["conv_id", "depth"]

_FIGURES = ["size", "n_convs", "n_children", "n_leaves", "saved"]


def role_or_empty() -> Column:
    """Return the ``role`` column with nulls replaced by an empty string."""
    return coalesce(col("role").cast("string"), lit(""))


def number_turns(turns: DataFrame, **values: Column) -> DataFrame:
    """Number the turns of each conversation, returning ``conv_id``, a 1-based ``depth`` and the given ``values``.

    Rows with a null ``conv_id`` are dropped. Rows are ordered by ``turn`` (nulls first), with ties broken by role and
    then text; duplicate rows count as separate turns. Texts are only sorted for conversations that have ties or are
    very long, and that sort is distributed across tasks.
    """
    tiebreaker = struct(
        role_or_empty().alias("role"), text_or_empty().alias("text")
    ).alias("order")
    payload = struct(*(value.alias(name) for name, value in values.items())).alias(
        "carried"
    )
    rows = turns.select(
        col("conv_id").cast("long"), "turn", tiebreaker, payload
    ).filter("conv_id IS NOT NULL")
    turn_counts = rows.groupBy("conv_id", "turn").count().groupBy("conv_id")
    needs_full_sort = expr(
        f"max(count) > 1 OR sum(count) > {TURNS_PER_PATH} AS is_awkward"
    )
    full_sort_ids = materialize(
        turn_counts.agg(needs_full_sort).filter("is_awkward").select("conv_id")
    )

    position = (
        row_number().over(Window.partitionBy("conv_id").orderBy("turn")).cast("long")
    )
    if full_sort_ids.isEmpty():
        numbered = rows.withColumn("position", position)
    else:
        windowed_rows = salted_join(
            rows.drop("order"), full_sort_ids, "conv_id", "left_anti"
        ).withColumn("position", position)
        # Materialized row ids break ties even between exact duplicates.
        full_sort_rows = salted_join(
            rows, full_sort_ids, "conv_id", "left_semi"
        ).withColumn("number", monotonically_increasing_id())
        numbered = union_by_name(
            [
                windowed_rows,
                with_position(
                    materialize(full_sort_rows),
                    ["turn", "order", "number"],
                    ["conv_id"],
                ),
            ]
        )
    return numbered.selectExpr("conv_id", "position AS depth", "carried.*")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's *members* are the conversations with that prefix.

    ``nodes`` holds each node's smallest member ``conv_id``, its ``depth``, the ``parent_conv_id`` (null at the root),
    the ``size`` of its last turn, ``n_convs``, ``n_children``, and two aggregates over its subtree, including the node
    itself: the leaf count ``n_leaves``, and the size ``saved`` by computing each node once instead of once per member.

    ``ends`` holds the sorted ``members`` that end at each node. If ``is_whole`` is false, the row is one of several
    non-overlapping parts of the list.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        size: Column | None = None,
    ) -> PrefixTrie:
        """Build the trie from ``(conv_id, turn, role, text)`` rows, ordered as in :func:`number_turns`.

        If given, ``conversations`` selects the ``conv_id`` values to include; those without turns end at the root.
        ``size`` is any measure of a turn's role and text, by default the text's length in UTF-8 bytes; null counts as 0.

        A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts of any length are
        compared in full using 128-bit digests. Other columns are ignored. With no conversations, the trie has no nodes.
        """
        paths = _build_paths(
            turns,
            conversations,
            octet_length(text_or_empty()) if size is None else size,
        )
        sorted_paths = paths.repartitionByRange(
            "labels", "conv_id"
        ).sortWithinPartitions("labels", "conv_id")
        shard_output = materialize(sorted_paths.mapInArrow(shard_rows, SHARD_ROWS))
        discard(paths)

        local_nodes = shard_output.filter("path IS NULL")
        partial_nodes = materialize(shard_output.filter("path IS NOT NULL"))
        shared_nodes = _merge_shared_nodes(partial_nodes)
        unresolved = union_by_name(
            [local_nodes.filter("parent IS NOT NULL"), shared_nodes]
        ).select(*NODE, "parent", *_FIGURES)
        resolved = salted_join(
            unresolved,
            shared_nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
            "parent",
            "left",
        )
        nodes = union_by_name([local_nodes.filter("parent IS NULL"), resolved]).select(
            *NODE, "parent_conv_id", *_FIGURES
        )

        partial_ends = salted_join(
            partial_nodes.drop("conv_id"),
            shared_nodes.select("node", "conv_id"),
            "node",
        )
        ends = union_by_name([local_nodes, partial_ends]).filter("size(members) > 0")
        return cls(nodes, ends.selectExpr(*NODE, "members", "isnull(path) AS is_whole"))

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn, giving the prefix-deduplicated corpus."""
        return self.nodes.join(
            number_turns(turns, role=role_or_empty(), text=text_or_empty()),
            NODE,
            "left",
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the comma-separated decimal ids ending at each node.

        Multi-part lists are hashed incrementally, so they are never fully loaded into memory.
        """
        serialized = self.ends.withColumn("listed", array_join("members", ","))
        single_part_digests = serialized.filter("is_whole").select(
            *NODE, sha2("listed", 256).alias("ends_sha256")
        )
        parts = (
            serialized.filter("NOT is_whole")
            .repartition(*NODE)
            .sortWithinPartitions(*NODE, col("members")[0])
        )
        multipart_digests = parts.select(*NODE, "listed").mapInArrow(
            _digest_parts, single_part_digests.schema.toNullable()
        )
        nodes_with_digests = self.nodes.join(
            single_part_digests.union(multipart_digests), NODE, "left"
        )
        return nodes_with_digests.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _digest(*parts: Column) -> Column:
    return substring(unhex(sha2(concat_ws(",", *parts), 256)), 1, DIGEST_BYTES)


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Build and materialize the input paths for :func:`shard_rows`."""
    label = _digest(octet_length(role_or_empty()), role_or_empty(), text_or_empty())
    numbered = number_turns(
        turns, label=label, size=coalesce(size.cast("long"), lit(0))
    )
    # Also copy each continuation path's first turn to the previous path, as a lookahead for computing is_last.
    bands = f"explode(sequence(greatest(depth - 2, 0) div {TURNS_PER_PATH}, (depth - 1) div {TURNS_PER_PATH})) AS band"
    steps = expr("sort_array(collect_list(struct(depth, label, size))) AS steps")
    grouped = numbered.selectExpr("*", bands).groupBy("conv_id", "band").agg(steps)
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long")).dropna().distinct()
        grouped = (
            conv_ids.join(grouped, "conv_id", "left")
            .fillna(0, "band")
            .withColumn("steps", expr("nvl(steps, array())"))
        )

    paths = materialize(
        grouped.selectExpr(
            "conv_id",
            f"band * {TURNS_PER_PATH} AS first_depth",
            f"array_prepend(slice(steps.label, 1, {TURNS_PER_PATH}), X'') AS labels",
            f"array_prepend(slice(steps.size, 1, {TURNS_PER_PATH}), 0L) AS sizes",
            f"size(steps) <= {TURNS_PER_PATH} AS is_last",
            "binary(NULL) AS closing",
        )
    )
    is_split = expr(f"first_depth > 0 OR size(sizes) > {TURNS_PER_PATH}")
    return (
        paths
        if paths.filter(is_split).isEmpty()
        else paths.filter(~is_split).union(_chain_path_hashes(paths.filter(is_split)))
    )


def _chain_path_hashes(paths: DataFrame) -> DataFrame:
    """Assign ids to the nodes where conversations were split, using running sums of the preceding paths' hashes."""
    hashes = {
        lane: xxhash64(lit(lane), "first_depth", "labels").cast("decimal(20)")
        for lane in ("high", "low")
    }
    start_digest = _digest(
        col("first_depth"),
        *(col(lane) - path_hash for lane, path_hash in hashes.items()),
    )
    end_digest = _digest(col("first_depth") + TURNS_PER_PATH, *map(col, hashes))
    continuation_labels = array_prepend(
        F.slice("labels", 2, TURNS_PER_PATH), start_digest
    )
    updated_cols = {
        "labels": when(col("first_depth") > 0, continuation_labels).otherwise(
            col("labels")
        ),
        "closing": when(F.size("sizes") > TURNS_PER_PATH, end_digest),
    }
    return (
        with_running_totals(paths, ["first_depth"], hashes, ["conv_id"])
        .withColumns(updated_cols)
        .select(*paths.columns)
    )


def _merge_shared_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate metrics across shards and materialize one row per shared node."""
    merged = materialize(
        partial_nodes.groupBy("node").agg(
            *(F.min(name).alias(name) for name in ("path", "parent", *NODE, "size")),
            *(F.sum(name).alias(name) for name in _FIGURES[1:]),
        )
    )
    shared_child_counts = merged.groupBy(col("parent").alias("node")).count()
    with_child_counts = materialize(
        merged.join(shared_child_counts, "node", "left").withColumn(
            "n_children", expr("n_children + nvl(count, 0)")
        )
    )
    # Each node contributes to only one path through it, so a running sum up that path counts it once per ancestor.
    contributions = with_child_counts.selectExpr(
        "path",
        "depth",
        "if(n_children = 0, 1, n_leaves) AS own_leaves",
        "saved + (n_convs - 1) * size AS own_saved",
    )
    path_nodes = (
        partial_nodes.select("path", "depth", "node")
        .join(contributions, ["path", "depth"], "left")
        .fillna(0)
    )
    totals = {"n_leaves": col("own_leaves"), "saved": col("own_saved")}
    running_totals = with_running_totals(path_nodes, [desc("depth")], totals, ["path"])
    subtree_totals = running_totals.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    return materialize(
        with_child_counts.drop(*totals)
        .join(subtree_totals, "node")
        .select("node", "parent", *NODE, *_FIGURES)
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for (conv_id, depth), parts in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        digest = hashlib.sha256()
        for i, (*_, serialized_ids) in enumerate(parts):
            digest.update(b"," * (i > 0) + serialized_ids.as_buffer().to_pybytes())
        yield pa.record_batch(
            {
                "conv_id": [conv_id],
                "depth": [depth],
                "ends_sha256": [digest.hexdigest()],
            }
        )
