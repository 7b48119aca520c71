"""Connected components of any graph with integer node ids."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from reelwise.functions.arrays import columns
from reelwise.operators.joins import salted_join
from reelwise.operators.tiles import repartition_by_tile
from reelwise.sources.files import discard, materialize

# The graph is contracted until it has at most this many edges, which a single task can process in memory.
LINKS_PER_TASK = 200_000


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the edges ``(a, b)``, where connected nodes share a root. Self-loops are ignored.

    Each iteration merges every node into the highest-priority node among itself and its neighbours. Random priorities
    remove a constant fraction of the nodes on average, so even a long chain takes a logarithmic number of iterations
    (Bögeholz, Brand and Todor, 2020). Every other iteration prioritizes by degree, which contracts a star in one step.
    """
    mappings, links = [], _deduplicate_edges(links)
    for iteration in count():
        if links.count() <= LINKS_PER_TASK:
            break
        mappings.append(_contract_edges(links, iteration))
        relabelled = salted_join(links, mappings[-1].toDF("a", "new_a"), "a")
        relabelled = salted_join(relabelled, mappings[-1].toDF("b", "new_b"), "b")
        previous = links
        links = _deduplicate_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        discard(previous)

    remaining_edges = repartition_by_tile(links.withColumn("_tile", lit(0)), 1).groupBy(
        "_tile"
    )
    roots = materialize(
        remaining_edges.applyInArrow(_find_table_roots, "node long, root long")
    )
    discard(links)
    for mapping in reversed(mappings):
        resolved = salted_join(mapping, roots.toDF("root", "final"), "root", "left")
        previous = roots
        roots = materialize(
            resolved.selectExpr("node", "coalesce(final, root) AS root")
        )
        discard(previous, mapping)
    return roots


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on in-memory edges. Return the nodes and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _find_table_roots(links: pa.Table) -> pa.Table:
    return pa.table(list(find_local_roots(*columns(links, "a", "b"))), ["node", "root"])


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return materialize(
        links.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(links: DataFrame, iteration: int) -> DataFrame:
    """Return the ``(node, root)`` mapping for one contraction iteration."""
    symmetric_edges = links.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    weight = lit(0) if iteration % 2 else F.count("*")
    random_priority = xxhash64(lit(iteration), "b").alias("draw")
    priorities = materialize(
        symmetric_edges.groupBy("b").agg(weight.alias("weight"), random_priority)
    )
    candidates = salted_join(symmetric_edges, priorities, "b").unionByName(
        priorities.withColumn("a", col("b"))
    )
    mapping = materialize(
        candidates.groupBy("a")
        .agg(expr("max(struct(weight, draw, b)).b"))
        .toDF("node", "root")
    )
    discard(priorities)
    return mapping
