"""Extract the nodes of one conversation trie shard from its double-array representation.

A shard is a contiguous range of the sorted paths, so only nodes on its first and last path can also occur in other
shards. These are *shared*, as are the nodes of conversations that were split into several paths. All other nodes are
*local*: their whole subtree is in this shard, so their aggregates are final.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa

from reelwise.functions.arrays import (
    flat,
    lengths_to_offsets,
    expand_ranges,
    iter_run_slices,
    to_list_array,
)
from reelwise.llm.double_array import NO_NODE, DoubleArrayTrie

# Target number of turns per shard, which bounds the size of its arrays.
TURNS_PER_SHARD = 100_000

DIGEST_BYTES = 16

# A shared node has a ``node`` digest and one row per ``path`` that makes it shared. The first of these rows holds its
# members in this shard and the aggregates over its local children. ``parent`` is set only if the parent is shared.
SHARD_ROWS = (
    "path long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, size long, "
    "n_convs long, n_children long, n_leaves long, saved long, members array<long>"
)


def shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``SHARD_ROWS`` batches from paths sorted by ``labels``, then by ``conv_id``.

    A path's first label identifies its start node at ``first_depth``. Its last node has the digest ``closing``
    if another path could continue from it, and ends the conversation if ``is_last`` is set.
    """
    for batch in batches:
        if batch.num_rows:
            for shard_slice in iter_run_slices(
                np.cumsum(batch["labels"].value_lengths().to_numpy()) // TURNS_PER_SHARD
            ):
                yield _TrieShard(batch[shard_slice]).rows()


class _TrieShard:
    """A shard as arrays indexed by path step or by node. Node 0 is the trie root, the parent of each path's first node."""

    def __init__(self, paths: pa.RecordBatch):
        self.paths = paths
        self.conv_ids = paths["conv_id"].to_numpy()
        lengths = paths["labels"].value_lengths().to_numpy()
        first_depths = paths["first_depth"].to_numpy()
        self.offsets = lengths_to_offsets(lengths)
        self.owners, self.places = expand_ranges(np.zeros(len(lengths), int), lengths)
        self.depths = first_depths[self.owners] + self.places

        turn_ids = paths["labels"].flatten().dictionary_encode().indices.to_numpy()
        trie = DoubleArrayTrie(turn_ids, self.offsets)
        slots = np.flatnonzero(trie.check != NO_NODE)
        self.nodes = np.searchsorted(slots, trie.walk(turn_ids, self.offsets))
        self.parents = np.searchsorted(slots, trie.check[slots])
        self.first_steps = np.r_[0, np.unique(self.nodes, return_index=True)[1]]

        self.is_shared_path = paths["closing"].is_valid().to_numpy(
            zero_copy_only=False
        ) | (first_depths > 0)
        self.is_shared_path[[0, -1]] = True
        self.is_shared = np.zeros(len(slots), bool)
        self.is_shared[0] = self.is_shared[
            self.nodes[self.is_shared_path[self.owners]]
        ] = True

    def rows(self) -> pa.RecordBatch:
        # Skip the start node of a continuation path, since the conversation's previous path emits it.
        shared_steps = np.flatnonzero(
            self.is_shared_path[self.owners] & ((self.places > 0) | (self.depths == 0))
        )
        steps = np.r_[shared_steps, self.first_steps[~self.is_shared]]
        nodes = self.nodes[steps]
        sizes = flat(self.paths["sizes"])
        is_first = np.zeros(len(steps), bool)
        is_first[np.unique(nodes, return_index=True)[1]] = True

        min_conv_ids = np.full(len(self.parents), np.iinfo(np.int64).max)
        np.minimum.at(min_conv_ids, self.nodes, self.conv_ids[self.owners])
        digests = self._names()
        aggregates = self._sums(sizes[self.first_steps])
        return pa.record_batch(
            {
                "path": pa.array(
                    self.conv_ids[self.owners[steps]], mask=~self.is_shared[nodes]
                ),
                "node": digests.take(nodes),
                "parent": digests.take(self.parents[nodes]),
                "conv_id": min_conv_ids[nodes],
                "depth": self.depths[steps],
                "parent_conv_id": pa.array(
                    min_conv_ids[self.parents[nodes]],
                    mask=self.is_shared[self.parents[nodes]],
                ),
                "size": sizes[steps],
                **{
                    name: values[nodes] * is_first
                    for name, values in aggregates.items()
                },
                "members": self._members().take(nodes * is_first),
            }
        )

    def _sums(self, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Return each node's conversation count, and aggregates over its local descendants and itself if local."""
        n_convs = np.bincount(self.nodes)
        local_nodes = np.flatnonzero(~self.is_shared)
        n_children = np.bincount(self.parents[local_nodes], minlength=len(n_convs))
        n_leaves, saved = (
            np.array([n_children == 0, (n_convs - 1) * sizes]) * ~self.is_shared
        )
        relative_depths = self.places[self.first_steps[local_nodes]]
        deepest_first = np.argsort(-relative_depths)
        for level in iter_run_slices(relative_depths[deepest_first]):
            children = local_nodes[deepest_first[level]]
            np.add.at(n_leaves, self.parents[children], n_leaves[children])
            np.add.at(saved, self.parents[children], saved[children])
        return {
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": n_leaves,
            "saved": saved,
        }

    def _names(self) -> pa.Array:
        """Return the digest of each shared node, which is consistent across shards, and null for local nodes."""

        def hash_child(parent_digest: bytes, label: bytes) -> bytes:
            return blake2b(parent_digest + label, digest_size=DIGEST_BYTES).digest()

        digests = np.full(len(self.parents), None, object)
        for path in np.flatnonzero(self.is_shared_path):
            *ancestor_digests, last_digest = accumulate(
                self.paths["labels"][path].as_py(), hash_child
            )
            path_nodes = self.nodes[self.offsets[path] : self.offsets[path + 1]]
            digests[path_nodes] = np.array(
                [*ancestor_digests, self.paths["closing"][path].as_py() or last_digest],
                object,
            )
        return pa.array(digests, pa.binary())

    def _members(self) -> pa.Array:
        """Return the ordered ids of the conversations that end at each node."""
        final_paths = np.flatnonzero(
            self.paths["is_last"].to_numpy(zero_copy_only=False)
        )
        end_nodes = self.nodes[self.offsets[final_paths + 1] - 1]
        sorted_conv_ids = self.conv_ids[
            final_paths[np.argsort(end_nodes, kind="stable")]
        ]
        return to_list_array(
            sorted_conv_ids, np.bincount(end_nodes, minlength=len(self.parents))
        )
