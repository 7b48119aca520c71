"""A double-array trie (Aoe, 1989).

Each node occupies a *slot*. The child of slot ``s`` for a label is at ``base[s] + label``, and exists if ``check`` at
that index equals ``s``. Paths are passed as a flat array of labels, which are small integers, plus their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelwise.functions.arrays import distinct, run_starts

ROOT = 0
NO_NODE = -1

# Number of candidate positions tested at once when placing a node's children.
_POSITIONS_PER_BATCH = 64


class DoubleArrayTrie:
    """A trie over label paths, built level by level."""

    def __init__(self, labels: np.ndarray, offsets: np.ndarray):
        self.base = np.zeros(1, np.int32)
        self.check = np.array([ROOT], np.int32)
        self._cursor = 1
        slots = np.full(len(offsets) - 1, ROOT)
        for paths, label_indices in _iter_levels(offsets):
            edges = distinct(slots[paths] << 32 | labels[label_indices])
            self._add_children(edges >> 32, edges & 0xFFFFFFFF)
            slots[paths] = self.base[slots[paths]] + labels[label_indices]

    def walk(self, labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the slot reached after each label of each path, or ``NO_NODE`` from the path's first missing edge on."""
        visited_slots = np.empty(len(labels), int)
        slots = np.full(len(offsets) - 1, ROOT)
        for paths, label_indices in _iter_levels(offsets):
            parents = slots[paths]
            children = self.base[parents] + labels[label_indices]
            exists = (
                (parents != NO_NODE) & (children > ROOT) & (children < len(self.check))
            )
            exists[exists] = self.check[children[exists]] == parents[exists]
            visited_slots[label_indices] = slots[paths] = np.where(
                exists, children, NO_NODE
            )
        return visited_slots

    def _add_children(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Insert sorted, distinct edges. Siblings need a matching pattern of free slots; single children fill the gaps."""
        starts = run_starts(parents)
        sizes = np.diff(starts, append=len(parents))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            siblings = labels[start : start + size]
            base = self._next_fit(siblings - siblings[0]) - siblings[0]
            self.base[parents[start]], self.check[base + siblings] = (
                base,
                parents[start],
            )

        single_edges = starts[sizes == 1]
        self._reserve(np.count_nonzero(self.check != NO_NODE) + len(single_edges))
        free_slots = np.flatnonzero(self.check == NO_NODE)[: len(single_edges)]
        self.base[parents[single_edges]], self.check[free_slots] = (
            free_slots - labels[single_edges],
            parents[single_edges],
        )

    def _next_fit(self, pattern: np.ndarray) -> int:
        """Find the next position where all slots of a pattern are free. The search never backtracks, so it stays linear."""
        while True:
            self._reserve(self._cursor + _POSITIONS_PER_BATCH + pattern[-1])
            candidates = self._cursor + np.arange(_POSITIONS_PER_BATCH)
            n_checked = 0
            while len(candidates) and n_checked < len(pattern):
                pattern_chunk = pattern[n_checked : (n_checked := 4 * n_checked + 8)]
                candidates = candidates[
                    (self.check[candidates[:, None] + pattern_chunk] == NO_NODE).all(
                        axis=1
                    )
                ]
            if len(candidates):
                self._cursor = int(candidates[0])
                return self._cursor
            self._cursor += _POSITIONS_PER_BATCH

    def _reserve(self, n_slots: int) -> None:
        if n_slots > len(self.check):
            padding = (0, max(n_slots - len(self.check), len(self.check) // 2))
            self.base, self.check = np.pad(self.base, padding), np.pad(
                self.check, padding, constant_values=NO_NODE
            )


def _iter_levels(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each depth, the indices of the paths that reach it and the indices of their labels at that depth."""
    paths = np.arange(len(offsets) - 1)
    label_indices = offsets[:-1]
    while (is_active := label_indices < offsets[paths + 1]).any():
        paths = paths[is_active]
        label_indices = label_indices[is_active]
        yield paths, label_indices
        label_indices = label_indices + 1
