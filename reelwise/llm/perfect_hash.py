"""A minimal perfect hash of 64-bit keys, as a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017).

At each level, a key that hashes to a cell without collision sets that bit, and colliding keys move to the next level.
A key's *slot* is the rank of its bit (the number of set bits before it), so ``n`` keys map to slots 0 to ``n - 1``.
"""

from __future__ import annotations

import numpy as np

from reelwise.functions.arrays import lengths_to_offsets, splitmix64

# Cells allocated per key remaining at each level. At this load factor, about 80% of the keys have no collision.
CELLS_PER_KEY = 4

ABSENT = -1


class PerfectHash:
    """Maps distinct keys to slots. ``keys`` stores them in slot order so that lookups can reject unknown keys."""

    def __init__(self, keys: np.ndarray):
        levels, pending = [], keys
        while len(pending):
            if len(levels) == 64:
                raise ValueError("The keys of a perfect hash must be distinct")
            size = 64 * (len(pending) * CELLS_PER_KEY // 64 + 1)
            cells = _hash_to_cells(pending, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            pending = pending[~levels[-1][cells]]
        self._sizes = [len(level) for level in levels]
        self._words = np.packbits(
            np.concatenate([*levels, np.zeros(64, bool)]), bitorder="little"
        ).view("<u8")
        self._bits_before = lengths_to_offsets(
            np.bitwise_count(self._words).astype(int)
        )
        self.keys = np.empty_like(keys)
        self.keys[self._slots(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or ``ABSENT`` if the key is not found."""
        slots = self._slots(keys)
        return np.where(self.keys[slots] == keys, slots, ABSENT) if len(self) else slots

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), ABSENT)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self._sizes):
            cells = level_offset + _hash_to_cells(keys[pending], level, size)
            # Shift the cell's bit into the most significant position, keeping only it and the word's earlier bits.
            bits = self._words[cells >> 6] << (~cells & 63).view(np.uint64)
            is_set = bits.view(np.int64) < 0
            slots[pending] = np.where(
                is_set,
                self._bits_before[cells >> 6] + np.bitwise_count(bits) - 1,
                ABSENT,
            )
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = splitmix64(
        keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    )
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)
