"""NumPy helpers for the Arrow tables that one task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.functions.scores import DECIMALS

# The scores that a task should hold at a time.
SCORES_AT_ONCE = 1 << 20


def levels(scores: np.ndarray) -> np.ndarray:
    """Scores as whole numbers that are equal when the scores count as tied."""
    return np.rint(scores * 10.0**DECIMALS)


def top_k_per_row(
    similarities: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rank of the ``k`` highest positive similarities in each row; the leftmost among equals."""
    width = similarities.shape[1]
    keys = np.arange(width) - levels(similarities).astype(int) * width
    keys = np.sort(
        np.partition(keys, k, axis=1)[:, :k] if width > 2 * k else keys, axis=1
    )[:, :k]
    rows, places = np.nonzero(keys < 0)
    return rows, keys[rows, places] % width, places + 1


def top_k_per_pair(
    pair: np.ndarray, level: np.ndarray, turn: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """``pair`` and ``turn`` of each pair's ``k`` highest levels in order, the lowest turn first among equals."""
    perfect = 10**DECIMALS
    turn_bits = int(turn.max(initial=0)).bit_length()
    pair_shift = turn_bits + perfect.bit_length()
    keys = np.sort(
        pair << pair_shift | (perfect - level.astype(int)) << turn_bits | turn
    )
    keys = keys[ranks_in_runs(keys >> pair_shift) <= k]
    return keys >> pair_shift, keys & (1 << turn_bits) - 1


def ranks_in_runs(keys: np.ndarray) -> np.ndarray:
    """Each element's place, from 1, among the equal elements of a sorted array."""
    places = np.arange(len(keys))
    return places - np.maximum.accumulate(places * (keys != np.roll(keys, 1))) + 1


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal elements begins."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order. Sorting finds them several times faster than the hashing in ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Many integer ranges laid end to end: which range each element belongs to, and the elements."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def iter_batches(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Consecutive pieces of at most ``size`` items, and of at least one."""
    size = max(size, 1)
    return (items[start : start + size] for start in range(0, len(items), size))


def iter_run_slices(*keys: np.ndarray) -> Iterator[slice]:
    """The stretches of sorted, non-empty key columns over which no key changes."""
    changes = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    bounds = [0, *changes.tolist(), len(keys[0])]
    return map(slice, bounds[:-1], bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)])


def delta_encode(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each whole number less the one before it, or as it is where one of the non-empty pieces ``starts``."""
    steps = np.diff(values, prepend=values[:1])
    steps[starts] = values[starts]
    return steps


def delta_decode(steps: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Undo :func:`to_steps` in place."""
    steps[starts[1:]] -= np.add.reduceat(steps, starts, dtype=steps.dtype)[:-1]
    return np.cumsum(steps, dtype=steps.dtype, out=steps)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed by the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists, end to end."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list, none of which is null."""
    return pc.list_value_length(lists).to_numpy().astype(int)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Values cut into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Numbers cut into consecutive binary values that hold so many each."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        "binary"
    )


def from_bytes(
    column: pa.Array | pa.ChunkedArray, kind: type = np.float64
) -> np.ndarray:
    """The numbers in all binary values, none of which is null, end to end. They are copied only once."""
    pieces = []
    for chunk in filter(
        len, column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    ):
        _, offsets, data = chunk.buffers()
        width = np.int64 if pa.types.is_large_binary(chunk.type) else np.int32
        bounds = np.frombuffer(offsets, width, chunk.offset + len(chunk) + 1)
        pieces.append(memoryview(data or b"")[bounds[chunk.offset] : bounds[-1]])
    return np.frombuffer(b"".join(pieces), kind)


def columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists, one per matrix row."""
    return np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)


def to_table(names: list[str], parts: Iterable[tuple]) -> pa.Table:
    """Stack parts, each a tuple of equally long arrays or of single values to repeat."""
    filled = [np.broadcast_arrays(*part) for part in parts]
    return pa.table(dict(zip(names, map(np.concatenate, zip(*filled)))))
