"""A log-frequency Bloom filter: approximate counts of hashed events in a few bits each (Talbot and Osborne, 2007).

An event whose count quantises to level ``q`` is inserted as ``(event, 1)`` to ``(event, q)``. A lookup probes
successive levels until one is absent. It may overestimate, with a probability that decays exponentially with the
error, but never underestimates.

The filter is sharded, and the shard count scales with the number of events so that a single task can build each shard.
An event's *address* is its shard id followed by a 32-bit tag.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from reelwise.functions.arrays import (
    iter_batches,
    lengths_to_offsets,
    run_starts,
    iter_run_slices,
    splitmix64,
)
from reelwise.llm.text_batches import from_bytes, to_bytes
from reelwise.operators.joins import union_by_name
from reelwise.operators.tiles import repartition_by_tile

# Target number of events per shard, including duplicates, and number of events a task pre-aggregates before emitting.
EVENTS_PER_SHARD = 2_000_000
EVENTS_AT_ONCE = 4_000_000

# Each insertion sets this many bits in one 64-bit word. At this density the false positive rate is about 1%.
BITS_SET = 5
BITS_PER_INSERTION = 12

# Probe batch size, chosen to fit in the CPU cache.
PROBES_AT_ONCE = 1 << 15

# A filter is collected and broadcast in parts of about this size, since collecting holds several copies in memory.
BYTES_PER_PART = 8 << 20

# Event counts are packed for at most 2 ** DESTINATION_BITS destinations, so that each row holds many events. With more
# shards than that, messages are routed through intermediate shard groups.
DESTINATION_BITS = 12

# Most events occur only once per task, so their count is omitted. Tags are wide enough to distinguish a group's shards.
PARCELS = "_tile int, singles binary, repeats binary, counts binary"
PROBES = "asker int, shard int, tags binary"

_MARKER = b"log-frequency filter:"


@dataclass(frozen=True)
class Quantiser:
    """Logarithmic count quantiser. Level 0 is below ``min_count``; each further level covers counts ``base`` times as large."""

    min_count: int = 1
    base: int = 2

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.base < 2:
            raise ValueError(
                "Quantising needs a min_count of at least 1 and a base of at least 2"
            )

    def _lowest_counts(self) -> np.ndarray:
        return self.min_count * float(self.base) ** np.arange(64)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._lowest_counts(), counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        return np.r_[0, ((self.base + 1) * self._lowest_counts() - 1) / 2][levels]


def addresses(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map unsigned event hashes to addresses."""
    return (hashes % np.uint64(n_shards << 32)).view(np.int64)


def build_count_messages(
    events: Iterable[np.ndarray], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Count a task's addresses and pack them into one ``PARCELS`` row per destination."""
    for chunk in _coalesce_arrays(events):
        yield _pack_messages(
            *np.unique(chunk, return_counts=True), _group_bits_per_hop(n_shards)[0]
        )


def build_shards(messages: DataFrame, n_shards: int, quantiser: Quantiser) -> DataFrame:
    """Build ``(shard, bits)`` rows from the :func:`build_count_messages` output of all tasks. Empty shards are omitted."""

    def build_shard(
        key: tuple[pa.Scalar, ...], received: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tag_counts = np.empty((2, 0), np.int64)
        for chunk in _coalesce_arrays(_unpack_messages(batch, 0) for batch in received):
            tag_counts = _sum_by_address(np.hstack([tag_counts, chunk]))
        bits = _build_bloom_filter(
            tag_counts[0].astype(np.uint32), quantiser.levels(tag_counts[1])
        ).tobytes()
        yield pa.record_batch(
            {"shard": pa.array([key[0].as_py()], pa.int32()), "bits": [bits]}
        )

    for group_bits in _group_bits_per_hop(n_shards)[:-1]:
        messages = (
            messages.hint("rebalance", "_tile")
            .sortWithinPartitions("_tile")
            .mapInArrow(partial(_relay_messages, group_bits), PARCELS)
        )
    return (
        repartition_by_tile(messages, n_shards)
        .groupBy("_tile")
        .applyInArrow(build_shard, "shard int, bits binary")
    )


def probe_levels(
    words: np.ndarray, offsets: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return each address's level, its number of consecutive probe hits. ``offsets`` delimits the shards in ``words``."""
    levels = np.zeros(len(wanted), np.int8)
    shard_sizes = np.diff(offsets).astype(np.uint64)
    for active in iter_batches(
        np.flatnonzero(shard_sizes[wanted >> 32]), PROBES_AT_ONCE
    ):
        for level in range(1, 65):
            shards = wanted[active] >> 32
            word_indices, masks = _bloom_positions(
                wanted[active].astype(np.uint32), level, shard_sizes[shards]
            )
            active = active[words[offsets[shards] + word_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
    return levels


def build_probe_messages(asker: int, wanted: np.ndarray) -> pa.Table:
    """Pack sorted addresses into one ``PROBES`` row per shard, using four bytes per address."""
    shards, bounds = _shard_bounds(wanted)
    return pa.table(
        {
            "asker": np.full_like(shards, asker),
            "shard": shards,
            "tags": _pack_binary(wanted, bounds),
        }
    )


def lookup_probes(probes: DataFrame, shards: DataFrame, n_shards: int) -> DataFrame:
    """Return ``(asker, shard, levels)`` for each :func:`build_probe_messages` row, with one byte per tag in tag order.

    A task holds one shard in memory at a time and streams that shard's probe messages, regardless of their number.
    """
    combined = repartition_by_tile(
        union_by_name([shards, probes]).withColumn("_tile", col("shard")), n_shards
    ).drop("_tile")
    bits_first = combined.sortWithinPartitions("shard", isnull("bits"))
    return bits_first.mapInArrow(
        _lookup_probe_batches, "asker int, shard int, levels binary"
    )


def collect_response_levels(responses: pa.Table) -> np.ndarray:
    """Concatenate the levels from all responses to one requester, in the order of the requested addresses."""
    return to_bytes(responses.sort_by("shard")["levels"].combine_chunks())[0].view(
        np.int8
    )


@dataclass(frozen=True)
class FilterPart:
    """The broadcast ``bits`` of consecutive shards starting at ``first_shard``, delimited by the word ``offsets``."""

    first_shard: int
    offsets: np.ndarray
    bits: Broadcast

    def levels(self, wanted: np.ndarray) -> np.ndarray:
        """Look up the levels of addresses that belong to this part's shards."""
        return probe_levels(self.words, self.offsets, wanted - (self.first_shard << 32))

    @cached_property
    def words(self) -> np.ndarray:
        """Return the filter words, memory-mapping the executor's broadcast file so workers don't each unpickle a copy."""
        # The file is not available when local storage is encrypted.
        if path := getattr(self.bits, "_path", None):
            with open(path, "rb") as file:
                data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            data = self.bits.value
        return np.frombuffer(
            data, np.uint64, self.offsets[-1], data.find(_MARKER) + len(_MARKER)
        )


def broadcast_parts(shards: DataFrame, n_shards: int, n_bytes: int) -> list[FilterPart]:
    """Broadcast a filter of ``n_bytes`` in parts. The caller must check that it fits in memory and destroy the broadcasts."""
    parts = []
    shards_per_part = max(n_shards * BYTES_PER_PART // max(n_bytes, 1), 1)
    for shard_ids in iter_batches(range(n_shards), shards_per_part):
        bits_by_shard = dict(
            shards.filter(col("shard").between(shard_ids[0], shard_ids[-1])).collect()
        )
        bits = [bits_by_shard.get(shard, b"") for shard in shard_ids]
        broadcast_bits = shards.sparkSession.sparkContext.broadcast(
            b"".join([_MARKER, *bits])
        )
        parts.append(
            FilterPart(
                shard_ids[0],
                lengths_to_offsets([len(shard_bits) // 8 for shard_bits in bits]),
                broadcast_bits,
            )
        )
    return parts


def probe_parts(parts: list[FilterPart], wanted: np.ndarray) -> np.ndarray:
    """Look up the levels of sorted addresses in the parts returned by :func:`broadcast_parts`."""
    chunks = np.split(
        wanted, np.searchsorted(wanted, [part.first_shard << 32 for part in parts[1:]])
    )
    return np.concatenate([part.levels(chunk) for part, chunk in zip(parts, chunks)])


def _bloom_positions(
    tags: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(tags | np.uint64(level << 32))
    masks = np.zeros(len(tags), np.uint64)
    for i in range(BITS_SET):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def _build_bloom_filter(tags: np.ndarray, levels: np.ndarray) -> np.ndarray:
    words = np.zeros(levels.sum() * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        tags = tags[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_bloom_positions(tags, level, len(words)))
    return words


def _shard_bounds(sorted_addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids in sorted addresses, and their start offsets followed by the final end offset."""
    shards = (sorted_addresses >> 32).astype(np.int32)
    bounds = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    return shards[bounds[:-1]], bounds


def _pack_binary(
    values: np.ndarray, bounds: np.ndarray, number: type = np.uint32
) -> pa.Array:
    return from_bytes(values.astype(number), number().itemsize * bounds).cast(
        pa.binary()
    )


def _group_bits_per_hop(n_shards: int) -> list[int]:
    """Return, per routing hop, the number of low shard id bits that vary within a destination. The last hop has none."""
    first_hop_bits = max((n_shards - 1).bit_length() - DESTINATION_BITS, 0)
    return [*range(first_hop_bits, 0, -DESTINATION_BITS), 0]


def _tag_type(group_bits: int) -> type:
    return np.int64 if group_bits else np.uint32


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into chunks of about ``EVENTS_AT_ONCE`` values."""
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(buffered.size for buffered in buffer) >= EVENTS_AT_ONCE:
            chunk, buffer = np.hstack(buffer), []
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def _sum_by_address(address_counts: np.ndarray) -> np.ndarray:
    """Sum counts by address, returning a row of sorted, distinct addresses and a row of counts."""
    sorted_addresses, counts = address_counts[
        :, np.argsort(address_counts[0], kind="stable")
    ]
    starts = run_starts(sorted_addresses)
    return np.array([sorted_addresses[starts], np.add.reduceat(counts, starts)])


def _pack_messages(
    sorted_addresses: np.ndarray, counts: np.ndarray, group_bits: int
) -> pa.RecordBatch:
    destinations, bounds = _shard_bounds(sorted_addresses >> group_bits)
    is_repeat = counts > 1
    tag_type = _tag_type(group_bits)
    repeat_bounds = lengths_to_offsets(is_repeat)[bounds]
    return pa.record_batch(
        {
            "_tile": destinations,
            "singles": _pack_binary(
                sorted_addresses[~is_repeat], bounds - repeat_bounds, tag_type
            ),
            "repeats": _pack_binary(
                sorted_addresses[is_repeat], repeat_bounds, tag_type
            ),
            "counts": _pack_binary(counts[is_repeat], repeat_bounds, np.int64),
        }
    )


def _unpack_messages(received: pa.RecordBatch, group_bits: int) -> np.ndarray:
    """Unpack messages into a row of addresses and a row of counts. On the last hop, addresses contain only the tag."""
    singles, repeats = (
        to_bytes(received[name])[0].view(_tag_type(group_bits))
        for name in ("singles", "repeats")
    )
    counts = to_bytes(received["counts"])[0].view(np.int64)
    return np.array(
        [np.r_[singles, repeats], np.r_[np.ones(len(singles), np.int64), counts]]
    )


def _relay_messages(
    group_bits: int, received: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate the count messages for a partition's shard groups and repack them for the next hop."""
    for address_counts in _coalesce_arrays(
        _unpack_messages(batch, group_bits) for batch in received
    ):
        yield _pack_messages(
            *_sum_by_address(address_counts), max(group_bits - DESTINATION_BITS, 0)
        )


def _lookup_probe_batches(
    received: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = words = None
    for shard_batch in (
        batch[rows]
        for batch in received
        if batch.num_rows
        for rows in iter_run_slices(batch["shard"].to_numpy())
    ):
        if shard_batch["shard"][0].as_py() != shard:
            shard = shard_batch["shard"][0].as_py()
            words = np.frombuffer(shard_batch["bits"][0].as_py() or b"", np.uint64)
        probes = shard_batch.drop_columns("bits").drop_null()
        if probes.num_rows:
            tags, offsets = to_bytes(probes["tags"])
            levels = probe_levels(
                words,
                lengths_to_offsets([len(words)]),
                tags.view(np.uint32).astype(np.int64),
            )
            responses = from_bytes(levels, offsets // 4).cast(pa.binary())
            yield probes.select(["asker", "shard"]).append_column("levels", responses)
