"""Best-fit packing of training sequences, without splitting documents that fit in one sequence (Ding et al., 2024).

Pieces are assigned, longest first, to the fullest sequence with enough free space. Pieces of equal length are
interchangeable, as are sequences with equal free space, so the length histogram determines the packing. The plan is
computed from that histogram, and each piece is then mapped to a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reelwise.functions.arrays import lengths_to_offsets, expand_ranges
from reelwise.llm.corpus import row_struct, text_or_empty
from reelwise.llm.encoders import ID_TYPE, broadcast_encoder
from reelwise.llm.text_batches import (
    from_bytes,
    map_keyed_batches,
    rebatch_by_text_size,
    to_bytes,
)
from reelwise.operators.ranking import with_position
from reelwise.sources.files import materialize

SEQUENCE_TOKENS = 2048

# End-of-document token id, appended to every document.
END_ID = 0


class SlotRange(NamedTuple):
    """Slots for ``n_pieces`` pieces of one ``length``, starting at rank ``first_rank`` and sequence ``first_sequence``.

    Each sequence in the range holds ``per_sequence`` contiguous pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``. Pieces are numbered from 0, and all but the first are full. ``ids``
    holds little-endian uint32 values. A null or empty text yields one piece containing only ``end_id``, and long texts
    are not truncated. Duplicate rows and rows with a null id are kept. Other columns are ignored, and empty input
    returns an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    texts = docs.select(struct("doc_id").alias("key"), text_or_empty().alias("text"))
    split_fn = partial(
        _split_batches,
        broadcast_encoder(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    pieces = map_keyed_batches(
        texts, split_fn, "piece int, start long, length long, ids binary"
    )
    return pieces.select("key.doc_id", *pieces.columns[1:])


def plan_slots(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_TOKENS
) -> list[SlotRange]:
    """Compute the best-fit-decreasing packing for a histogram of piece lengths. Ranks and sequence ids are 0-based.

    Each length creates at most three new runs of sequences, and a run's free space at least halves each time it is
    filled. The plan therefore has ``O(capacity * log2(capacity))`` entries, regardless of the number of pieces.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    # Runs of consecutive sequences as (free space, first sequence, number of sequences), sorted by free space.
    plan, open_runs, n_sequences = [], [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        remaining = n_pieces
        while remaining:
            best_fit_idx = bisect_left(open_runs, (length,))
            if best_fit_idx == len(open_runs):
                n_new = -(-remaining // (capacity // length))
                open_runs.append((capacity, n_sequences, n_new))
                n_sequences += n_new
            free_space, run_start, run_size = open_runs.pop(best_fit_idx)
            per_sequence = min(free_space // length, remaining)
            n_filled = min(run_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    n_pieces - remaining,
                    n_filled * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= n_filled * per_sequence
            if n_filled < run_size:
                insort(
                    open_runs, (free_space, run_start + n_filled, run_size - n_filled)
                )
            if per_sequence * length < free_space:
                insort(
                    open_runs, (free_space - per_sequence * length, run_start, n_filled)
                )
    return plan


def place(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and an ``offset`` within that sequence.

    Sequence ids are consecutive from 0. Pieces of equal length are ordered by ``doc_id`` (nulls first) and ``piece``,
    so the result is deterministic. Duplicate rows each get their own slot. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty result.
    """
    # Materialized row ids distinguish duplicate rows and let the ranking run without the token ids.
    numbered = materialize(
        pieces.select(row_struct(), monotonically_increasing_id().alias("number"))
    )
    piece_keys = numbered.select("row.doc_id", "row.piece", "row.length", "number")
    plan = np.array(
        plan_slots(
            dict(piece_keys.groupBy("length").count().head(capacity + 1)), capacity
        ),
        np.int64,
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.reshape(-1, len(SlotRange._fields)).T), SlotRange._fields)
    )

    assignments = (
        with_position(piece_keys, ["doc_id", "piece", "number"], ["length"])
        .join(broadcast(slots), "length")
        .withColumn("slot", expr("position - 1 - first_rank"))
        .filter("slot >= 0 AND slot < n_pieces")
        .selectExpr(
            "number",
            "first_sequence + slot div per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    )
    return numbered.join(assignments, "number").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate placed pieces into one row per ``sequence_id``, with ``token_ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the piece boundaries that attention should not cross. Sequences are not padded.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    key = struct(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
    grouped = (
        placed.groupBy("sequence_id").agg(parts).select(key.alias("key"), "parts.ids")
    )
    return map_keyed_batches(grouped, _concat_token_ids, "token_ids array<int>").select(
        "key.*", "token_ids"
    )


def _split_batches(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        ids, offsets = encoder.value.encoder.encode(batch["text"])
        n_ids = np.diff(offsets) + 1
        n_pieces = -(-n_ids // capacity)
        row_idx, piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = n_ids[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        packed = from_bytes(
            np.insert(ids, offsets[1:], end_id),
            ID_TYPE.itemsize * lengths_to_offsets(lengths),
        )
        spans = {
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
        }
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                **spans,
                "ids": packed.cast(pa.binary()),
            }
        )


def _concat_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, byte_offsets = to_bytes(batch["ids"].flatten())
        offsets = (
            byte_offsets[lengths_to_offsets(batch["ids"].value_lengths().to_numpy())]
            // ID_TYPE.itemsize
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "token_ids": pa.ListArray.from_arrays(offsets, data.view("<i4")),
            }
        )
