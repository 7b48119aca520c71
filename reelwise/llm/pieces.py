"""Sampled SentencePiece encoding and lossless decoding.

Each segmentation of a text is a path through a lattice. A forward pass sums the weights of all paths to each byte,
and a backward pass samples one piece at a time in proportion to those sums, so each full path is sampled with its
exact probability (Kudo, 2018). Random values are derived by hashing the row key and a byte offset, so a row's
segmentation is deterministic across batches, tasks and retries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, struct, xxhash64
from sentencepiece import SentencePieceProcessor

from reelwise.functions.arrays import (
    distinct,
    lengths_to_offsets,
    expand_ranges,
    iter_run_slices,
    splitmix64,
)
from reelwise.llm.text_batches import (
    from_bytes,
    map_keyed_batches,
    rebatch_by_text_size,
    to_bytes,
)

# Exponent applied to path probabilities (inverse temperature): 0 samples uniformly, higher values favour the best path.
SHARPNESS = 0.5

# The forward pass is vectorized across segments up to this length, one byte per step. Longer segments are split into
# chunks of CHUNK_BYTES.
SHORT_STRETCH_BYTES = 1024
CHUNK_BYTES = 128

# Number of chunks whose lattice is in memory at once. Bounds memory even for an arbitrarily long word.
CHUNKS_AT_ONCE = 1024

# Number of input bytes whose lattice is in memory at once, regardless of text length.
LATTICE_BYTES = 1 << 20

_SPACE_MARK = "▁"
_NO_PIECE = -1

# Log-weight of a missing piece. Finite so that sums stay defined inside a multi-byte character, where no path ends.
_IMPOSSIBLE = -1e30

# A path this far below the best log-weight has probability exactly 0 in float32. Clipping here avoids slow underflow.
_NEGLIGIBLE = -200.0


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, stored as byte strings.

    A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so their probabilities are
    derived from Zipf's law. Texts are not normalised, since normalisation is lossy.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"Lossless encoding needs a model with byte fallback: {path}"
            )
        self.prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_bytes = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in normal_ids
        }
        fallback_bytes = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [piece_bytes.get(n) or fallback_bytes.get(n, b"") for n in ids],
            pa.large_binary(),
        )

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[normal_ids] = scores
        self.longest_piece = max(map(len, piece_bytes.values()))
        self._index(piece_bytes)

    def _index(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the trie (edge ``steps[n]`` leads to node ``n + 1``) and the table of byte pairs inside pieces."""
        nodes, terminals = {}, {}
        self.inner_pairs = np.zeros((256, 256), bool)
        self.inner_pairs[:, 0x80:0xC0] = True
        for piece_id, surface in piece_bytes.items():
            node = 0
            for i, byte in enumerate(surface):
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
                if i:
                    self.inner_pairs[surface[i - 1], byte] = True
            terminals[node] = piece_id
        self.steps = pd.Index(np.fromiter(nodes, np.int64))
        self.piece_at_node = np.full(len(nodes) + 1, _NO_PIECE, np.int32)
        self.piece_at_node[list(terminals)] = list(terminals.values())

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping control pieces and null or unknown ids."""
        flat_ids = ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        data, offsets = to_bytes(
            self.surfaces.take(pc.if_else(in_vocabulary, flat_ids, None)).fill_null(b"")
        )
        joined = from_bytes(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        stripped = pc.binary_replace_slice(joined, 0, len(self.prefix), b"")
        return pc.if_else(
            ids.is_valid(),
            pc.if_else(pc.starts_with(joined, self.prefix), stripped, joined),
            None,
        )


def encode(
    docs: DataFrame,
    model_path: str,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 42,
    sharpness: float = SHARPNESS,
) -> DataFrame:
    """Sample a segmentation for each row, returning ``keys``, ``piece_ids``, ``n_pieces`` and a ``lossless`` flag.

    ``lossless`` is true if the ids decode back to the text. The sample depends only on the text, ``keys`` and ``seed``;
    use a different seed for each epoch. Equally likely paths are sampled equally often. A null text yields null ids and
    an empty text an empty list, both with 0 pieces. Long texts are not truncated. Null keys are hashed into the seed
    like any other value, and duplicate rows get the same ids. Other columns are ignored, and empty input returns an
    empty result. No shuffle is required.
    """
    texts = docs.select(
        struct(*keys).alias("key"),
        xxhash64(lit(seed), *keys).alias("seed"),
        col("text").cast("string"),
    )
    encode_fn = partial(_encode_batches, Vocabulary(model_path), sharpness)
    encoded = map_keyed_batches(
        texts, encode_fn, "piece_ids array<int>, n_pieces long, lossless boolean"
    )
    return encoded.select("key.*", *encoded.columns[1:])


def decode(
    encoded: DataFrame, model_path: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``keys`` and ``text``. Accepts ids from any encoder for this model.

    A null list yields a null text. Control, null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. Duplicate rows, other columns and empty input are handled as in :func:`encode`.
    """
    id_lists = encoded.select(
        struct(*keys).alias("key"), col("piece_ids").cast("array<int>")
    )
    decoded = map_keyed_batches(
        id_lists, partial(_decode_batches, Vocabulary(model_path)), "bytes binary"
    )
    return decoded.select(
        "key.*", make_valid_utf8(col("bytes").cast("string")).alias("text")
    )


def _match_pieces(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Find all vocabulary matches in the strings delimited by ``offsets``.

    Entry ``[n - 1, end]`` of the result is the id of the ``n``-byte piece ending at offset ``end`` (exclusive).
    """
    size = len(data)
    is_last = np.zeros(size, bool)
    is_last[offsets[1:] - 1] = True
    pieces = []
    positions = np.arange(size)
    nodes = np.zeros(size, int)
    while len(positions) or len(pieces) < 4:
        nodes = vocabulary.steps.get_indexer(nodes << 8 | data[positions]) + 1
        pieces.append(np.full(size + 1, _NO_PIECE, np.int32))
        pieces[-1][positions + 1] = vocabulary.piece_at_node[nodes]
        is_active = (nodes > 0) & ~is_last[positions]
        positions = positions[is_active] + 1
        nodes = nodes[is_active]
    pieces = np.array(pieces)

    # Use byte fallback for out-of-vocabulary characters.
    char_offsets = np.flatnonzero(
        np.r_[(data & 0xC0 != 0x80) | np.roll(is_last, 1), True]
    )
    widths = np.diff(char_offsets)
    is_unknown = (widths > 4) | (
        pieces[np.minimum(widths, 4) - 1, char_offsets[1:]] == _NO_PIECE
    )
    unknown_idx = np.flatnonzero(np.repeat(is_unknown, widths))
    pieces[0, unknown_idx + 1] = vocabulary.byte_ids[data[unknown_idx]]
    return pieces


class _Lattice:
    """Segmentation lattices for a batch of byte strings, with the forward pass precomputed.

    ``pieces[n - 1, end]`` is the ``n``-byte piece ending at offset ``end`` (exclusive). ``chances[n - 1, end]`` is the
    cumulative probability that the last piece of a path to ``end`` has at most ``n`` bytes.
    """

    def __init__(self, strings: pa.Array, vocabulary: Vocabulary, sharpness: float):
        self.data, self.offsets = to_bytes(strings)
        self.pieces = _match_pieces(self.data, self.offsets, vocabulary)
        self.chances = self._forward(
            np.append(sharpness * vocabulary.log_probabilities, _IMPOSSIBLE)
        )

    def draw(
        self, ends: np.ndarray, uniform: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample the last piece of a path to each offset in ``ends``, returning the piece lengths and ids."""
        lengths = np.ones(len(ends), int)
        pending = np.arange(len(ends))
        for cdf in self.chances:
            pending = pending[cdf[ends[pending]] <= uniform[pending]]
            if not len(pending):
                break
            lengths[pending] += 1
        return lengths, self.pieces[lengths - 1, ends]

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        cdf = np.ones(self.pieces.shape, np.float32)
        # Sort longest first, so the strings still active at each depth are the leading columns of the earlier sums.
        lengths = np.diff(self.offsets)
        starts = self.offsets[np.argsort(-lengths, kind="stable")]
        recent_sums = deque([np.zeros(len(starts))], len(self.pieces))
        for depth, n_active in enumerate(
            len(starts) - np.cumsum(np.bincount(lengths))[:-1], start=1
        ):
            ends = starts[:n_active] + depth
            path_scores = log_weights.take(
                self.pieces[: len(recent_sums)].take(ends, axis=1)
            )
            path_scores += [log_sums[:n_active] for log_sums in recent_sums]
            sums, log_total = _running_sums(path_scores)
            recent_sums.appendleft(log_total)
            for row, partial_sum in zip(cdf, sums[:-1]):
                row[ends] = partial_sum / sums[-1]
        return cdf


def _running_sums(log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled cumulative sums of ``exp(log_weights)`` and the log-sum-exp, both along the first axis."""
    max_log_weight = log_weights.max(axis=0)
    sums = np.exp(np.maximum(log_weights - max_log_weight, _NEGLIGIBLE))
    for previous, current in pairwise(sums):
        current += previous
    return sums, max_log_weight + np.log(sums[-1])


def _chunk_initial_sums(
    weights: np.ndarray, is_first: np.ndarray, carry: np.ndarray
) -> np.ndarray:
    """Compute the forward log-sums preceding each consecutive chunk, most recent position first.

    ``carry`` holds the sums preceding the first chunk. ``weights[depth, n - 1, chunk]`` is the log-weight of the
    ``n``-byte piece ending at that position. A chunk's final sums are linear in its initial sums, so the transfer
    matrices of all chunks are computed in one vectorized pass, leaving one small matrix-vector product per chunk.
    """
    _, max_piece_len, n_chunks = weights.shape
    identity = np.where(np.eye(max_piece_len, dtype=bool), 0, _IMPOSSIBLE)
    transfers = np.repeat(identity[:, :, None], n_chunks, axis=2)
    for step_weights in weights:
        active = np.flatnonzero(
            (step_weights > _IMPOSSIBLE).any(axis=1) | (np.arange(max_piece_len) == 0)
        )
        transfers = np.concatenate(
            [
                _running_sums(step_weights[active, None] + transfers[active])[1][None],
                transfers[:-1],
            ]
        )
    initial_sums = np.empty((max_piece_len, n_chunks))
    for chunk, transfer in enumerate(transfers.T):
        initial_sums[:, chunk] = identity[0] if is_first[chunk] else carry
        carry = np.logaddexp.reduce(transfer + initial_sums[:, chunk, None])
    return initial_sums


def _segment_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return offsets that no piece can span. The segments between them are independent; duplicates share a lattice."""
    is_boundary = np.r_[True, ~vocabulary.inner_pairs[data[:-1], data[1:]], True]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _hash_to_uniform(numbers: np.ndarray) -> np.ndarray:
    return (splitmix64(numbers.view(np.uint64)) >> 11) * 2.0**-53


def _sample_long_segments(
    segments: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, sharpness: float
) -> np.ndarray:
    """Sample a path through each long segment's full lattice, returning the piece ending at each byte or ``_NO_PIECE``.

    A candidate piece is sampled at every byte, then backtracking from the segment's end keeps those on the path.
    """
    data, offsets = to_bytes(segments)
    segment_idx, chunk_idx = expand_ranges(
        np.zeros(len(seeds), int), -(-np.diff(offsets) // CHUNK_BYTES)
    )
    starts = offsets[segment_idx] + chunk_idx * CHUNK_BYTES
    log_weights = np.append(sharpness * vocabulary.log_probabilities, _IMPOSSIBLE)
    log_sums, lengths, ids = (
        np.zeros(len(data) + 1, dtype) for dtype in (float, np.int16, np.int32)
    )
    # The margin covers any piece or character that crosses the boundary of a block of chunks.
    margin = max(vocabulary.longest_piece, 4)
    # Split each segment at the same points regardless of preceding data, so floating-point rounding is reproducible.
    for block in iter_run_slices(
        (starts - chunk_idx % CHUNKS_AT_ONCE * CHUNK_BYTES)
        // (CHUNKS_AT_ONCE * CHUNK_BYTES)
    ):
        ends = starts[block] + np.arange(1, CHUNK_BYTES + 1)[:, None]
        segment_ends = offsets[segment_idx[block] + 1]
        lo = max(starts[block.start] - margin, 0)
        hi = min(ends[-1, -1] + margin, len(data))
        pieces = _match_pieces(
            data[lo:hi], distinct(offsets.clip(lo, hi)) - lo, vocabulary
        )
        pieces = pieces[:, np.minimum(ends, segment_ends) - lo].swapaxes(0, 1)
        weights = log_weights[pieces]
        uniforms = _hash_to_uniform((seeds - offsets[:-1])[segment_idx[block]] + ends)
        carry = log_sums.take(
            starts[block.start] - np.arange(pieces.shape[1]), mode="clip"
        )
        recent_sums = _chunk_initial_sums(weights, chunk_idx[block] == 0, carry)
        for end, candidates, step_weights, uniform in zip(
            ends, pieces, weights, uniforms
        ):
            sums, log_total = _running_sums(step_weights + recent_sums)
            recent_sums = np.vstack([log_total, recent_sums[:-1]])
            active = np.flatnonzero(end <= segment_ends)
            length_idx = ((sums[:-1] / sums[-1]).astype(np.float32) <= uniform).sum(
                axis=0
            )[active]
            pos = end[active]
            log_sums[pos], lengths[pos], ids[pos] = (
                log_total[active],
                length_idx + 1,
                candidates[length_idx, active],
            )

    is_on_path = bytearray(len(ids))
    lengths_view = memoryview(lengths)
    end = len(data)
    while end:
        is_on_path[end] = True
        end -= lengths_view[end]
    return np.where(np.frombuffer(is_on_path, bool), ids, _NO_PIECE)[1:]


def _sample_segmentations(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, sharpness: float
) -> pa.ListArray:
    prefixed = pc.if_else(
        pc.equal(texts, b""),
        texts,
        pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix),
    )
    data, offsets = to_bytes(prefixed.fill_null(b""))
    piece_ending_at = np.full(len(data) + 1, _NO_PIECE, np.int32)
    segment_offsets = _segment_offsets(data, offsets, vocabulary)
    for block in (
        iter_run_slices(segment_offsets[:-1] // LATTICE_BYTES) if len(data) else ()
    ):
        bounds = segment_offsets[block.start : block.stop + 1]
        sizes = np.diff(bounds)
        row_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        segment_seeds = seeds[row_idx] + (bounds[:-1] - offsets[row_idx])
        is_short = sizes <= SHORT_STRETCH_BYTES
        if not is_short.all():
            ids = _sample_long_segments(
                from_bytes(data, bounds).filter(~is_short),
                segment_seeds[~is_short],
                vocabulary,
                sharpness,
            )
            piece_ending_at[bounds[0] + 1 : bounds[-1] + 1][
                np.repeat(~is_short, sizes)
            ] = ids
        if not is_short.any():
            continue
        segments = from_bytes(data, bounds).filter(is_short).dictionary_encode()
        lattice = _Lattice(segments.dictionary, vocabulary, sharpness)
        # One cursor column per segment: data offset, lattice offset, RNG counter and remaining bytes.
        ends = lattice.offsets[segments.indices.to_numpy() + 1]
        cursors = np.array(
            [
                bounds[1:][is_short],
                ends,
                (segment_seeds + sizes)[is_short],
                sizes[is_short],
            ]
        )
        while cursors.size:
            lengths, ids = lattice.draw(cursors[1], _hash_to_uniform(cursors[2]))
            piece_ending_at[cursors[0]] = ids
            cursors -= lengths
            cursors = cursors.compress(cursors[3] > 0, axis=1)
    ends = np.flatnonzero(piece_ending_at != _NO_PIECE)
    piece_offsets = np.searchsorted(ends, offsets, "right")
    return pa.ListArray.from_arrays(
        piece_offsets, piece_ending_at[ends], mask=texts.is_null()
    )


def _encode_batches(
    vocabulary: Vocabulary, sharpness: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts = batch["text"].cast(pa.large_binary())
        ids = _sample_segmentations(
            texts, batch["seed"].to_numpy(), vocabulary, sharpness
        )
        n_pieces = ids.value_lengths().fill_null(0).cast(pa.int64())
        lossless = pc.equal(vocabulary.spell(ids), texts).fill_null(True)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "piece_ids": ids,
                "n_pieces": n_pieces,
                "lossless": lossless,
            }
        )


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"key": batch["key"], "bytes": vocabulary.spell(batch["piece_ids"])}
        )
