"""Near-duplicate detection using 64-bit SimHash fingerprints and an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index maps each byte
value and position to a posting list of fingerprints. Pairs that share at least that many posting lists become
candidates and are verified by exact Hamming distance.

Single-byte posting lists would grow with the corpus, so the index is partitioned into *buckets* whose members already
match in some positions. A pair lands in the bucket for its first matching positions, and only the later positions need
counting. An oversized bucket is split on one more position, which spreads out large clusters without losing any edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelwise.functions.arrays import (
    columns,
    lengths_to_offsets,
    expand_ranges,
    iter_run_slices,
)
from reelwise.functions.scores import hash_bucket
from reelwise.llm.corpus import row_struct, row_key, text_or_empty
from reelwise.llm.text_batches import (
    hash_strings,
    map_keyed_batches,
    split_words,
    rebatch_by_text_size,
)
from reelwise.operators.components import find_component_roots, find_local_roots
from reelwise.operators.joins import salted_join, union_by_name
from reelwise.operators.tiles import repartition_by_tile
from reelwise.session import task_slots
from reelwise.sources.files import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# A bucket is keyed on at least MIN_POSITIONS byte positions. Buckets with more than CELL_SIZE fingerprints are split
# until they are keyed on all ``8 - d`` positions, at which point they hold at most ``256^d``.
MIN_POSITIONS = 2
CELL_SIZE = 1024

# Target number of index entries per task, and of byte matches counted per batch.
ENTRIES_PER_TASK = 250_000
TALLIES_AT_ONCE = 1 << 20

_BYTES = 8


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, the bitwise strict majority of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle, and a null text or
    one with no words has fingerprint 0.
    """
    return _compute_keyed_fingerprints(docs, shingle_words).select(
        "key.doc_id", "fingerprint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other; long texts are not truncated. Every row gets a result, including
    duplicates and rows with a null id. A component with only null ids has a null ``component_id``. Other columns are
    ignored; empty input returns no rows.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return salted_join(fingerprints, clusters, "fingerprint").selectExpr(
        "key.doc_id", "fingerprint", "leader.key.doc_id AS component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` cluster, the one with the smallest id, with all columns."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = clusters.filter("fingerprint = leader.fingerprint").select(
        "leader.key"
    )
    # Cast to the exact type of the materialized keys so the join reuses the shuffle from dropDuplicates.
    key = row_key().cast(canonical_keys.schema["key"].dataType).alias("key")
    return (
        docs.select(key, row_struct())
        .dropDuplicates(["key"])
        .join(canonical_keys, "key")
        .select("row.*")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same connected components as all pairs within ``max_distance``.

    The input must be materialized and contain distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError("Bytes can only vouch for distances from 0 to 7")
    n_fingerprints = fingerprints.count()
    min_matches = _BYTES - max_distance
    entries = fingerprints.selectExpr("fingerprint", "0L AS mask", "0L AS fixed")
    masks = {0}
    finalized_entries = []
    n_entries = 0
    for depth in range(min_matches):
        # Split without counting when buckets would be oversized even with uniformly distributed fingerprints.
        if depth >= MIN_POSITIONS and 2 * n_fingerprints <= CELL_SIZE * 256**depth:
            entries = materialize(entries)
            n_entries += entries.count()
            oversized = materialize(
                entries.groupBy("mask", "fixed")
                .count()
                .filter(f"count > {CELL_SIZE}")
                .drop("count")
            )
            if oversized.isEmpty():
                break
            finalized_entries.append(
                salted_join(entries, oversized, oversized.columns, "left_anti")
            )
            entries = salted_join(entries, oversized, oversized.columns, "left_semi")
        entries, masks = _split_buckets(entries, masks, depth + max_distance)
    else:
        entries = materialize(entries)
        n_entries += entries.count()

    n_tiles = max(
        math.ceil(n_entries / ENTRIES_PER_TASK), task_slots(fingerprints.sparkSession)
    )
    tiles = repartition_by_tile(
        union_by_name([*finalized_entries, entries]).withColumn(
            "_tile", hash_bucket(n_tiles, "mask", "fixed")
        ),
        n_tiles,
    )
    return tiles.groupBy("_tile").applyInArrow(
        lambda buckets: _find_bucket_edges(buckets, max_distance), "a long, b long"
    )


def _compute_keyed_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    return map_keyed_batches(
        texts, partial(_fingerprint_texts, shingle_words), "fingerprint long"
    )


def _fingerprint_texts(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, n_words = split_words(batch["text"])
        widths = np.minimum(n_words, shingle_words)
        n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
        doc_indices, starts = expand_ranges(
            lengths_to_offsets(n_words)[:-1], n_shingles
        )
        shingles = pa.LargeListArray.from_arrays(
            lengths_to_offsets(widths[doc_indices]),
            words.take(expand_ranges(starts, widths[doc_indices])[1]),
        )
        hashes = hash_strings(pc.binary_join(shingles, pa.scalar(b" ", words.type)))

        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, _BYTES), axis=1)
        bit_counts = np.array(
            [
                doc_bits.sum(axis=0, dtype=np.uint32)
                for doc_bits in np.split(bits, np.cumsum(n_shingles)[:-1])
            ]
        )
        fingerprints = (
            np.packbits(bit_counts > n_shingles[:, None] // 2, axis=1)
            .view(np.int64)
            .ravel()
        )
        yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the canonical row (``leader``) of each distinct fingerprint's cluster."""
    fingerprints = materialize(_compute_keyed_fingerprints(docs, shingle_words))
    canonical_row = expr(
        "min(struct(key.doc_id IS NULL AS is_unnamed, key, fingerprint)) AS leader"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(canonical_row)
    )
    roots = find_component_roots(
        find_fingerprint_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    canonical_by_root = materialize(
        distinct_fingerprints.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("leader").alias("shared"))
    )
    canonical_by_fingerprint = salted_join(roots, canonical_by_root, "root")
    clusters = distinct_fingerprints.join(
        canonical_by_fingerprint, "fingerprint", "left"
    ).selectExpr("fingerprint", "nvl(shared, leader) AS leader")
    return fingerprints, materialize(clusters)


def _split_buckets(
    entries: DataFrame, masks: set[int], last_position: int
) -> tuple[DataFrame, set[int]]:
    """Explode each entry into the child buckets keyed on one more byte position, up to ``last_position``.

    That is the last position at which a near-duplicate pair's next match can occur. A bucket is identified by a
    ``mask`` of its positions, counted from the least significant byte, and the byte values there (``fixed``).
    """

    def to_long_literal(mask: int) -> str:
        return f"{mask - (mask >> 63 << 64)}L"

    child_masks = {
        mask: [
            mask | 0xFF << 8 * position
            for position in range(mask.bit_length() // 8, last_position + 1)
        ]
        for mask in sorted(masks)
    }
    cases = " ".join(
        f"WHEN {to_long_literal(mask)} THEN array({', '.join(map(to_long_literal, child_masks[mask]))})"
        for mask in child_masks
    )
    buckets = entries.selectExpr(
        "fingerprint", f"explode(CASE mask {cases} END) AS mask"
    )
    return buckets.selectExpr("*", "fingerprint & mask AS fixed"), set().union(
        *child_masks.values()
    )


def _find_bucket_edges(buckets: pa.Table, max_distance: int) -> pa.Table:
    """Verify the candidate pairs in the given buckets and return a minimal set of edges connecting the matches."""
    fingerprints, masks = columns(buckets, "fingerprint", "mask")
    nodes = roots = fingerprints[:0]
    for left, right in _candidate_pairs(
        fingerprints.view(np.uint64), masks.view(np.uint64), _BYTES - max_distance
    ):
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        nodes, roots = find_local_roots(
            np.r_[nodes, fingerprints[left[is_match]]],
            np.r_[roots, fingerprints[right[is_match]]],
        )
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within a bucket that match in at least ``min_matches`` bytes, including the bucket key."""
    n_entries = len(fingerprints)
    matches_needed = min_matches - np.bitwise_count(masks).astype(int) // 8
    postings = np.empty((_BYTES, n_entries), np.int32)
    candidate_starts, n_candidates = np.zeros((2, n_entries, _BYTES), np.int32)
    for position in range(_BYTES):
        keys = fingerprints & (masks | np.uint64(0xFF << 8 * position))
        # A bucket already keyed on all required positions has a single posting list, at its last position.
        indices = np.flatnonzero(
            masks >> np.uint64(8 * position) == np.where(matches_needed > 0, 0, 0xFF)
        )
        indices = indices[np.lexsort((keys[indices], masks[indices]))]
        list_ids = np.cumsum(
            (keys[indices] != np.roll(keys[indices], 1))
            | (masks[indices] != np.roll(masks[indices], 1))
        )
        next_offsets = np.arange(1, len(indices) + 1)
        postings[position, : len(indices)] = indices
        candidate_starts[indices, position] = position * n_entries + next_offsets
        n_candidates[indices, position] = (
            np.searchsorted(list_ids, list_ids, "right") - next_offsets
        )

    for rows in iter_run_slices(np.cumsum(n_candidates.sum(axis=1)) // TALLIES_AT_ONCE):
        range_indices, posting_offsets = expand_ranges(
            candidate_starts[rows].ravel(), n_candidates[rows].ravel()
        )
        pairs, match_counts = np.unique(
            (rows.start + range_indices // _BYTES) * n_entries
            + postings.flat[posting_offsets],
            return_counts=True,
        )
        yield np.divmod(
            pairs[match_counts >= matches_needed[pairs // n_entries]], n_entries
        )
