"""Tests for SimHash near-duplicate clustering, compared with an all-pairs reference implementation."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelwise.llm import simhash
from tests.llm.corpora import (
    ascii_lower,
    as_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    words,
)
from tests.support import collect_rows, table


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_clusters(fingerprints, edges):
    clusters = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in edges:
        if b not in clusters[a]:
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return clusters


def test_clusters_edge_case_rows_and_near_duplicates(spark, odd_docs):
    original = generate_prose(9, 3000)
    near_duplicates = [(100 + i, f"{original} {' '.join('x' * i)}") for i in range(6)]
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text, *_ in edge_case_rows() + near_duplicates
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    clusters = reference_clusters(fingerprints, pairs_within_distance(fingerprints, 2))
    min_doc_ids = {
        cluster: min(
            {doc_id for doc_id, fingerprint in rows if fingerprint in cluster} - {None},
            default=None,
        )
        for cluster in clusters.values()
    }
    assert max(map(len, min_doc_ids)) > 1

    docs = odd_docs.union(documents(spark, near_duplicates, clashing=True))
    assert as_multiset(simhash.find_near_duplicates(docs)) == as_multiset(
        (doc_id, fingerprint, min_doc_ids[clusters[fingerprint]])
        for doc_id, fingerprint in rows
    )
    deduped = simhash.remove_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes and as_multiset(
        deduped.select("doc_id")
    ) == as_multiset((doc_id,) for doc_id in min_doc_ids.values())


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(2, 4), (2, 10_000), (3, 200), (0, 4)]
)
def test_clusters_match_reference_regardless_of_cell_size(
    spark, monkeypatch, distance, cell_size
):
    monkeypatch.setattr(simhash, "CELL_SIZE", cell_size)
    monkeypatch.setattr(simhash, "TALLIES_AT_ONCE", 5000)
    rng = random.Random(1)

    def flip_random_bits(centre, n_bits):
        return to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )

    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        flip_random_bits(centre, rng.randrange(4))
        for centre in centres
        for _ in range(2)
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randrange(2, 5)) for _ in range(500)
    } | set(range(-20, 20))
    edges = collect_rows(
        simhash.find_fingerprint_edges(
            table(spark, "fingerprint long", zip(fingerprints)), distance
        )
    )
    assert reference_clusters(fingerprints, edges) == reference_clusters(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_candidate_pairs_require_minimum_matching_bytes():
    fingerprints = np.array(
        [
            0x0102030405060708,
            0x01020304050607FF,
            0xFFFF030405060708,
            0x0807060504030201,
        ],
        np.uint64,
    )
    candidates = simhash._candidate_pairs(fingerprints, np.zeros(4, np.uint64), 6)
    assert [pair for left, right in candidates for pair in zip(left, right)] == [
        (0, 1),
        (0, 2),
    ]


def test_empty_table(no_docs):
    assert simhash.find_near_duplicates(no_docs).isEmpty()
