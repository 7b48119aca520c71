"""Tests for sampled SentencePiece encodings: round trips, seeding and sampling distribution."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from reelwise.llm import pieces, text_batches
from reelwise.llm.inputs import PIECE_MODEL, tokenizer_path
from tests.llm.corpora import as_multiset, edge_case_rows
from tests.support import collect_rows, table


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PIECE_MODEL)


def collect_samples(encoded):
    return as_multiset(
        (doc_id, tuple(ids or ())) for doc_id, ids, *_ in encoded.collect()
    )


def test_round_trip_is_lossless_with_our_decoder_and_sentencepiece(odd_docs, path):
    encoded = pieces.encode(odd_docs, path)
    texts = as_multiset(row[:2] for row in edge_case_rows())
    rows = encoded.collect()
    processor = SentencePieceProcessor(model_file=path)
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or ()) for row in rows
    )
    assert as_multiset(pieces.decode(encoded, path)) == texts
    assert (
        as_multiset(
            (doc_id, None if ids is None else processor.decode(ids))
            for doc_id, ids, *_ in rows
        )
        == texts
    )


def test_samples_depend_on_key_and_seed_but_not_on_batching(
    odd_docs, path, monkeypatch
):
    baseline = collect_samples(pieces.encode(odd_docs, path))
    assert collect_samples(pieces.encode(odd_docs, path, seed=1)) != baseline
    monkeypatch.setattr(pieces, "LATTICE_BYTES", 30_000)
    monkeypatch.setattr(text_batches, "BYTES_AT_ONCE", 500)
    assert (
        collect_samples(pieces.encode(odd_docs.repartition(2, "text"), path))
        == baseline
    )


def test_sampled_segmentations_match_exact_distribution(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    vocabulary = pieces.Vocabulary(path)
    n_samples = 40_000

    def enumerate_segmentations(text):
        splits = [
            (processor.piece_to_id(text[:end]), text[end:])
            for end in range(1, len(text) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, suffix in splits
                if piece_id
                for tail in enumerate_segmentations(suffix)
            ]
            if text
            else [()]
        )

    weights = {
        ids: math.exp(0.1 * vocabulary.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations("▁the▁ré")
    }
    docs = spark.range(n_samples).selectExpr("id AS doc_id", "'the ré' AS text")
    sample_counts = Counter(
        tuple(row.piece_ids)
        for row in pieces.encode(docs, path, sharpness=0.1).collect()
    )
    assert len(weights) > 20 and sample_counts.keys() == weights.keys()
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(sample_counts[ids] - expected) < 4.5 * math.sqrt(expected)


def test_long_character_run_has_no_forced_piece_boundaries(path):
    vocabulary = pieces.Vocabulary(path)
    texts = pa.array([b"a" * 2000] * 60, pa.large_binary())
    lengths = [len(surface) for surface in vocabulary.surfaces.to_pylist()]
    samples = pieces._sample_segmentations(
        texts, np.arange(len(texts)) << 32, vocabulary, pieces.SHARPNESS
    ).to_pylist()
    boundaries = [
        set(accumulate(lengths[piece_id] for piece_id in ids)) for ids in samples
    ]
    # Nearly every segmentation starts with the common word "a", so only check the offsets after it.
    assert set.intersection(*boundaries).isdisjoint(
        range(len(vocabulary.prefix) + 2, 2000)
    )


@pytest.mark.parametrize("chunk_bytes", [3, 100, 10_000])
def test_chunked_sampling_matches_single_lattice(path, monkeypatch, chunk_bytes):
    # Synthetic texts with very long words.
    raw_texts = [
        "a" * 1499,
        "x " + "=" * 1200 + " y",
        "thé" * 400,
        "ст" * 400,
        " " * 1100,
        "🎬映画\x00 ré",
        "",
        None,
    ]
    texts = pa.array(raw_texts).cast(pa.large_binary())
    vocabulary = pieces.Vocabulary(path)
    monkeypatch.setattr(pieces, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(pieces, "CHUNKS_AT_ONCE", 7)

    def sample(short_stretch_bytes):
        monkeypatch.setattr(pieces, "SHORT_STRETCH_BYTES", short_stretch_bytes)
        return pieces._sample_segmentations(
            texts, np.arange(len(texts)) << 32, vocabulary, pieces.SHARPNESS
        )

    assert sample(0) == sample(1024) == sample(10_000)


def test_decode_skips_control_and_invalid_ids(spark, path):
    ids = SentencePieceProcessor(model_file=path).encode(
        "plain 🎬", add_bos=True, add_eos=True
    )
    rows = enumerate([[*ids, None, -1, 10**6], [3 + 0xFF], [], None])
    encoded = table(spark, "doc_id long, piece_ids array<int>", rows)
    assert sorted(collect_rows(pieces.decode(encoded, path))) == [
        (0, "plain 🎬"),
        (1, "�"),
        (2, ""),
        (3, None),
    ]


def test_empty_table(no_docs, path):
    assert pieces.decode(pieces.encode(no_docs, path), path).isEmpty()
