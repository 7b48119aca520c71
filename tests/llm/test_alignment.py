"""Test tokenizer alignment against a reference implementation that encodes whole texts and iterates over tokens."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwise.llm import alignment, queries, text_batches, token_groups
from reelwise.llm.alignment import TokenizerAligner, PairCounts
from reelwise.llm.inputs import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from reelwise.llm.perfect_hash import ABSENT, PerfectHash
from tests.llm.corpora import as_multiset, documents, edge_case_rows, generate_prose
from tests.support import assert_rows_equal, record_calls


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenizerAligner.of(
        spark, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def groups_of():
    tokenizer_a = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))

    def piece_bytes(piece_id):
        piece = tokenizer_b.id_to_piece(piece_id)
        return (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def reference_groups(text):
        """Return ``(start, end, a_ids, b_ids)`` for each aligned token group."""
        b_ids = tokenizer_b.encode(text or "")
        if b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        # A byte-level token has one character per byte.
        a_by_end = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
        b_by_end = dict(
            zip(accumulate(len(piece_bytes(piece_id)) for piece_id in b_ids), b_ids)
        )
        boundaries = [0, *sorted(a_by_end.keys() & b_by_end.keys())]
        return [
            (
                start,
                end,
                *(
                    tuple(
                        side[offset]
                        for offset in range(start + 1, end + 1)
                        if offset in side
                    )
                    for side in (a_by_end, b_by_end)
                ),
            )
            for start, end in zip(boundaries, boundaries[1:])
        ]

    return reference_groups


def alignment_links(groups):
    links = Counter()
    for _, _, a_ids, b_ids in groups:
        for (a_id, n_a), (b_id, n_b) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += n_a * n_b
    return links


def counts_of(groups_of, rows):
    """Return the document frequency of each token pair, and the maximum frequency for each ``a_id``."""
    counts = Counter(
        pair for _, text, *_ in rows for pair in alignment_links(groups_of(text))
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return counts, max_counts


def reference_alignment_metrics(groups_of, rows, counts, max_counts):
    for doc_id, text, *_ in rows:
        groups = groups_of(text)
        links = alignment_links(groups)
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (2, 3)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if 0 < counts[pair] == max_counts[pair[0]]
            ),
            sum(n * counts[pair] for pair, n in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group[2:])
                for group in groups
            ),
        )


def test_query_matches_reference_on_edge_cases(spark, odd_corpus_dir, groups_of):
    metrics = list(
        reference_alignment_metrics(
            groups_of, edge_case_rows(), *counts_of(groups_of, edge_case_rows())
        )
    )
    result = queries.tokenizer_alignment(spark, odd_corpus_dir)
    assert (
        result.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert_rows_equal(
        result,
        [
            (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
            for *row, groups in metrics
        ],
    )


def test_groups_include_byte_spans(odd_docs, aligner, groups_of):
    aligned_rows = alignment.align_tokens(odd_docs, aligner).collect()
    spans = (
        (doc_id, tuple((*span, tuple(a), tuple(b)) for *span, a, b in groups))
        for doc_id, groups in aligned_rows
    )
    assert as_multiset(spans) == as_multiset(
        (doc_id, tuple(groups_of(text))) for doc_id, text, *_ in edge_case_rows()
    )


def test_text_without_shared_token_boundaries_forms_one_group(
    spark, aligner, groups_of
):
    rows = [(1, "er" * 100_000), (2, f"the x{'er' * 500} end")]
    expected = list(
        reference_alignment_metrics(groups_of, rows, *counts_of(groups_of, rows))
    )
    docs = documents(spark, rows)
    assert expected[0][3:5] == (1, 10**10)
    assert_rows_equal(PairCounts.fit(docs, aligner).measure(docs), expected)


def test_matches_reference_with_sharded_hashes_deep_merge_tree_and_no_broadcast(
    spark, aligner, groups_of, monkeypatch, no_broadcast
):
    monkeypatch.setattr(alignment, "PAIRS_PER_HASH", 400)
    monkeypatch.setattr(alignment, "TALLIES_AT_ONCE", 300)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_groups, "LINKS_AT_ONCE", 100)
    monkeypatch.setattr(token_groups, "MAX_PLAIN_LINKS", 2)
    monkeypatch.setattr(text_batches, "BYTES_AT_ONCE", 2000)
    rows = [
        (seed % 30, generate_prose(seed % 30, lang="de" if seed % 3 else "en"))
        for seed in range(40)
    ]
    counts, max_counts = counts_of(groups_of, rows)
    count_part_calls = record_calls(monkeypatch, alignment, "_count_part")
    fitted = PairCounts.fit(documents(spark, rows).repartition(5), aligner)
    assert len(count_part_calls) > 1 and fitted.n_pairs == len(counts)
    assert_rows_equal(
        fitted.counts.drop("pair"),
        [(*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()],
    )

    rows += [(None, None), (50, "Words that the corpus never had: 映画")]
    assert_rows_equal(
        fitted.measure(documents(spark, rows)),
        reference_alignment_metrics(groups_of, rows, counts, max_counts),
    )


def test_alignment_is_symmetric_when_tokenizers_are_swapped(spark, aligner, groups_of):
    (_, groups), text = alignment.align_tokens(
        documents(spark, [(1, generate_prose(1))]), TokenizerAligner(*aligner[::-1])
    ).first(), generate_prose(1)
    assert [
        (start, end, tuple(b), tuple(a)) for start, end, a, b in groups
    ] == groups_of(text)


def test_empty_tables(spark, no_docs, aligner):
    fitted = PairCounts.fit(no_docs, aligner)
    assert (
        fitted.counts.isEmpty()
        and fitted.measure(no_docs).isEmpty()
        and alignment.align_tokens(no_docs, aligner).isEmpty()
    )
    unseen_metrics = fitted.measure(documents(spark, [(1, "the"), (2, None)])).drop(
        "groups"
    )
    assert_rows_equal(unseen_metrics, [(1, 1, 1, 1, 1, 0, 0), (2, 0, 0, 0, 0, 0, 0)])


@pytest.mark.parametrize("n_keys", [0, 1, 2, 100_000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(n_keys):
    keys = np.random.default_rng(1).permutation(np.arange(-n_keys, n_keys) << 20)
    known_keys = keys[:n_keys]
    unknown_keys = np.append(keys[n_keys:], 1)
    perfect_hash = PerfectHash(known_keys)
    assert (
        sorted(perfect_hash.find(known_keys)) == list(range(n_keys))
        and (perfect_hash.find(unknown_keys) == ABSENT).all()
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.array([1, 2, 1]))
