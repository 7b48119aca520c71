"""Tests for the Bloom filter language model, compared with the same model using exact counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast

from reelwise.llm import count_filter, language_model, unigrams
from reelwise.llm.count_filter import Quantiser
from reelwise.llm.language_model import INTERPOLATION, BloomLanguageModel
from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_prose,
    words,
)
from tests.support import assert_rows_equal, record_calls


def ngrams_per_token(text):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [None, *words(ascii_lower(text)), None]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3) if n <= i]
        for i in range(1, len(tokens))
    ]


@pytest.fixture(scope="module")
def model(odd_docs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(count_filter, "EVENTS_PER_SHARD", 200_000)
        return BloomLanguageModel.fit(odd_docs)


@pytest.fixture(scope="module")
def scored_rows():
    return [
        *edge_case_rows(),
        (100, generate_prose(100) + " never seen before", "en", "web"),
    ]


def test_scores_match_exact_counts(spark, model, scored_rows):
    counts = Counter(
        ngram
        for _, text, *_ in edge_case_rows()
        for ngrams in ngrams_per_token(text)
        for ngram in ngrams
    )
    total = sum(n + 0.1 for ngram, n in counts.items() if len(ngram) == 1) + 0.1

    def quantised_count(ngram):
        return (
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2 if counts[ngram] else 0
        )

    def probability(unigram, *higher_order_ngrams):
        prob = (quantised_count(unigram) + 0.1) / total
        for ngram in higher_order_ngrams:
            if quantised_count(ngram[:-1]):
                prob += INTERPOLATION * (
                    quantised_count(ngram) / quantised_count(ngram[:-1]) - prob
                )
        return prob

    def unigram_baseline(doc_id, text):
        token_counts = [counts[ngrams[0]] for ngrams in ngrams_per_token(text)]
        return (
            doc_id,
            len(token_counts),
            sum(n > 0 for n in token_counts),
            sum(math.log10((n + 0.1) / total) for n in token_counts),
        )

    scores = model.score(documents(spark, scored_rows, clashing=True))
    assert_rows_equal(
        scores.drop("score"), [unigram_baseline(*row[:2]) for row in scored_rows]
    )
    actual_scores = {(row.doc_id, row.n_tokens): row.score for row in scores.collect()}
    for doc_id, text, *_ in scored_rows:
        expected_log_probs = [
            math.log10(probability(*ngrams)) for ngrams in ngrams_per_token(text)
        ]
        assert actual_scores[doc_id, len(expected_log_probs)] == pytest.approx(
            sum(expected_log_probs), rel=0.02
        )


@pytest.mark.parametrize("broadcast_bytes", [language_model.BROADCAST_BYTES, 0])
def test_singleton_ngrams_contribute_to_score(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", broadcast_bytes)
    docs = documents(spark, [(1, "seen only once")])
    unigram = 1.1 / 4.5
    bigram = unigram + INTERPOLATION * (1 - unigram)
    trigram = bigram + INTERPOLATION * (1 - bigram)
    assert BloomLanguageModel.fit(docs).score(docs).first().score == pytest.approx(
        math.log10(bigram * trigram**3)
    )


def test_routing_messages_through_shard_groups_builds_same_filter(
    odd_docs, monkeypatch
):
    monkeypatch.setattr(count_filter, "EVENTS_PER_SHARD", 10_000)
    expected = BloomLanguageModel.fit(odd_docs)
    monkeypatch.setattr(count_filter, "DESTINATION_BITS", 3)
    monkeypatch.setattr(count_filter, "EVENTS_AT_ONCE", 30_000)
    events = [
        count_filter.addresses(
            np.arange(50_000, dtype=np.uint64) << 25, expected.settings.n_shards
        )
    ]
    assert (
        expected.settings.n_shards > 64
        and len(
            next(count_filter.build_count_messages(events, expected.settings.n_shards))
        )
        <= 8
    )
    assert_rows_equal(BloomLanguageModel.fit(odd_docs).shards, expected.shards)


def test_filter_is_memory_mapped_on_workers_and_destroyed_after_scoring(
    spark, model, monkeypatch
):
    parts = count_filter.broadcast_parts(model.shards, model.settings.n_shards, 1)

    def get_buffer_type(batches):
        yield pa.record_batch({"kind": [type(parts[0].words.base.obj).__name__]})

    assert (
        spark.range(1, numPartitions=1)
        .mapInArrow(get_buffer_type, "kind string")
        .first()
        .kind
        == "mmap"
    )
    destroy_calls = record_calls(monkeypatch, Broadcast, "destroy")
    assert (
        model.score(documents(spark, [(1, "one")])).count() == 1
        and len(destroy_calls) == 2
    )


def test_scores_match_when_model_is_too_large_to_broadcast(
    spark, model, scored_rows, monkeypatch, no_broadcast
):
    docs = documents(spark, scored_rows)
    expected = model.score(docs)
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(unigrams, "BROADCAST_TOKENS", 5)
    assert_rows_equal(model.score(docs), expected)


def test_scores_match_when_model_is_broadcast_in_parts(
    spark, model, scored_rows, monkeypatch
):
    docs = documents(spark, scored_rows)
    expected = model.score(docs)
    n_bytes = sum(len(row.bits) for row in model.shards.collect())
    monkeypatch.setattr(count_filter, "BYTES_PER_PART", n_bytes * 3 // 5)
    assert (
        len(
            count_filter.broadcast_parts(model.shards, model.settings.n_shards, n_bytes)
        )
        > 1
    )
    assert_rows_equal(model.score(docs), expected)


def test_probes_handle_empty_shards_and_batch_boundaries(spark, no_docs, monkeypatch):
    monkeypatch.setattr(count_filter, "EVENTS_PER_SHARD", 2)
    sparse_model = BloomLanguageModel.fit(
        documents(spark, enumerate(["to be", "to be", "to be"]))
    )
    assert sparse_model.shards.count() < sparse_model.settings.n_shards
    docs = documents(
        spark,
        [*[(None, "to be")] * 30, (1, None), (2, "or not to be " + generate_prose(2))],
    )
    expected = sparse_model.score(docs)
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        assert_rows_equal(sparse_model.score(docs), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sparse_model.score(no_docs).isEmpty()


def test_word_order_affects_score(spark, model):
    texts = ["this is line number 17 of many", "many line of is 17 this number"]
    fluent, shuffled = (
        model.score(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert (
        fluent.unigram_score == pytest.approx(shuffled.unigram_score)
        and fluent.score > shuffled.score + 2
    )


def test_filter_never_underestimates_and_rarely_overestimates():
    counts = np.random.default_rng(1).zipf(1.5, 50_000)
    levels = Quantiser().levels(counts)
    tags = np.arange(50_000, dtype=np.uint32)
    bits = count_filter._build_bloom_filter(tags, levels)
    estimated_levels = count_filter.probe_levels(
        bits, np.array([0, len(bits)]), tags.astype(int)
    )
    assert (estimated_levels >= levels).all() and (
        estimated_levels > levels
    ).mean() < 0.015
    assert Quantiser(1, 3).levels(np.array([0, 1, 2, 3, 8, 9])).tolist() == [
        0,
        1,
        1,
        2,
        2,
        3,
    ]


def test_empty_tables(odd_docs, no_docs):
    model = BloomLanguageModel.fit(no_docs)
    assert model.score(no_docs).isEmpty()
    assert {row[2:] for row in model.score(odd_docs).collect()} == {(0, 0.0, 0.0)}
