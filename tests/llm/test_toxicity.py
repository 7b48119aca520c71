"""Tests for the positive-unlabelled (PU) toxicity classifier on held-out texts."""

import random

import numpy as np
import pytest

from reelwise.llm.toxicity import (
    SparseFeatures,
    ToxicityModel,
    TrainingConfig,
    minimize_risk,
)
from tests.llm.corpora import as_multiset, documents, edge_case_rows, generate_prose

# Nonsense words that stand in for real insults.
INSULTS = ["grobnik", "snarfwit", "blorg", "zéblouk"]


def corpus(doc_ids):
    """Generate (doc_id, text) rows, appending two insults when the ID is a multiple of five."""
    return [
        (
            doc_id,
            generate_prose(doc_id)
            + f" {' '.join(random.Random(doc_id).sample(INSULTS, 2)).upper()}!"
            * (doc_id % 5 == 0),
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, corpus(range(600)), clashing=True)
    return ToxicityModel.fit(
        docs,
        docs.filter("doc_id % 10 = 0"),
        0.2,
        TrainingConfig(max_toxic=50, max_unlabelled=500),
    )


def test_classifies_held_out_texts_without_negative_labels(spark, model):
    scores = model.score(documents(spark, corpus(range(1000, 1200)))).collect()
    assert len(scores) == 200 and all(
        (score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores
    )


def test_detects_insults_at_end_of_long_text_and_in_inflected_forms(spark, model):
    texts = [
        generate_prose(1, 5000) + " blorg grobnik" * 200,
        "what grobniks, such snarfwittery",
        generate_prose(1, 5000),
    ]
    scores = dict(model.score(documents(spark, enumerate(texts))).collect())
    assert scores[0] > 0.5 and scores[1] > 0.5 > scores[2]


def test_learns_weights_for_thousands_of_features(spark):
    # Synthetic numeric tokens stand in for insults. Each toxic text contains 5% of them.
    toxic_tokens = [f"{i:04}" for i in range(3000)]
    texts = [
        generate_prose(i, 30) + f" {' '.join(toxic_tokens[i % 20 :: 20])}" * (i < 200)
        for i in range(2000)
    ]
    docs = documents(spark, enumerate(texts))
    fitted_model = ToxicityModel.fit(docs, docs.filter("doc_id < 200"), 0.1)
    assert all(
        dict(zip(fitted_model.cues, fitted_model.weights)).get(token, 0) > 0
        for token in toxic_tokens[::7]
    )
    assert set(toxic_tokens) <= set(fitted_model.cues)


def test_fit_and_score_handle_edge_case_rows(model, odd_docs):
    for fitted_model in model, ToxicityModel.fit(odd_docs, odd_docs, 0.1):
        scores = fitted_model.score(odd_docs).collect()
        assert as_multiset(row[:1] for row in scores) == as_multiset(
            row[:1] for row in edge_case_rows()
        )
        assert all(0 < score < 0.5 for _, score in scores)


def test_scores_equal_prior_without_training_data(odd_docs, no_docs):
    model = ToxicityModel.fit(no_docs, no_docs, 0.25)
    assert model.score(no_docs).isEmpty()
    assert {round(score, 6) for _, score in model.score(odd_docs).collect()} == {0.25}


def test_clean_class_risk_stays_non_negative_when_model_can_overfit():
    toxic = SparseFeatures(20, np.arange(20), np.arange(20), np.ones(20))
    unlabelled = SparseFeatures(100, np.empty(0, int), np.empty(0, int), np.empty(0))
    weights = minimize_risk(toxic, unlabelled, 0.3, 20, TrainingConfig(penalty=0))
    assert (
        unlabelled.loss(weights, False)[0] - 0.3 * toxic.loss(weights, False)[0] > -0.01
    )
