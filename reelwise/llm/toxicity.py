"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no confirmed clean examples.

Unlabelled text is a mixture in which the fraction ``prior`` is toxic. The loss on clean text can therefore be
estimated as the loss on unlabelled text minus ``prior`` times that on toxic text. A model that overfits drives this
estimate below zero, so training constrains it to be non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from reelwise.functions.arrays import lengths_to_offsets
from reelwise.llm.corpus import text_or_empty
from reelwise.llm.text_batches import rebatch_by_text_size
from reelwise.sources.files import discard, materialize

# A text's terms are its words plus their prefixes of these lengths, which match inflected forms.
STEM_LENGTHS = (5, 7)

_PUNCTUATION = r"[^\pL\pM\pN\s]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_toxic`` confirmed and ``max_unlabelled`` unlabelled ids are sampled.

    A term is selected as a feature (a *cue*) if it occurs in toxic texts at least ``min_lift`` times as often as in
    unlabelled ones, with a log-likelihood ratio statistic of at least ``min_evidence``. The L2 ``penalty`` on the
    feature weights is divided by the square root of the number of confirmed examples.
    """

    max_toxic: int = 20_000
    max_unlabelled: int = 50_000
    min_lift: float = 2.0
    min_evidence: float = 12.0
    penalty: float = 0.005
    steps: int = 400
    learning_rate: float = 0.1
    seed: int = 42


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per feature term."""

    n_texts: int
    texts: np.ndarray
    cues: np.ndarray
    values: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, whose last entry is the bias."""
        return (
            np.bincount(self.texts, self.values * weights[self.cues], self.n_texts)
            + weights[-1]
        )

    def loss(self, weights: np.ndarray, is_toxic: bool) -> tuple[float, np.ndarray]:
        """Return the mean logistic loss and its gradient, using ``is_toxic`` as the label of every text."""
        logits = self.logits(weights)
        errors = (_sigmoid(logits) - is_toxic) / self.n_texts
        gradient = np.append(
            np.bincount(self.cues, self.values * errors[self.texts], len(weights) - 1),
            errors.sum(),
        )
        return np.logaddexp(0, -logits if is_toxic else logits).mean(), gradient


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on how far each feature term's count exceeds that expected from text length and ``rates``."""

    cues: list[str]
    rates: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        prior: float,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on a corpus with toxic fraction ``prior``, given the ``doc_id`` of some ``confirmed`` toxic examples.

        The whole corpus is treated as unlabelled, including the confirmed examples. Ids are only used for sampling: a
        duplicate id is sampled once, and a null id is never confirmed. Without texts or confirmed examples, every text
        scores ``prior``. Null and empty texts have no features, long texts are not truncated, and other columns are ignored.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The prior is a share from 0 to 1")
        sample = _sample_training_data(docs, confirmed, config)
        cues, rates = _select_feature_terms(sample, config)
        schema = "is_toxic boolean, cues array<int>, values array<float>"
        rows = sample.mapInArrow(
            partial(_featurize_batches, cues, rates), schema
        ).toArrow()
        discard(sample)
        toxic, unlabelled = (
            _features_from_rows(rows.filter(pc.equal(rows["is_toxic"], label)))
            for label in (True, False)
        )
        return cls(
            cues, rates, minimize_risk(toxic, unlabelled, prior, len(cues), config)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 for its full text, without a shuffle.

        Null and empty texts score like any text without feature terms, and identical texts score the same. Every row is
        scored, including duplicates and rows with a null id. Other columns are ignored; empty input returns no rows.
        """
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        score_fn = partial(_score_batches, self.cues, self.rates, self.weights)
        return texts.mapInArrow(score_fn, "doc_id long, score double")


def minimize_risk(
    toxic: SparseFeatures,
    unlabelled: SparseFeatures,
    prior: float,
    n_features: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit weights and bias by minimising the non-negative PU risk with full-batch Adam. Feature weights stay non-negative."""
    weights, mean, variance = np.zeros((3, n_features + 1))
    weights[-1] = np.log((prior + 1e-9) / (1 - prior + 1e-9))
    if not (toxic.n_texts and unlabelled.n_texts and n_features):
        return weights
    for step in range(1, config.steps + 1):
        _, toxic_gradient = toxic.loss(weights, True)
        unlabelled_risk, unlabelled_gradient = unlabelled.loss(weights, False)
        toxic_as_clean_risk, toxic_as_clean_gradient = toxic.loss(weights, False)
        clean_gradient = unlabelled_gradient - prior * toxic_as_clean_gradient
        is_overfitting = unlabelled_risk < prior * toxic_as_clean_risk
        gradient = (
            -clean_gradient
            if is_overfitting
            else prior * toxic_gradient + clean_gradient
        )
        gradient[:-1] += config.penalty / np.sqrt(toxic.n_texts) * weights[:-1]

        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
        )
        weights -= config.learning_rate * (1 - (step - 1) / config.steps) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_training_data(
    docs: DataFrame, confirmed: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Materialize ``(is_toxic, text)`` for the lowest-hashing ids of each class. The sample sizes bound the broadcast."""

    def sample_ids(df: DataFrame, sample_size: int, is_toxic: bool) -> DataFrame:
        ids = df.select("doc_id").distinct()
        uniform_hash = (
            shiftrightunsigned(xxhash64(lit(config.seed), "doc_id"), 11) / 2.0**53
        )
        # Pre-filter so that only about twice the sample size has to be sorted.
        candidates = ids.filter(uniform_hash * ids.count() < 2 * sample_size + 100)
        return (
            candidates.orderBy(uniform_hash)
            .limit(sample_size)
            .withColumn("is_toxic", lit(is_toxic))
        )

    ids = sample_ids(confirmed, config.max_toxic, True).union(
        sample_ids(docs, config.max_unlabelled, False)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(ids), "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "is_toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )


class _TermCounts:
    """Per-text counts of the given ``terms``, or by default of every term in the texts."""

    def __init__(self, texts: pa.Array, terms: pa.Array | None = None):
        word_lists = pc.utf8_split_whitespace(
            pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " ")
        )
        is_word = pc.not_equal(word_lists.flatten(), "")
        words = (
            word_lists.flatten().filter(is_word).cast(pa.string()).dictionary_encode()
        )
        text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        word_forms = pa.concat_arrays(
            [
                words.dictionary,
                *(self._stems(words.dictionary, n) for n in STEM_LENGTHS),
            ]
        )
        self.terms = word_forms.drop_null().unique() if terms is None else terms
        term_ids = pc.index_in(word_forms, self.terms).fill_null(-1).to_numpy()
        term_ids = term_ids.reshape(len(STEM_LENGTHS) + 1, -1)[
            :, words.indices.to_numpy()
        ]
        pairs, self.counts = np.unique(
            (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        self.texts = pairs >> 32
        self.numbers = pairs & 0xFFFFFFFF
        self.n_words = np.bincount(text_indices, minlength=len(texts))

    @staticmethod
    def _stems(words: pa.Array, length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _term_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document and occurrence counts per class and term. The null term holds the total text and word counts."""
    for batch in rebatch_by_text_size(batches):
        for label in batch["is_toxic"].unique():
            term_counts = _TermCounts(
                batch["text"].filter(pc.equal(batch["is_toxic"], label))
            )
            yield pa.record_batch(
                {
                    "is_toxic": pa.repeat(label, len(term_counts.terms) + 1),
                    "term": pa.concat_arrays(
                        [term_counts.terms, pa.nulls(1, pa.string())]
                    ),
                    "n_texts": np.append(
                        np.bincount(term_counts.numbers), len(term_counts.n_words)
                    ),
                    "n_words": np.append(
                        np.bincount(term_counts.numbers, term_counts.counts),
                        term_counts.n_words.sum(),
                    ).astype(int),
                }
            )


def _select_feature_terms(
    sample: DataFrame, config: TrainingConfig
) -> tuple[list[str], np.ndarray]:
    """Return the terms overrepresented in the sample's toxic texts, and their rates per word of unlabelled text."""
    totals = materialize(
        sample.mapInArrow(
            _term_totals, "is_toxic boolean, term string, n_texts long, n_words long"
        )
        .groupBy("term")
        .agg(
            expr("sum(if(is_toxic, n_texts, 0)) AS toxic"),
            expr("sum(if(is_toxic, 0, n_texts)) AS others"),
            expr("sum(if(is_toxic, 0, n_words)) AS words"),
        )
        .filter("toxic > 0")
    )
    n_toxic, n_unlabelled, n_words = totals.filter("term IS NULL").drop(
        "term"
    ).first() or (1, 0, 0)
    observed = col("toxic") / n_toxic
    expected = (col("others") + 0.5) / (n_unlabelled + 1)
    complement = coalesce((1 - observed) * log((1 - observed) / (1 - expected)), lit(0))
    g_statistic = 2 * n_toxic * (observed * log(observed / expected) + complement)
    selected = (
        totals.filter(
            col("term").isNotNull() & (observed >= config.min_lift * expected)
        )
        .filter(g_statistic >= config.min_evidence)
        .toArrow()
        .sort_by("term")
    )
    discard(totals)
    return selected["term"].to_pylist(), selected["words"].to_numpy() / max(n_words, 1)


def _extract_features(
    texts: pa.Array, cues: list[str], rates: np.ndarray
) -> SparseFeatures:
    term_counts = _TermCounts(texts, pa.array(cues, pa.string()))
    log_ratios = np.log2(
        (1 + term_counts.counts)
        / (1 + rates[term_counts.numbers] * term_counts.n_words[term_counts.texts])
    )
    return SparseFeatures(
        len(texts), term_counts.texts, term_counts.numbers, np.maximum(log_ratios, 0)
    )


def _featurize_batches(
    cues: list[str], rates: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        features = _extract_features(batch["text"], cues, rates)
        offsets = lengths_to_offsets(
            np.bincount(features.texts, minlength=features.n_texts)
        )
        flat_columns = {
            "cues": features.cues.astype(np.int32),
            "values": features.values.astype(np.float32),
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in flat_columns.items()
        }
        yield pa.record_batch({"is_toxic": batch["is_toxic"], **list_columns})


def _score_batches(
    cues: list[str],
    rates: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        logits = _extract_features(batch["text"], cues, rates).logits(weights)
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": _sigmoid(logits)})


def _features_from_rows(rows: pa.Table) -> SparseFeatures:
    lengths = pc.list_value_length(rows["cues"]).to_numpy()
    feature_indices, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("cues", "values")
    )
    return SparseFeatures(
        len(rows), np.repeat(np.arange(len(rows)), lengths), feature_indices, values
    )
