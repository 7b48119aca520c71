"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenized into words (ASCII-lowercased) followed by one end token, which also serves as the context of the
first word. Each order's relative frequency is interpolated with the next lower order, down to an add-k smoothed unigram.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reelwise.functions.arrays import expand_ranges, splitmix64
from reelwise.functions.scores import hash_bucket
from reelwise.llm import count_filter
from reelwise.llm.corpus import row_key, text_or_empty
from reelwise.llm.count_filter import Quantiser
from reelwise.llm.text_batches import (
    keyed_schema,
    map_keyed_batches,
    rebatch_by_text_size,
)
from reelwise.llm.unigrams import (
    ADDED_COUNT,
    BEGUN_SCORES,
    Tokens,
    UnigramModel,
    compute_partial_scores,
    tokenize,
)
from reelwise.operators.joins import salted_join
from reelwise.operators.tiles import repartition_by_tile
from reelwise.session import task_slots
from reelwise.sources.files import materialize

ORDER = 3

# Weight of an order's relative frequency when its context has been seen; the remainder goes to the next lower order.
INTERPOLATION = 0.3

# Filters up to this size are broadcast, with one copy shared by each executor's workers. Larger filters stay sharded
# and probes are shuffled to the shards. Both strategies produce the same results.
BROADCAST_BYTES = 256 << 20

# Approximate size of a block of texts for sharded lookups. N-gram probes are deduplicated within each block.
BLOCK_BYTES = 16 << 20

# Duplicate rows hash to the same block. To avoid skew, deduplicate before scoring if any row occurs more often than this.
MAX_COPIES = 16

_SCORES = f"score double, {BEGUN_SCORES}"


@dataclass(frozen=True)
class ModelSettings:
    """Model parameters that tasks need, in addition to the filter, to count n-grams or score texts."""

    order: int
    interpolation: float
    quantiser: Quantiser
    n_shards: int
    unigram_total: float
    n_texts: int


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model: its settings, materialized filter ``shards``, and exact unigram counts for normalisation."""

    settings: ModelSettings
    shards: DataFrame
    unigrams: UnigramModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        interpolation: float = INTERPOLATION,
        quantiser: Quantiser = Quantiser(),
    ) -> BloomLanguageModel:
        """Fit the model by counting the n-grams of all rows, including duplicates. Null text is treated as empty.

        By default every n-gram is inserted into the filter, and an n-gram seen once has a count of 1.
        """
        if order < 1 or not 0 <= interpolation < 1:
            raise ValueError(
                "The order must be at least 1, and the interpolation weight at least 0 and below 1"
            )
        unigrams = UnigramModel.fit(docs)
        n_shards = max(
            math.ceil(order * unigrams.n_tokens / count_filter.EVENTS_PER_SHARD), 1
        )
        settings = ModelSettings(
            order,
            interpolation,
            quantiser,
            n_shards,
            unigrams.smoothed_total,
            docs.count(),
        )
        messages = docs.select(text_or_empty().alias("text")).mapInArrow(
            partial(_count_ngrams, settings), count_filter.PARCELS
        )
        return cls(
            settings,
            materialize(count_filter.build_shards(messages, n_shards, quantiser)),
            unigrams,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``score`` (the log10 probability of the full text) for each row.

        Also returns ``n_known`` (the number of in-vocabulary tokens) and the exact ``unigram_score`` as a baseline.

        Null or empty text consists of just the end token, and identical texts get identical scores. A model fitted on
        an empty corpus contains only the unknown token and scores 0. Every input row produces an output row, including
        duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select(row_key(), text_or_empty().alias("text"))
        common = self.unigrams.broadcast_common()
        n_bytes = self.shards.selectExpr("coalesce(sum(length(bits)), 0)").first()[0]
        if n_bytes <= BROADCAST_BYTES:
            parts = count_filter.broadcast_parts(
                self.shards, self.settings.n_shards, n_bytes
            )
            look_up = partial(count_filter.probe_parts, parts)
            partial_scores = materialize(
                map_keyed_batches(
                    texts,
                    partial(_score_batches, self.settings, look_up, common),
                    _SCORES,
                )
            )
            for part in parts:
                part.bits.destroy()
        else:
            partial_scores = self._score_in_blocks(texts, common)
        common.destroy()
        return self.unigrams.finish_scores(partial_scores).select(
            "key.doc_id", "n_tokens", "n_known", "unigram_score", "score"
        )

    def _score_in_blocks(self, texts: DataFrame, common: Broadcast) -> DataFrame:
        """Return materialized scores using sharded lookups. Probes are packed into messages to avoid one row per n-gram."""
        settings = self.settings
        schema = keyed_schema(texts, _SCORES)
        total_bytes = texts.selectExpr(
            "coalesce(sum(24 + octet_length(text)), 0)"
        ).first()[0]
        n_blocks = max(
            math.ceil(total_bytes / BLOCK_BYTES), task_slots(texts.sparkSession)
        )
        # Partition by key only, so that a text is in the same block for both probing and scoring.
        is_skewed = (
            not texts.groupBy("key").count().where(f"count > {MAX_COPIES}").isEmpty()
        )
        to_score = texts.dropDuplicates(["key"]) if is_skewed else texts
        blocks = repartition_by_tile(
            to_score.withColumn("_tile", hash_bucket(n_blocks, "key")), n_blocks
        )

        def build_probes(block: pa.Table) -> pa.Table:
            return count_filter.build_probe_messages(
                block["_tile"][0].as_py(), _distinct_addresses(settings, block)
            )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            probed = _distinct_addresses(settings, block)
            levels = count_filter.collect_response_levels(responses)
            scores = _score_batches(
                settings,
                lambda addresses: levels[np.searchsorted(probed, addresses)],
                common,
                block.to_batches(),
            )
            return pa.Table.from_batches(scores).cast(to_arrow_schema(schema))

        probes = blocks.groupBy("_tile").applyInArrow(build_probes, count_filter.PROBES)
        responses = count_filter.lookup_probes(
            probes, self.shards, settings.n_shards
        ).withColumnRenamed("asker", "_tile")
        cogrouped = blocks.groupBy("_tile").cogroup(
            repartition_by_tile(responses, n_blocks).groupBy("_tile")
        )
        scored = cogrouped.applyInArrow(score_block, schema)
        return materialize(
            salted_join(texts.select("key"), materialize(scored), "key")
            if is_skewed
            else scored
        )


class _NGrams:
    """The n-grams ending at each token in a batch. ``addresses[n - 1]`` is valid where the mask ``fits[n - 1]`` is true."""

    def __init__(self, tokens: Tokens, settings: ModelSettings):
        self.owners, positions = expand_ranges(
            np.zeros_like(tokens.n_tokens), tokens.n_tokens
        )
        self.ends = np.cumsum(tokens.n_tokens) - 1
        hashes = [tokens.hashes[tokens.numbers]]
        while len(hashes) < settings.order:
            hashes.append(splitmix64(np.roll(hashes[-1], 1)) + hashes[0])
        self.addresses = count_filter.addresses(np.array(hashes), settings.n_shards)
        self.fits = positions >= np.arange(settings.order)[:, None] - 1


def _iter_ngram_addresses(
    settings: ModelSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield the addresses of all n-grams, including duplicates, one batch of texts at a time."""
    ngram_batches = (
        _NGrams(tokenize(batch["text"]), settings)
        for batch in rebatch_by_text_size(batches)
    )
    return (ngrams.addresses[ngrams.fits] for ngrams in ngram_batches)


def _count_ngrams(
    settings: ModelSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return count_filter.build_count_messages(
        _iter_ngram_addresses(settings, batches), settings.n_shards
    )


def _distinct_addresses(settings: ModelSettings, block: pa.Table) -> np.ndarray:
    addresses = np.concatenate([*_iter_ngram_addresses(settings, block.to_batches())])
    addresses.sort()
    return addresses[np.r_[True, addresses[1:] != addresses[:-1]]]


def _log_probabilities(
    ngrams: _NGrams,
    settings: ModelSettings,
    look_up: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each text's log10 probability. ``look_up`` maps sorted, distinct addresses to quantisation levels."""

    def look_up_counts(addresses: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(addresses, return_inverse=True)
        return (
            settings.quantiser.counts(look_up(distinct))[inverse]
            if len(distinct)
            else np.empty(0)
        )

    counts = look_up_counts(ngrams.addresses[0])
    # Overestimating the end token would bias every score, so use its true level: it occurs once per text.
    counts[ngrams.ends] = settings.quantiser.counts(
        settings.quantiser.levels(settings.n_texts)
    )
    probabilities = np.minimum((counts + ADDED_COUNT) / settings.unigram_total, 1)
    for addresses, is_valid in zip(ngrams.addresses[1:], ngrams.fits[1:]):
        context_counts = np.roll(counts, 1) * is_valid
        # An n-gram's count is bounded by those of its prefix and suffix, which avoids most probes and false positives.
        counts = np.minimum(counts, context_counts)
        to_probe = np.flatnonzero(counts)
        with_context = np.flatnonzero(context_counts)
        counts[to_probe] = np.minimum(
            counts[to_probe], look_up_counts(addresses[to_probe])
        )
        probabilities[with_context] += settings.interpolation * (
            counts[with_context] / context_counts[with_context]
            - probabilities[with_context]
        )
    return np.bincount(ngrams.owners, np.log10(probabilities))


def _score_batches(
    settings: ModelSettings,
    look_up: Callable,
    common: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        tokens = tokenize(batch["text"])
        scores = _log_probabilities(_NGrams(tokens, settings), settings, look_up)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "score": scores,
                **compute_partial_scores(tokens, common.value),
            }
        )
