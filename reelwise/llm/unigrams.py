"""An exact add-k unigram model, which provides the n-gram model's normalisation totals and its baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, length, log2, xxhash64

from reelwise.functions.arrays import to_list_array
from reelwise.llm.corpus import text_or_empty
from reelwise.llm.text_batches import hash_strings, split_words, rebatch_by_text_size
from reelwise.operators.joins import salted_join
from reelwise.session import broadcast_object
from reelwise.sources.files import materialize

# Smoothing pseudocount, added to every known token and to the single out-of-vocabulary token.
ADDED_COUNT = 0.1

# End-of-text token. Words are never empty, so it cannot collide with one.
END = b""

# Limits on the number and byte length of the most frequent tokens to broadcast. All others are looked up with a join.
BROADCAST_TOKENS = 500_000
BROADCAST_TOKEN_BYTES = 32

# Number of token counts a task buffers before aggregating and flushing them.
TOKENS_AT_ONCE = 1_000_000

BEGUN_SCORES = "n_tokens long, n_common long, common_sum double, others array<binary>"


@dataclass(frozen=True)
class UnigramModel:
    """The materialized ``(token, n)`` counts of a corpus, with its total token count and vocabulary size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens of all rows."""
        partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            _count_unigrams, "token binary, n long"
        )
        counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
        return cls(
            counts, *counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
        )

    @property
    def smoothed_total(self) -> float:
        return self.n_tokens + ADDED_COUNT * (self.n_distinct + 1)

    def broadcast_common(self) -> Broadcast:
        """Broadcast the :class:`CommonTokens` used by :func:`compute_partial_scores`."""
        short_tokens = self.counts.filter(length("token") <= BROADCAST_TOKEN_BYTES)
        # A histogram with a few hundred log-scale buckets finds the frequency cutoff without sorting the vocabulary.
        bucket = floor(4 * log2("n"))
        histogram = sorted(short_tokens.groupBy(bucket).count().collect(), reverse=True)
        cumulative_sizes = accumulate(size for _, size in histogram)
        top_buckets = [
            bucket_id
            for (bucket_id, _), n_tokens in zip(histogram, cumulative_sizes)
            if n_tokens <= BROADCAST_TOKENS
        ]
        common = short_tokens.filter(bucket.isin(top_buckets)).select(
            "token", "n", xxhash64("token").alias("hash")
        )
        broadcast = broadcast_object(
            self.counts.sparkSession, CommonTokens.of(common.toArrow())
        )
        # Release the memory Arrow would otherwise keep pooled, since the filter is broadcast next.
        pa.default_memory_pool().release_unused()
        return broadcast

    def finish_scores(self, partial_scores: DataFrame) -> DataFrame:
        """Add ``n_known`` and ``unigram_score`` to materialized :func:`compute_partial_scores` rows with a ``key``."""
        unmatched_tokens = partial_scores.selectExpr(
            "key", "posexplode(others) AS (place, token)"
        )
        rare_agg = expr("sort_array(collect_set(struct(place, n))).n AS rare")
        rare_counts = (
            salted_join(unmatched_tokens, self.counts, "token")
            .groupBy("key")
            .agg(rare_agg)
        )
        rare_sum = (
            f"aggregate(rare, 0D, (total, n) -> total + log10(1 + n / {ADDED_COUNT}D))"
        )
        all_unknown_score = col("n_tokens") * math.log10(
            ADDED_COUNT / self.smoothed_total
        )
        return partial_scores.join(rare_counts, "key", "left").withColumns(
            {
                "n_known": expr("n_common + coalesce(array_size(rare), 0)"),
                "unigram_score": all_unknown_score
                + expr(f"common_sum + coalesce({rare_sum}, 0)"),
            }
        )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded texts: the ``distinct`` tokens, flattened indices into them (``numbers``) and per-text counts."""

    distinct: pa.Array
    numbers: np.ndarray
    n_tokens: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each distinct token."""
        return hash_strings(self.distinct)


class CommonTokens(NamedTuple):
    """A lookup table of frequent tokens and their counts, sorted by signed hash."""

    hashes: np.ndarray
    tokens: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> CommonTokens:
        table = table.sort_by("hash")
        tokens = table["token"].combine_chunks().cast(pa.large_binary())
        return cls(table["hash"].to_numpy(), tokens, table["n"].to_numpy())

    def counts_of(self, tokens: Tokens) -> np.ndarray:
        """Return the count of each distinct token, or 0 if it is not in the table."""
        if not len(self.counts):
            return np.zeros(len(tokens.distinct), int)
        indices = np.searchsorted(self.hashes[:-1], tokens.hashes.view(np.int64))
        return self.counts[indices] * pc.equal(
            self.tokens.take(indices), tokens.distinct
        ).to_numpy(zero_copy_only=False)


def tokenize(texts: pa.Array) -> Tokens:
    """Split each text into words and append the end-of-text token."""
    words, n_words = split_words(texts)
    words = words.dictionary_encode()
    vocabulary = pa.concat_arrays(
        [words.dictionary, pa.array([END], words.dictionary.type)]
    )
    return Tokens(
        vocabulary,
        np.insert(words.indices.to_numpy(), np.cumsum(n_words), len(vocabulary) - 1),
        n_words + 1,
    )


def compute_partial_scores(
    tokens: Tokens, common: CommonTokens
) -> dict[str, np.ndarray | pa.Array]:
    """Return the ``BEGUN_SCORES`` columns: the score gain of common tokens over unknown ones, and the unmatched tokens."""
    counts = common.counts_of(tokens)
    token_ids = tokens.numbers
    n_tokens = tokens.n_tokens
    text_indices = np.repeat(np.arange(len(n_tokens)), n_tokens)
    is_unmatched = (counts == 0)[token_ids]
    n_unmatched = np.bincount(text_indices[is_unmatched], minlength=len(n_tokens))
    return {
        "n_tokens": n_tokens,
        "n_common": n_tokens - n_unmatched,
        "common_sum": np.bincount(
            text_indices, np.log10(1 + counts / ADDED_COUNT)[token_ids]
        ),
        "others": to_list_array(
            tokens.distinct.cast(pa.binary()).take(token_ids[is_unmatched]), n_unmatched
        ),
    }


def _count_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"token": sums["token"], "n": sums["n_sum"]}).to_batches()

    buffer = []
    for batch in rebatch_by_text_size(batches):
        tokens = tokenize(batch["text"])
        buffer.append(
            pa.table(
                {
                    "token": tokens.distinct.cast(pa.binary()),
                    "n": np.bincount(tokens.numbers),
                }
            )
        )
        if sum(map(len, buffer)) >= TOKENS_AT_ONCE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)
