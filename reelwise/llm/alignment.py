"""Align two tokenizers over a corpus, to transfer embeddings or a teacher's predictions from one to the other.

Both tokenizers encode the text with a leading space. Their shared token boundaries split the tokens into *groups*, and
within a group each token of one tokenizer is *linked* to each token of the other. An id pair is counted once for each
document that links it.

The distinct pairs are indexed by a minimal perfect hash. Each task builds a dense count vector over that index, and the
vectors are summed by tree aggregation. A second pass realigns the documents and looks up their links, which avoids
shuffling the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    inline,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from reelwise.functions.arrays import (
    columns,
    distinct,
    run_starts,
    iter_run_slices,
    to_list_array,
)
from reelwise.llm.corpus import text_or_empty
from reelwise.llm.encoders import broadcast_encoder
from reelwise.llm.perfect_hash import ABSENT, PerfectHash
from reelwise.llm.text_batches import map_keyed_batches, rebatch_by_text_size
from reelwise.llm.token_groups import (
    GROUPS,
    ID_BITS,
    TokenLinks,
    TokenGroups,
    build_id_strings,
)
from reelwise.operators.joins import salted_join, union_by_name
from reelwise.session import broadcast_object
from reelwise.sources.files import discard, materialize

# Approximate number of pairs per perfect hash, which is broadcast at 17 bytes per pair. Larger pair sets are counted one
# partition at a time. Lookups then broadcast only this many of the most frequent pairs and resolve the rest with a join.
PAIRS_PER_HASH = 2_000_000

# Number of pair counts a task buffers before aggregating them, and number of vectors summed per tree aggregation task.
TALLIES_AT_ONCE = 1_000_000
FAN_IN = 8

_MEASURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class TokenizerAligner(NamedTuple):
    """A pair of broadcast tokenizers, ``a`` and ``b``."""

    a: Broadcast
    b: Broadcast

    @classmethod
    def of(cls, spark: SparkSession, a_path: str, b_path: str) -> TokenizerAligner:
        """Broadcast two ``.json`` or ``.model`` files. Both tokenizers treat special token strings as plain text."""
        return cls(
            *(
                broadcast_encoder(spark, path, special_as_text=True)
                for path in (a_path, b_path)
            )
        )

    def groups(self, texts: pa.Array) -> TokenGroups:
        return TokenGroups(texts, self.a.value.encoder, self.b.value.encoder)


def align_tokens(docs: DataFrame, aligner: TokenizerAligner) -> DataFrame:
    """Return each row's ``doc_id`` and ``groups``, each with ``a_ids``, ``b_ids`` and byte offsets ``start`` and ``end``.

    Offsets include the leading space. A text has no groups if it is null or empty, or if it does not round-trip byte for
    byte through both tokenizers. Long texts are not truncated. Every row gets a result, including duplicates and rows
    with a null id. Other columns are ignored, and an empty input gives an empty result. No shuffle is required.
    """
    return map_keyed_batches(
        _texts(docs), partial(_align_batches, aligner), f"groups {GROUPS}"
    ).select("key.doc_id", "groups")


@dataclass(frozen=True)
class PairCounts:
    """Materialized ``(pair, a_id, b_id, n_documents, is_best)`` rows for the ``n_pairs`` pairs linked in a corpus.

    ``is_best`` marks the pair with the highest document count for each ``a_id``, including ties.
    """

    aligner: TokenizerAligner
    counts: DataFrame
    n_pairs: int

    @classmethod
    def fit(cls, docs: DataFrame, aligner: TokenizerAligner) -> PairCounts:
        """Count the links found by :func:`align_tokens`. Duplicate rows count as separate documents."""
        partial_counts = materialize(
            _texts(docs)
            .drop("key")
            .mapInArrow(partial(_count_pairs, aligner), "pair long, n long")
        )
        pairs = materialize(partial_counts.select("pair").distinct())
        parts, n_pairs = [], 0
        for a_ids in _partition_a_ids(pairs):
            in_range = col("pair").between(
                a_ids.start << ID_BITS, (a_ids.stop << ID_BITS) - 1
            )
            slots = PerfectHash(pairs.filter(in_range).toArrow()["pair"].to_numpy())
            parts.append(_count_part(partial_counts.filter(in_range), slots))
            n_pairs += len(slots)
        discard(partial_counts, pairs)
        return cls(aligner, union_by_name(parts), n_pairs)

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and frequency metrics.

        ``n_best`` counts the links whose pair is marked ``is_best``, and ``count_sum`` sums the document count of each
        link's pair; unseen pairs contribute zero. ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. A text without
        groups gets zeros and an empty string. Texts, rows, columns and empty inputs are handled as in :func:`align_tokens`.
        """
        fits_in_broadcast = self.n_pairs <= PAIRS_PER_HASH
        top_pairs = (
            self.counts
            if fits_in_broadcast
            else self.counts.orderBy(desc("n_documents")).limit(PAIRS_PER_HASH)
        )
        table = broadcast_object(docs.sparkSession, _CountTable.of(top_pairs))
        schema = f"{_MEASURES}, others array<struct<pair: long, weight: long>>"
        metrics_df = map_keyed_batches(
            _texts(docs),
            partial(_compute_alignment_metrics, self.aligner, table),
            schema,
        )
        if not fits_in_broadcast:
            metrics_df = self._with_others(
                materialize(
                    metrics_df.withColumn("number", monotonically_increasing_id())
                )
            )
            table.destroy()
        return metrics_df.select(
            "key.doc_id", *(column.split()[0] for column in _MEASURES.split(", "))
        )

    def _with_others(self, metrics_df: DataFrame) -> DataFrame:
        """Add links whose pairs were not broadcast to the metrics. The input must be materialized, with a unique ``number``."""
        increments_df = (
            salted_join(
                metrics_df.select("number", inline("others")), self.counts, "pair"
            )
            .groupBy("number")
            .agg(
                expr("sum(if(is_best, weight, 0)) AS more_best"),
                expr("sum(weight * n_documents) AS more_counts"),
            )
        )
        return metrics_df.join(increments_df, "number", "left").withColumns(
            {
                "n_best": expr("n_best + nvl(more_best, 0)"),
                "count_sum": expr("count_sum + nvl(more_counts, 0)"),
            }
        )


class _CountTable(NamedTuple):
    """Dense vectors indexed by hash slot. Each ends with a zero sentinel, which is returned for ``ABSENT`` pairs."""

    slots: PerfectHash
    n_documents: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> _CountTable:
        names = ("pair", "n_documents", "is_best")
        pairs, n_documents, is_best = columns(counts.select(*names).toArrow(), *names)
        slots = PerfectHash(pairs)
        order = np.argsort(slots.find(pairs))
        return cls(
            slots, np.append(n_documents[order], 0), np.append(is_best[order], False)
        )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(struct("doc_id").alias("key"), text_or_empty().alias("text"))


def _partition_a_ids(pairs: DataFrame) -> list[range]:
    """Split ``a_id`` into one or more ranges of about ``PAIRS_PER_HASH`` pairs. Collects only one row per token id."""
    sizes = (
        pairs.groupBy(shiftright("pair", ID_BITS).alias("a_id"))
        .count()
        .toArrow()
        .sort_by("a_id")
    )
    a_ids, n_pairs = columns(sizes, "a_id", "count")
    if not len(a_ids):
        return [range(1)]
    return [
        range(a_ids[part][0], a_ids[part][-1] + 1)
        for part in iter_run_slices((np.cumsum(n_pairs) - 1) // PAIRS_PER_HASH)
    ]


def _count_part(partial_counts: DataFrame, slots: PerfectHash) -> DataFrame:
    """Materialize the pair counts for one perfect hash by summing per-task dense vectors, ``FAN_IN`` at a time."""
    broadcast_slots = broadcast_object(partial_counts.sparkSession, slots)
    leaves = partial_counts.mapInArrow(
        partial(_dense_counts, broadcast_slots), "counts binary"
    )
    vectors = materialized = materialize(
        leaves.select(spark_partition_id().cast("long").alias("branch"), "counts")
    )
    n_branches = (materialized.agg(F.max("branch")).first()[0] or 0) + 1
    while n_branches > 1:
        parents = vectors.selectExpr(
            f"branch div {FAN_IN} AS branch", "counts"
        ).groupBy("branch")
        vectors = parents.applyInArrow(_sum_count_vectors, materialized.schema)
        n_branches = math.ceil(n_branches / FAN_IN)
    schema = "pair long, a_id int, b_id int, n_documents long, is_best boolean"
    counts = materialize(
        vectors.mapInArrow(partial(_expand_pair_counts, broadcast_slots), schema)
    )
    discard(materialized)
    broadcast_slots.destroy()
    return counts


def _align_batches(
    aligner: TokenizerAligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch(
            {"key": batch["key"], "groups": aligner.groups(batch["text"]).as_spans()}
        )


def _count_pairs(
    aligner: TokenizerAligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the documents that link each pair within a partition. A pair may appear in several output rows."""

    def sum_by_pair(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"pair": sums["pair"], "n": sums["n_sum"]}).to_batches()

    buffer = []
    for batch in rebatch_by_text_size(batches):
        for links in aligner.groups(batch["text"]).links():
            pairs = (
                distinct(links.pairs * batch.num_rows + links.texts) // batch.num_rows
            )
            starts = run_starts(pairs)
            buffer.append(
                pa.table(
                    {"pair": pairs[starts], "n": np.diff(starts, append=len(pairs))}
                )
            )
            if sum(map(len, buffer)) >= TALLIES_AT_ONCE:
                yield from sum_by_pair(buffer)
                buffer = []
    if buffer:
        yield from sum_by_pair(buffer)


def _dense_counts(
    slots: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(slots.value), np.int64)
    for batch in batches:
        indices = slots.value.find(batch["pair"].to_numpy())
        if (indices == ABSENT).any():
            raise LookupError("A counted pair is not among the keys of its hash")
        np.add.at(counts, indices, batch["n"].to_numpy())
    if counts.any():
        yield pa.record_batch({"counts": [counts.tobytes()]})


def _decode_count_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(vector.as_buffer(), np.int64)
        for batch in batches
        for vector in batch["counts"]
    )


def _sum_count_vectors(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {
            "branch": [key[0].as_py()],
            "counts": [sum(_decode_count_vectors(batches)).tobytes()],
        }
    )


def _expand_pair_counts(
    slots: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for counts in _decode_count_vectors(batches):
        a_ids, b_ids = np.array(np.divmod(slots.value.keys, 1 << ID_BITS), np.int32)
        max_counts = np.zeros(a_ids.max() + 1, np.int64)
        np.maximum.at(max_counts, a_ids, counts)
        id_columns = {"pair": slots.value.keys, "a_id": a_ids, "b_id": b_ids}
        yield pa.record_batch(
            {
                **id_columns,
                "n_documents": counts,
                "is_best": counts == max_counts[a_ids],
            }
        )


def _compute_alignment_metrics(
    aligner: TokenizerAligner, table: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    id_strings = None
    for batch in rebatch_by_text_size(batches):
        id_strings = id_strings or build_id_strings(
            max(len(tokenizer.value.encoder.surfaces) for tokenizer in aligner)
        )
        groups, (slots, n_documents, is_best) = (
            aligner.groups(batch["text"]),
            table.value,
        )
        n_best, count_sum = np.zeros((2, batch.num_rows), np.int64)
        unmatched_links = [TokenLinks(*np.empty((3, 0), np.int64))]
        for links in groups.links():
            indices = slots.find(links.pairs)
            np.add.at(n_best, links.texts, links.weights * is_best[indices])
            np.add.at(count_sum, links.texts, links.weights * n_documents[indices])
            unmatched_indices = np.flatnonzero(indices == ABSENT)
            unmatched_links.append(
                TokenLinks(*(column[unmatched_indices] for column in links))
            )

        pairs, text_indices, weights = map(np.concatenate, zip(*unmatched_links))
        unmatched = pa.StructArray.from_arrays(
            [pairs, weights], ["pair", "weight"]
        ).take(np.argsort(text_indices))
        metrics = {
            "n_best": n_best,
            "count_sum": count_sum,
            "groups": groups.in_writing(id_strings),
        }
        unmatched_by_row = to_list_array(
            unmatched, np.bincount(text_indices, minlength=batch.num_rows)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                **groups.sizes(),
                **metrics,
                "others": unmatched_by_row,
            }
        )
