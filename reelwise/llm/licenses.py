"""Detect licence names and notices in documents by diagonal voting, using only built-in Spark functions.

Each word k-gram that a document shares with a template votes for a *diagonal*: its position in the document minus
its position in the template. An exact copy puts all votes on one diagonal, and each inserted or deleted word shifts
subsequent votes to an adjacent diagonal. Only the votes are shuffled, never the document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reelwise.llm.corpus import (
    ascii_lower,
    row_key,
    text_or_empty,
    with_columns_evaluated_once,
    split_into_words,
)
from reelwise.llm.license_templates import TEMPLATES, LicenseTemplate

# Split on any non-alphanumeric ASCII character. Java's regex engine matches an explicit list faster than ranges.
SEPARATOR = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)

NGRAM_WORDS = 3

# Maximum gap between diagonals merged into one span, further capped by the number of word edits the template allows.
MAX_DRIFT = 8

# Broadcast the template n-grams up to this count; above it, use a regular join.
MAX_BROADCAST_NGRAMS = 500_000

# Each distinct template word is encoded as one character, starting at this code point, to get word-level edit distances.
_FIRST_CODE_POINT = 0x10000
_UNKNOWN_WORD = "?"


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``(doc_id, first_word, last_word, template, label, similarity)`` for each template match.

    Word positions are zero-based. Matching ignores ASCII case and punctuation. Spans of different templates may
    overlap. Null and empty texts have no spans, and spans from duplicate rows are reported once.
    """
    return _match_spans(docs, templates, k).select("key.doc_id", "span.*")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, sorted ``spans`` and ``labels``, and ``score`` (the highest similarity) per row.

    Long texts are not truncated. Null and empty texts have no words or spans and score 0. Every input row produces an
    output row, including duplicates and rows with a null id. Spans are sorted by start, then end, then template.
    Other columns are ignored, and empty input produces empty output.
    """
    spans = (
        _match_spans(docs, templates, k)
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    word_counts = docs.select(
        row_key(),
        size(split_into_words(text_or_empty(), SEPARATOR))
        .cast("long")
        .alias("n_words"),
    )
    return (
        word_counts.join(spans, "key", "left")
        .selectExpr("key.doc_id", "n_words", "coalesce(spans, array()) AS spans")
        .withColumn("labels", sort_array(array_distinct("spans.label")))
        .withColumn("score", coalesce(array_max("spans.similarity"), lit(0.0)))
    )


def _match_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    lengths = [len(_template_words(template)) for template in templates]
    if (
        k < 1
        or min(lengths, default=0) < 1
        or len({template.name for template in templates}) < len(templates)
    ):
        raise ValueError(
            "Give templates with distinct names and at least one word each, and a k of at least 1"
        )
    widths = sorted({min(length, k) for length in lengths})
    template_df = _build_template_table(docs.sparkSession, templates, k)
    ngram_index = (
        _hash_ngrams(template_df, widths)
        .filter("gram_words = width")
        .selectExpr(
            "gram_hash",
            "template",
            "drift",
            "place AS template_place",
            "gram AS template_gram",
            "substring(spelling, place + 1, width) AS letters",
        )
    )
    template_df = template_df.select("template", "label", "min_similarity", "spelling")
    if sum(lengths) <= MAX_BROADCAST_NGRAMS:
        ngram_index = broadcast(ngram_index)
        template_df = broadcast(template_df)

    tokenized = with_columns_evaluated_once(
        docs.select(row_key(), "text"), words=_words(text_or_empty())
    ).drop("text")
    votes = _hash_ngrams(tokenized, widths).join(ngram_index, "gram_hash")
    return _verify_bands(
        _merge_diagonals(_aggregate_diagonals(votes)).join(template_df, "template")
    )


def _words(text: Column) -> Column:
    return split_into_words(ascii_lower(text), SEPARATOR)


def _template_words(template: LicenseTemplate) -> list[bytes]:
    return [
        word.encode().lower() for word in re.split(SEPARATOR, template.text) if word
    ]


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    def to_struct(template: LicenseTemplate) -> Column:
        words = _template_words(template)
        word_to_char = {
            word: chr(_FIRST_CODE_POINT + i)
            for i, word in enumerate(dict.fromkeys(words))
        }
        values = {
            "template": template.name,
            "label": template.label,
            "min_similarity": float(template.min_similarity),
            "width": min(len(words), k),
            "drift": min(MAX_DRIFT, round(len(words) * (1 - template.min_similarity))),
            "spelling": "".join(map(word_to_char.get, words)),
            "words": _words(lit(template.text)),
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    return spark.range(1, numPartitions=1).select(
        inline(array(*map(to_struct, templates)))
    )


def _hash_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per start position (``place``) and n-gram width, with the n-gram's hash."""
    passthrough_cols = [column for column in texts.columns if column != "words"]
    shifted = [
        F.slice("words", offset + 1, size("words")).alias(f"word_{offset}")
        for offset in range(max(widths))
    ]
    word_cols = [col(f"ahead.word_{offset}") for offset in range(max(widths))]
    hashes = (
        struct(
            lit(width).alias("gram_words"),
            xxhash64(*word_cols[:width], lit(width)).alias("gram_hash"),
        )
        for width in widths
    )
    return (
        texts.select(
            *passthrough_cols, posexplode(arrays_zip(*shifted)).alias("place", "ahead")
        )
        .select("*", inline(array(*hashes)))
        .withColumnRenamed("ahead", "gram")
    )


def _aggregate_diagonals(votes: DataFrame) -> DataFrame:
    """Group votes by diagonal, comparing the actual words to filter out hash collisions."""
    fields = votes.schema["gram"].dataType.names
    match_conditions = (
        f"(gram_words <= {offset} OR gram.{name} <=> template_gram.{name})"
        for offset, name in enumerate(fields)
    )
    return (
        votes.filter(" AND ".join(match_conditions))
        .selectExpr(
            "key",
            "template",
            "drift",
            "place - template_place AS diagonal",
            "struct(place, letters) AS vote",
        )
        .groupBy("key", "template", "drift", "diagonal")
        .agg(collect_set("vote").alias("votes"))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, with each band's votes sorted by document position."""
    window = Window.partitionBy("key").orderBy("template", "diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("drift")
    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy("key", "template", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Return spans whose edit similarity reaches ``min_similarity``. Words not covered by a vote count as mismatches."""
    padded_vote_sql = f"rpad(vote.letters, coalesce(next.place - vote.place, length(vote.letters)), '{_UNKNOWN_WORD}')"
    encoded_span = expr(
        f"array_join(zip_with(votes, slice(votes, 2, size(votes)), (vote, next) -> {padded_vote_sql}), '')"
    )
    max_length = greatest(F.length("found"), F.length("spelling"))
    span = struct(
        expr("bigint(votes[0].place) AS first_word"),
        expr("bigint(votes[0].place + length(found) - 1) AS last_word"),
        "template",
        "label",
        "similarity",
    )
    candidates = with_columns_evaluated_once(bands, found=encoded_span).filter(
        "length(found) / length(spelling) >= min_similarity"
    )
    scored = with_columns_evaluated_once(
        candidates,
        similarity=(max_length - levenshtein("found", "spelling")) / max_length,
    )
    return scored.filter("similarity >= min_similarity").select(
        "key", span.alias("span")
    )
