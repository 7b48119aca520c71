"""Tests for quality metrics against a pure Python reference, and for filtering synthetic low-quality text."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from reelwise.llm import quality
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    words,
)


def reference_quality_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_tokens = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated_tokens > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_tokens,
        failed,
    )


def generate_low_quality_text(seed):
    """Return four corrupted variants of a text: uppercased, pipe-delimited, symbol-heavy and keywords only."""
    tokens = words(generate_prose(seed, 300))
    return [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        "%%% ".join(tokens),
        " ".join(token for token in tokens if len(token) > 5),
    ]


def test_metrics_match_reference(spark, odd_docs, no_docs):
    ngram = "a b c d e f g h"
    texts = [
        ngram,
        "x " * 8,
        "x " * 9,
        f"{ngram} i {ngram}\n{ngram} j",
        f"{ngram} {ngram.upper()}",
        "a\n \na\n \na \n#*$%&|<>🎬",
    ]
    texts += [
        f"{ngram} i {ngram} i {generate_prose(1, n_words)}" for n_words in (41, 42)
    ]
    extra_rows = list(enumerate(texts, 100))
    assessed = quality.assess_quality(
        odd_docs.union(documents(spark, extra_rows, clashing=True))
    ).collect()
    assert as_multiset(row[:7] for row in assessed) == as_multiset(
        reference_quality_metrics(*row[:2]) for row in edge_case_rows() + extra_rows
    )
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in assessed
    )
    assert quality.assess_quality(no_docs).isEmpty()


def test_removes_only_low_quality_docs_even_when_heavily_duplicated(
    spark, no_broadcast
):
    clean = [
        (generate_prose(seed, 20 + 7 * seed, lang), lang)
        for seed in range(40)
        for lang in ("en", "de")
    ]
    clean += [
        (generate_prose(50, 400, "de"), "en"),
        (generate_prose(51, 400), None),
        ("映画 の 話 。 " * 2 + generate_prose(52), "rare"),
    ]
    # A synthetic language that shares no vocabulary with the others.
    clean += [
        (generate_prose(seed, n_words).replace(" ", "x "), "rare")
        for seed, n_words in enumerate((25, 60, 200, 3000))
    ]
    corrupted = [
        (text, lang)
        for text in generate_low_quality_text(60)
        for lang in ("en", None, "en-GB")
    ] + [(generate_low_quality_text(61)[0], "en")] * 24
    corrupted += [("映画 の 話 。 " * 2 + generate_prose(52).upper(), "rare")]
    docs = documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(clean + corrupted)],
        clashing=True,
    )
    filtered = quality.remove_low_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(len(clean)))


def test_removes_low_quality_docs_when_every_language_is_rare(spark):
    texts = [
        generate_prose(seed, 200) for seed in range(20)
    ] + generate_low_quality_text(20)
    filtered = quality.remove_low_quality(
        documents(
            spark, [(doc_id, text, f"x-{doc_id}") for doc_id, text in enumerate(texts)]
        )
    )
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(20))


def test_common_words_have_no_length_limit(spark):
    docs = documents(
        spark,
        [(seed, generate_prose(seed) + " nevertheless" * 20) for seed in range(10)],
    )
    assert (
        quality.build_language_references(docs).first().reference.common_words[0]
        == "nevertheless"
    )


def test_mislabelled_text_is_matched_to_least_frequent_language(spark):
    def generate_language_text(seed, letter):
        # Each synthetic language suffixes its words with a distinct letter.
        return generate_prose(seed, 300).replace(" ", f"{letter} ")

    rows = [
        (0, generate_language_text(seed, letter), letter)
        for letter in "abcdefghij"
        for seed in range(10 + (letter != "j"))
    ]
    rows += [
        (1, generate_language_text(20, "j"), "a"),
        *[(None, generate_language_text(21, "j"), None)] * 2,
        (2, generate_low_quality_text(22)[0], "a"),
        (3, None, None),
    ]
    docs = documents(spark, rows, clashing=True)
    references = quality.build_language_references(docs)
    assessed = quality.assess_quality(docs, references).collect()
    assert [
        (row.kept, row.reference_lang) for row in assessed if row.doc_id in (1, None)
    ] == [(True, "j")] * 3
    assert as_multiset(assessed) == as_multiset(
        quality.assess_quality(
            docs, references, quality.QualityRules(second_opinions=10)
        ).collect()
    )
    filtered = quality.remove_low_quality(docs, references)
    assert filtered.dtypes == docs.dtypes and as_multiset(
        row[:3] for row in filtered.collect()
    ) == as_multiset(rows[:-2])


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([2, 6], [1, 3]), ([5, 0], [0, 1]), ([1, 0], [3, 3])]
    distances = (
        spark.range(1)
        .select(*(quality.jensen_shannon_distance(lit(a), lit(b)) for a, b in pairs))
        .first()
    )
    assert distances == pytest.approx((0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))))
