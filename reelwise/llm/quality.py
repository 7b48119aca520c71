"""Quality rules for documents, with built-in functions only.

Base rules reject texts that are too short or mostly repeat themselves. The others are compared with a reference for
their language by the Jensen-Shannon distances of two histograms: character classes, and the language's commonest
words. Tables, shouting, symbol noise and keyword lists lie far from prose in one of them or both.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    find_in_set,
    from_json,
    get,
    greatest,
    isnull,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zip_with,
)

from reelwise.functions.scores import hash_bucket
from reelwise.llm.corpus import (
    extract_marked_characters,
    row_struct,
    text_or_empty,
    with_columns_evaluated_once,
    split_into_words,
)
from reelwise.operators.joins import salted_join, union_by_name
from reelwise.operators.ranking import top_k_per_group
from reelwise.sources.files import materialize

# The symbols that are counted on their own.
SYMBOLS = r"[#*$%&|<>]"

# Capitals, digits and the punctuation of sentences. With letters, spaces and all the rest they make six classes.
MARKED_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¡¿…。、，]""",
)
N_CLASSES = len(MARKED_CLASSES) + 3

# Shares are summed as whole numbers of this resolution, so that the order of the rows cannot change a reference.
_SHARE_UNITS = 1_000_000

_PLAIN_WORD = r"^[\p{L}\p{M}]+$"

_REFERENCE = "struct<lang: string, classes: array<double>, common_words: array<string>, word_shares: array<double>>"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules.

    A text diverges if its two distances, combined as the root of their squares, exceed ``max_distance`` by more than
    chance explains at its length. Under ``min_histogram_words`` only its character classes count. A language needs
    ``min_reference_documents`` for a reference. A text far from its own language is also held against all the
    others, about ``second_opinions`` at a time, so that a wrong language label alone does not reject it. So is a
    text whose language has no reference, and its own commonest words then take the places of theirs: those whose
    repeats make up ``min_common_share`` of it.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_distance: float = 0.25
    min_histogram_words: int = 50
    n_common_words: int = 16
    min_common_share: float = 0.01
    min_reference_documents: int = 10
    second_opinions: int = 8


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per ``lang``, null included: its ``n_documents`` and its ``reference`` histograms, from all texts long enough.

    The corpus need not be clean. Class shares are medians over the documents, and every document weighs the same in
    the word shares, however long it is. If no language has enough documents, all make one reference without a ``lang``.
    """
    by_language = _build_references(
        docs.select(_language_join_key(), text_or_empty().alias("text")), rules
    )
    if not by_language.isEmpty():
        return by_language
    unlabelled = docs.select(lit(None).alias("lang"), text_or_empty().alias("text"))
    return _build_references(
        unlabelled.select(_language_join_key(), "text"),
        replace(rules, min_reference_documents=1),
    )


def _build_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    long_enough = texts.filter(
        col("text").rlike(rf"\A(?:\s*+\S++){{{max(rules.min_words, 1)}}}")
    )
    # Shares in thousandths have few distinct values, which keeps an exact median small.
    medians = (f"median(1000L * classes[{at}] div n_chars)" for at in range(N_CLASSES))
    classes = (
        _with_character_classes(long_enough)
        .groupBy("language")
        .agg(
            F.count("*").alias("n_documents"),
            array(*map(expr, medians)).alias("classes"),
        )
    )
    shares = (
        with_columns_evaluated_once(long_enough, words=split_into_words(col("text")))
        .selectExpr(
            "language.lang", f"{_SHARE_UNITS} div size(words) AS share", "words"
        )
        .selectExpr("lang", "share", "explode(words) AS word")
        .groupBy("lang", "word")
        .agg(F.sum("share").alias("share"))
    )
    plain = with_columns_evaluated_once(
        shares, is_plain=col("word").rlike(_PLAIN_WORD)
    ).filter("is_plain")
    common = (
        top_k_per_group(plain, ["lang"], [desc("share"), "word"], rules.n_common_words)
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(rank, word, share))) AS common"))
        .select(_language_join_key(), "common")
    )
    reference = expr(f"""struct(
            language.lang, classes, common.word,
            array_append(common.share, {_SHARE_UNITS} * n_documents - aggregate(common.share, 0L, (a, b) -> a + b))
        )""")
    both = (
        union_by_name([classes, common])
        .groupBy("language")
        .agg(
            *(F.max(name).alias(name) for name in ("n_documents", "classes", "common"))
        )
        .filter(col("n_documents") >= rules.min_reference_documents)
        .withColumn("common", expr("coalesce(common, array())"))
    )
    return materialize(
        both.select(
            "language.lang",
            "n_documents",
            reference.cast(_REFERENCE).alias("reference"),
        )
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Per row: ``doc_id``, its measures, its distances from the ``reference_lang``, and whether it is ``kept``.

    The measures are ``n_words``, their ``word_chars``, ``n_symbols``, the ``n_dup_lines`` that equal an earlier line,
    the ``n_repeat_words`` inside windows that occur twice, and ``base_failed``. Without ``references`` from
    :func:`language_references`, the corpus itself provides them.

    Null and empty texts have no words and fail the base rules; long ones are measured whole. A text without ``lang``,
    or whose language has no reference, is held against all references. Equally near ones go by name. Every row gets a
    result, also a repeated one or one without an id. Other columns are ignored, and an empty table gives no rows.
    """
    judged = _apply_quality_rules(
        docs, struct("doc_id").alias("row"), references, rules
    )
    distances = (
        "nearest.reference_lang",
        "nearest.class_distance",
        "nearest.word_distance",
    )
    return judged.select("row.doc_id", *_METRIC_COLUMNS, "kept", *distances)


def remove_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with all their columns."""
    return (
        _apply_quality_rules(docs, row_struct(), references, rules)
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """The distance from 0 to 1 between two histograms over the same bins, each of any positive total."""

    def total(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)

    def divergence(totals: Column) -> Column:
        def of_bin(ours: Column, theirs: Column) -> Column:
            p = try_divide(ours, totals[0])
            q = try_divide(theirs, totals[1])
            return (
                sum(
                    when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0)
                    for x in (p, q)
                )
                / 2
            )

        return total(zip_with(counts, reference, of_bin))

    both_totals = array(array(total(counts), total(reference)))
    return sqrt(greatest(transform(both_totals, divergence)[0], lit(0.0)))


def _language_join_key() -> Column:
    """The language as a join key under which null matches null."""
    return struct(col("lang").cast("string").alias("lang")).alias("language")


def _with_character_classes(texts: DataFrame) -> DataFrame:
    """Add ``n_chars``, the ``conspicuous`` characters and the histogram ``classes``."""
    sized = with_columns_evaluated_once(
        texts,
        n_chars=length("text"),
        n_spaces=octet_length("text") - octet_length(F.replace("text", lit(" "))),
        conspicuous=extract_marked_characters(col("text")),
    )
    marked = {
        f"class_{at}": length("conspicuous")
        - length(regexp_replace("conspicuous", f"{pattern}+", ""))
        for at, pattern in enumerate(MARKED_CLASSES)
    }
    histogram = array(
        col("n_chars") - col("n_spaces") - length("conspicuous"),
        "n_spaces",
        *marked,
        length("conspicuous") - sum(map(col, marked)),
    )
    return with_columns_evaluated_once(sized, **marked).withColumn("classes", histogram)


def _with_repeated_word_count(split: DataFrame, window: int) -> DataFrame:
    """Add ``n_repeat_words``, by sorting equal windows together.

    Most texts are cleared without that. A repeated window repeats all the runs of four words in it, and hashes show
    cheaply that there are not so many.
    """

    def paired(
        frame: DataFrame, name: str, values: str, distance: int, combined: str
    ) -> DataFrame:
        shifted = with_columns_evaluated_once(
            frame, ahead=F.slice(values, 1 + distance, size(values))
        )
        pairs = expr(f"zip_with({values}, ahead, (a, b) -> {combined})")
        return with_columns_evaluated_once(shifted, **{name: pairs}).drop("ahead")

    hashed = paired(
        paired(split, "twos", "words", 1, "xxhash64(a, b)"),
        "fours",
        "twos",
        2,
        "shiftleft(a, 1) ^ b",
    )
    has_repeats = f"size(words) > {window} AND size(fours) - size(array_distinct(fours)) >= {window - 3}"
    run = f"struct(concat_ws(' ', slice(words, at, {window})) AS run, at AS at)"
    spelled = f"transform(sequence(1, size(words) - {window - 1}), at -> {run})"
    repeated = "filter(windows, (own, n) -> own.run = get(windows, n - 1).run OR own.run = get(windows, n + 1).run)"
    covered = (
        f"transform(repeats, (at, n) -> least({window}, get(repeats, n + 1) - at))"
    )
    windows = with_columns_evaluated_once(
        hashed, windows=expr(f"if({has_repeats}, sort_array({spelled}), array())")
    )
    repeats = with_columns_evaluated_once(
        windows, repeats=expr(f"sort_array({repeated}.at)")
    )
    return with_columns_evaluated_once(
        repeats, n_repeat_words=expr(f"aggregate({covered}, 0L, (a, b) -> a + b)")
    )


def _with_quality_metrics(texts: DataFrame, rules: QualityRules) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    split = with_columns_evaluated_once(
        with_columns_evaluated_once(texts, words=split_into_words(col("text"))),
        lines=lines,
    )
    n_words = size("words").cast("long")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return _with_repeated_word_count(
        _with_character_classes(split), rules.repeat_window
    ).withColumns(
        {
            "n_words": n_words,
            "word_chars": length(concat_ws("", "words")).cast("long"),
            "n_symbols": regexp_count("conspicuous", lit(SYMBOLS)).cast("long"),
            "n_dup_lines": expr("bigint(size(lines) - size(array_distinct(lines)))"),
            "base_failed": (n_words < rules.min_words) | is_repetitive,
        }
    )


def _reference_distances(references: Column, rules: QualityRules) -> Column:
    """The distances of a measured text from each of an array of references, led by their combined ``divergence``."""

    def with_hits(reference: Column) -> Column:
        listed = array(array_join(reference.common_words, ","))
        bins = transform(
            listed,
            lambda common: transform("words", lambda word: find_in_set(word, common)),
        )[0]
        return reference.withField("hits", array_remove(bins, 0))

    def distances(reference: Column) -> Column:
        hits = reference.hits
        n_hits = size(reference.hits)
        counts = transform(
            reference.common_words,
            lambda _, at: n_hits - size(array_remove(hits, at + 1)),
        )
        by_words = jensen_shannon_distance(
            array_append(counts, size("words") - n_hits), reference.word_shares
        )
        return struct(
            reference.lang.alias("reference_lang"),
            jensen_shannon_distance(col("classes"), reference.classes).alias(
                "class_distance"
            ),
            when(col("n_words") >= rules.min_histogram_words, by_words).alias(
                "word_distance"
            ),
        )

    def ranked(found: Column) -> Column:
        divergence = (
            found.class_distance**2 + coalesce(found.word_distance, lit(0.0)) ** 2
        )
        fields = (
            found[name].alias(name)
            for name in ("reference_lang", "class_distance", "word_distance")
        )
        return struct(divergence.alias("divergence"), *fields)

    return transform(transform(transform(references, with_hits), distances), ranked)


def _divergence_threshold(rules: QualityRules) -> Column:
    """The greatest divergence at which a measured text is near a reference."""
    # The divergence, in bits, that a sample of n words is expected to have from its own distribution.
    chance = try_divide(
        lit((N_CLASSES + rules.n_common_words - 1) / (8 * math.log(2))), "n_words"
    )
    return rules.max_distance**2 + chance


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed once, and only where that expression is needed."""
    return transform(array(value), use)[0]


def _top_common_words(rules: QualityRules) -> Column:
    """A measured text's common plain words from the commonest down, filled up with empty ones."""
    least = 1 + col("n_words") * rules.min_common_share

    def by_count(in_order: Column) -> Column:
        def if_last(word: Column, at: Column) -> Column:
            return when(~word.eqNullSafe(get(in_order, at + 1)), at)

        def counted(lasts: Column) -> Column:
            def entry(last: Column, number: Column) -> Column:
                count = last - coalesce(get(lasts, number - 1), lit(-1))
                return struct(count.alias("n"), in_order[last].alias("word"))

            return sort_array(
                F.filter(transform(lasts, entry), lambda own: own.n >= least), asc=False
            ).word

        return _let(array_compact(transform(in_order, if_last)), counted)

    ranked = _let(
        sort_array(F.filter("words", lambda word: word.rlike(_PLAIN_WORD))), by_count
    )
    return concat(ranked, array_repeat(lit(""), rules.n_common_words))


def _fallback_distances(others: Column, rules: QualityRules) -> Column:
    """The distances of a measured text from the nearest of an array of references that could change its verdict."""

    def may_help(other: Column) -> Column:
        return isnull("own") | (
            jensen_shannon_distance(col("classes"), other.classes) ** 2
            <= _divergence_threshold(rules)
        )

    def in_own_words(common: Column) -> Column:
        def translated(other: Column) -> Column:
            return other.withField(
                "common_words", F.slice(common, 1, size(other.common_words))
            )

        return transform(others, translated)

    helpful = when(col("is_rare"), _let(_top_common_words(rules), in_own_words))
    return array_min(
        _reference_distances(helpful.otherwise(F.filter(others, may_help)), rules)
    )


def _with_fallback_distances(
    texts: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add the ``second`` opinion of all references on the texts ``in_doubt``.

    One block of references travels with the plan. Several are joined to those texts, and the nearest of all is kept.
    """
    n_blocks = math.ceil(references.count() / max(rules.second_opinions, 1))
    if n_blocks <= 1:
        as_json = ", ".join(
            text for (text,) in references.select(to_json("reference")).collect()
        )
        others = from_json(lit(f"[{as_json}]"), f"array<{_REFERENCE}>")
        return texts.withColumn(
            "second", when(col("in_doubt"), _fallback_distances(others, rules))
        )

    by_block = references.groupBy(hash_bucket(n_blocks, "lang").alias("block"))
    blocks = materialize(by_block.agg(collect_list("reference").alias("others")))
    # Stored numbers lead the opinions back to their rows, even to repeated ones and those without an id.
    number = monotonically_increasing_id().alias("number")
    words = expr("if(in_doubt, words, NULL) AS words")
    numbered = materialize(
        texts.select(
            "row",
            *_METRIC_COLUMNS,
            "classes",
            "own",
            "is_rare",
            "in_doubt",
            words,
            number,
        )
    )
    doubted = numbered.filter("in_doubt")
    every_block = explode(sequence(lit(0), lit(n_blocks - 1))).alias("block")
    asking = doubted.select(
        "number", "n_words", "words", "classes", "own", "is_rare", every_block
    )
    asked = salted_join(asking, blocks, "block")
    opinions = with_columns_evaluated_once(
        asked, second=_fallback_distances(col("others"), rules)
    )
    nearest = opinions.groupBy("number").agg(F.min("second").alias("second"))
    return union_by_name(
        [numbered.filter("NOT in_doubt"), doubted.join(nearest, "number", "left")]
    )


def _apply_quality_rules(
    docs: DataFrame, carried: Column, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    texts = docs.select(carried, _language_join_key(), text_or_empty().alias("text"))
    measured = _with_quality_metrics(
        salted_join(
            texts,
            references.select(_language_join_key(), "reference"),
            "language",
            "left",
        ),
        rules,
    )
    limit = _divergence_threshold(rules)

    has_words = col("n_words") > 0
    has_reference = col("reference").isNotNull()
    own = with_columns_evaluated_once(
        measured,
        own=when(
            has_words & has_reference,
            _reference_distances(array("reference"), rules)[0],
        ),
    )
    in_doubt = ~col("base_failed") & coalesce(col("own.divergence") > limit, lit(True))
    is_rare = col("language.lang").isNotNull() & ~has_reference
    both = _with_fallback_distances(
        own.withColumns({"in_doubt": in_doubt, "is_rare": is_rare}), references, rules
    )
    is_near = coalesce(col("nearest.divergence") <= limit, lit(True))
    return with_columns_evaluated_once(
        both, nearest=F.least("own", "second")
    ).withColumn("kept", ~col("base_failed") & is_near)
