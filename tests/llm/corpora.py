"""Small test corpora. All content, including toxic and junk text, is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "words",
        "word",
        "lines",
        "line",
        "position",
        "place",
        "score",
        "size",
        "weight",
        "target",
        "n",
    ),
    *(
        "count",
        "rank",
        "fingerprint",
        "kept",
        "n_words",
        "n_tokens",
        "copies",
        "reference",
        "language",
        "seed",
    ),
    *(
        "label",
        "template",
        "is_toxic",
        "content_digest",
        "piece_ids",
        "dropped",
        "_salt",
        "_tile",
        "odd.name",
    ),
)

_FUNCTION_WORDS = {
    "en": "the of and to in is that it".split(),
    "de": "der die und von zu das für mit".split(),
}
_SYLLABLES = {
    "en": "ba to ri ne ka lo mi su ve da".split(),
    "de": "sch ung kei tä be ge zü pf ach lie".split(),
}


def generate_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words, with about thirty words per line."""
    rng = random.Random(seed)
    content_words = [
        "".join(syllables) for syllables in product(_SYLLABLES[lang], repeat=3)
    ]
    words = [
        rng.choice(_FUNCTION_WORDS[lang] if rng.random() < 0.3 else content_words)
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows covering nulls, empty and very long texts, ties and duplicates."""
    footer = "Released under the MIT License, as is all of this site."
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "one",
            "Two WORDS",
            "two words",
            "ÉCOLE İ ǅ école x y\x1cz\x85",
        ),
        *(
            "a▁b ▁",
            "<s> <|endoftext|> </s>",
            "nul\x00 and 🎬 映画 مرحبا",
            "  two  spaces  \r\n",
        ),
        generate_prose(1, 60_000),
        "la " * 30_000,
        "a" * 100_000,
        "".join(
            f"this is line number {number % 9000} of many\n" for number in range(20_000)
        ),
        *(f"{generate_prose(seed)}\n{footer}" for seed in (2, 3, 3)),
        f" {footer.upper()}\t\r\n{generate_prose(4)}\n{footer}",
    ]
    rows = [(i - 3, text, "en", f"s{i % 3}") for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[-1:] * 2,
        (2**63 - 1, generate_prose(5), None, None),
        (-(2**63), generate_prose(6), "xx", "É"),
        (None, f"{footer}\n{generate_prose(7)}", "en", None),
        (None, None, None, None),
        (5, generate_prose(8), "en", "s1"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or longer rows. If ``clashing``, add columns with conflicting names."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, padded_rows)
    return (
        docs.select(
            "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
        if clashing
        else docs
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
