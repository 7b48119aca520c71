"""Tests for line deduplication, compared with a dictionary-based reference implementation."""

from collections import defaultdict

from reelwise.llm.line_dedup import dedup_lines, remove_duplicate_lines
from tests.llm.corpora import ascii_lower, as_multiset, documents, edge_case_rows


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_edge_case_rows(odd_docs, no_docs):
    assert as_multiset(dedup_lines(odd_docs)) == as_multiset(
        reference_line_dedup(edge_case_rows())
    )
    assert dedup_lines(no_docs).isEmpty()


def test_thresholds_skewed_line_and_long_duplicates(spark, no_broadcast):
    long_text = "\n".join(f"one of very many lines, number {i}" for i in range(30_000))
    texts = ["é" * 19, "🎬" * 20, "É" * 20 + "\n", long_text] * 3 + [
        "é" * 20,
        "in two documents only\n" * 3,
    ] * 2
    rows = list(
        enumerate(texts + [f"{i}\nthe footer of every page" for i in range(200)])
    )
    assert as_multiset(dedup_lines(documents(spark, rows))) == as_multiset(
        reference_line_dedup(rows)
    )


def test_remove_duplicate_lines_preserves_schema_and_updates_n_chars(spark):
    line = "a line that three documents share"
    docs = documents(
        spark, enumerate([line, f"own\n{line}", f"{line}\n{line}", None]), clashing=True
    )
    cleaned = remove_duplicate_lines(docs)
    assert cleaned.dtypes == docs.dtypes
    assert as_multiset(cleaned.select("text", "n_chars", "lines")) == as_multiset(
        [
            ("", 0, "extra"),
            ("own", 3, "extra"),
            (f"{line}\n{line}", 67, "extra"),
            (None, 0, "extra"),
        ]
    )
