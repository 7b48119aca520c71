"""Tests for the named corpus queries and the corpus pipeline, run on the sample tables."""

import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from reelwise.llm import pieces, queries, stages
from reelwise.llm.__main__ import main
from reelwise.llm.inputs import PIECE_MODEL, read_documents, read_input, tokenizer_path
from reelwise.sources.files import materialize
from reelwise.sources.tables import read_published
from tests.llm.corpora import as_multiset, documents, generate_prose
from tests.support import assert_rows_equal, capture_executed_plans


@pytest.mark.parametrize("name", ["nearest_embeddings", "deduplicated_lines"])
def test_query_matches_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for view in "documents", "embeddings":
        connection.execute(f"CREATE VIEW {view} AS FROM '{small_dir}/{view}.parquet'")
    result = getattr(queries, name)(spark, small_dir)
    expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        (
            queries.license_scan,
            "(n_base > 0) = (base_labels <> '') AND (n_base = 0) = isnull(first_word)",
        ),
        (
            queries.token_counts,
            "n_tokens <= n_bytes AND over_limit = (n_tokens > 1024)",
        ),
        (queries.sampled_pieces, "lossless"),
        (
            queries.language_model_scores,
            "score < 0 AND base_score < 0 AND (held_out OR n_known = n_tokens)",
        ),
        (
            queries.simhash_groups,
            "component_id <= doc_id AND fingerprint RLIKE '^[0-9a-f]{16}$'",
        ),
        (queries.source_mix, "taken <= 3 * size AND target <= 3 * source_size"),
    ],
)
def test_query_returns_one_valid_row_per_document(spark, small_dir, query, holds):
    expected = read_documents(spark, small_dir).selectExpr("doc_id", "true")
    assert as_multiset(
        query(spark, small_dir).selectExpr("doc_id", holds)
    ) == as_multiset(expected)


@pytest.mark.parametrize(
    "query",
    [queries.license_scan, queries.deduplicated_lines, queries.quality_verdicts],
)
def test_query_plans_have_no_python_udfs_or_cross_joins(
    spark, small_dir, monkeypatch, query
):
    plans = capture_executed_plans(monkeypatch, lambda: query(spark, small_dir))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_detects_held_out_toxic_documents(spark, medium_dir):
    labels = read_input(spark, medium_dir, "labels")
    scored = queries.toxicity_scores(spark, medium_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]
    )


def test_quality_verdicts_match_labels(spark, medium_dir):
    labelled_verdicts = queries.quality_verdicts(spark, medium_dir).join(
        read_input(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in labelled_verdicts.collect()
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_cli_publishes_result_or_reports_missing_input(
    spark, small_dir, tmp_path, capsys
):
    assert main(["token_counts", "--data", small_dir, "--output", str(tmp_path)]) == 0
    assert (
        read_published(spark, f"{tmp_path}/result").count()
        == read_documents(spark, small_dir).count()
    )
    assert main(["token_counts", "--data", "absent", "--output", str(tmp_path)]) == 1
    assert (
        tmp_path / "cache"
    ).is_dir() and "absent/documents.parquet" in capsys.readouterr().err


def test_every_stage_takes_effect_and_output_decodes_to_mixed_corpus(spark, small_dir):
    tables = [read_documents(spark, small_dir)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        tables.append(materialize(stage(spark, tables[-1], small_dir)))
    raw, filtered, line_deduped, doc_deduped, mixed = (
        as_multiset(docs.select("doc_id", "text")) for docs in tables
    )
    assert all(docs.dtypes == tables[0].dtypes for docs in tables)
    assert (
        filtered < raw
        and len(line_deduped) == len(filtered)
        and line_deduped != filtered
        and doc_deduped < line_deduped
    )
    assert mixed.keys() < doc_deduped.keys() and 1 < max(mixed.values()) <= 3
    assert (
        as_multiset(
            pieces.decode(
                corpus_pipeline.run(spark, small_dir), tokenizer_path(PIECE_MODEL)
            )
        )
        == mixed
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_table(spark, odd_docs, no_docs, stage):
    result = stage(spark, odd_docs, "")
    assert result.collect() and stage(spark, no_docs, "").isEmpty()
    assert result.dtypes == odd_docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]


def test_document_copies_get_distinct_deterministic_encodings(spark):
    docs = documents(spark, [(1, generate_prose(1))] * 3 + [(2, "one")] * 5000)
    first_run, second_run = (
        stages.encode_pieces(spark, df, "").collect()
        for df in (docs, docs.repartition(3))
    )
    assert sorted(row[:2] for row in first_run) == [
        (1, 1),
        (1, 2),
        (1, 3),
        *((2, copy) for copy in range(1, 5001)),
    ]
    assert len(
        {tuple(row.piece_ids) for row in first_run if row.doc_id == 1}
    ) == 3 and sorted(first_run) == sorted(second_run)


def test_pipeline_handles_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
