"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, source mixing and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import stages
from reelwise.llm.inputs import read_documents
from reelwise.sources.files import discard, materialize, short_lived_tables

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("line_dedup", stages.drop_shared_lines),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("source_mixing", stages.mix_sources),
    ("sentencepiece_encoding", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor only reruns its active
    tasks. A stage's input and temporary tables are released as soon as its output is written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with short_lived_tables(spark):
            result = materialize(stage(spark, docs, sf_dir), lasting=True)
        discard(docs)
        docs = result
    return docs
