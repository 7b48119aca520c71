"""Corpus tables and tokenizer files used by the named queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelwise.session import estimated_bytes, task_slots
from reelwise.sources.files import require_inputs

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Spark's minimum file split size, although this much text takes several seconds to process.
_MIN_SPLIT_BYTES = 4 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its stored schema, or raise ``FileNotFoundError`` if it is missing."""
    path = f"{data_dir}/{name}.parquet"
    require_inputs(spark, path)
    return spark.read.parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning by ``doc_id`` if it is too small to give every task slot a split."""
    docs = read_input(spark, data_dir, "documents")
    n_slots = task_slots(spark)
    return (
        docs.repartition(n_slots, "doc_id")
        if estimated_bytes(docs) < n_slots * _MIN_SPLIT_BYTES
        else docs
    )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)
