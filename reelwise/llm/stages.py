"""Pipeline stages that turn a raw corpus into training tokens. Each takes a session, documents and a data directory.

All stages except the last preserve their input columns, including extra ones, and all accept an empty DataFrame.
See the underlying operators for how nulls, empty and long texts, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import line_dedup, mixing, pieces, quality, simhash
from reelwise.llm.corpus import number_duplicates
from reelwise.llm.inputs import PIECE_MODEL, tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones. Duplicate rows get the same result."""
    return quality.remove_low_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave each line that three documents share only in the last of them. Every row stays, even if it is emptied."""
    return line_dedup.remove_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample whole documents so that word counts per source follow the weights 1, 2, 3, 1, ... (null source last)."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as sampled SentencePiece ids, verified by decoding. A null text has null ids.

    Each ``copy`` of a duplicated document is sampled independently, so later epochs see different segmentations.
    """
    return pieces.encode(
        number_duplicates(docs), tokenizer_path(PIECE_MODEL), keys=("doc_id", "copy")
    )
