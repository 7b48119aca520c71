"""Helpers for processing Arrow batches of text within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from reelwise.functions.arrays import iter_run_slices

# Target bytes of text per batch. Longer documents are never split.
BYTES_AT_ONCE = 2 << 20

# Matches the seed of Spark's ``xxhash64``, so Python and the JVM hash a string to the same value.
XXH64_SEED = 42


def keyed_schema(df: DataFrame, columns: str) -> StructType:
    """Return a nullable schema with the ``key`` field of ``df`` followed by ``columns``, a DDL string."""
    return StructType([df.schema["key"], *StructType.fromDDL(columns)]).toNullable()


def map_keyed_batches(df: DataFrame, func: Callable, columns: str) -> DataFrame:
    """Run ``mapInArrow`` with a function that passes through the ``key`` column and adds ``columns``."""
    return df.mapInArrow(func, keyed_schema(df, columns))


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``BYTES_AT_ONCE`` bytes of ``text``, whatever the document size."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            )
            yield from (
                batch[rows] for rows in iter_run_slices(end_offsets // BYTES_AT_ONCE)
            )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts as one flat binary array, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return words.filter(is_word), np.bincount(text_indices, minlength=len(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string."""
    digests = map(
        xxh64_intdigest, strings.to_numpy(zero_copy_only=False), repeat(XXH64_SEED)
    )
    return np.fromiter(digests, np.uint64, len(strings))


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
