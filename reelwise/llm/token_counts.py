"""Token counts behind a cache of digests, so that a text is encoded once per tokenizer however often it comes."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, sha2, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelwise.functions.arrays import lengths_to_offsets
from reelwise.llm.corpus import text_or_empty
from reelwise.llm.text_batches import from_bytes, rebatch_by_text_size, to_bytes
from reelwise.operators.joins import fits_broadcast, salted_join
from reelwise.sources.files import discard, materialize
from reelwise.sources.tables import Table

# The library that reads each kind of tokenizer file.
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# The words whose counts a task remembers.
WORD_CACHE_SIZE = 500_000


class TokenizerFile(NamedTuple):
    """A tokenizer's content, which travels with the job; only the submitting machine needs the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        if Path(path).suffix not in LIBRARIES:
            raise ValueError(
                f"A tokenizer file must end in {' or '.join(LIBRARIES)}: {path}"
            )
        return cls(LIBRARIES[Path(path).suffix], Path(path).read_bytes())

    def digest(self) -> str:
        """Changes with the file's content and with the library's version, as the counts might."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[pa.Array], Sequence[int]]:
        """Counts the tokens of each of some texts, with nothing added, cut off or padded."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                len(processor.encode(text)) for text in texts.to_pylist()
            ]
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(text: str) -> int:
            return len(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])

        if supports_per_word_encoding(tokenizer):
            return partial(_count_by_words, lru_cache(WORD_CACHE_SIZE)(count))
        return lambda texts: [count(text) for text in texts.to_pylist()]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Per row: ``doc_id``, and the ``n_bytes`` and ``n_tokens`` of its normalised text.

    Texts are looked up in ``cache_dir`` by their SHA-256 and the tokenizer's digest. The distinct texts that are
    missing are encoded and appended in one commit, so a stopped run leaves the cache as it was. A null text is
    normalised to the empty one, and ``normalize`` may go further; what is hashed is exactly what is encoded.

    Long texts are encoded whole. Every row gets a result, also a repeated one or one without an id. Other columns
    are ignored, and an empty table gives an empty result.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    content = (
        coalesce(normalize(text_or_empty()), lit("")) if normalize else text_or_empty()
    )
    key = ["tokenizer_digest", "content_digest"]
    texts = docs.select("doc_id", content.alias("text")).withColumns(
        {
            "tokenizer_digest": lit(tokenizer.digest()),
            "content_digest": unhex(sha2("text", 256)),
        }
    )
    rows = materialize(
        texts.select("doc_id", octet_length("text").cast("long").alias("n_bytes"), *key)
    )

    # Each tokenizer has its own part of the cache, so a lookup does not read the counts of the others.
    cache = Table(docs.sparkSession, f"{cache_dir}/{tokenizer.digest()}")
    wanted = rows.select(*key).distinct()
    misses = materialize(
        wanted.join(cache.read(), key, "left_anti") if cache.exists() else wanted
    )
    if not (cache.exists() and misses.isEmpty()):
        unseen = _deduplicate_texts(
            texts.select("content_digest", "text"), misses.select("content_digest")
        )
        counts = unseen.mapInArrow(
            partial(_count_token_batches, tokenizer),
            "content_digest binary, n_tokens long",
        )
        cache.append(
            counts.withColumn("tokenizer_digest", lit(tokenizer.digest())),
            uuid.uuid4().hex,
        )
    discard(misses)
    return salted_join(rows, cache.read(), key).select("doc_id", "n_bytes", "n_tokens")


def _deduplicate_texts(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """One text per digest. Copies are dropped before the shuffle, and so are unwanted texts if few are wanted."""
    if fits_broadcast(digests):
        return texts.join(
            broadcast(digests), "content_digest", "left_semi"
        ).dropDuplicates(["content_digest"])
    return texts.dropDuplicates(["content_digest"]).join(
        digests.hint("shuffle_hash"), "content_digest"
    )


def supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Whether it always starts afresh at a space that follows a visible ASCII character, as byte-level BPE does."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    reach_further = any(
        token.lstrip or token.rstrip or " " in token.content for token in added
    )
    return is_byte_level and tokenizer.normalizer is None and not reach_further


def _count_by_words(count: Callable[[str], int], texts: pa.Array) -> np.ndarray:
    """The counts of whole texts as sums over their words, of which each distinct one is encoded once."""
    data, offsets = to_bytes(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    words = from_bytes(data, cuts).dictionary_encode()
    counts = np.fromiter(
        map(
            count,
            words.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False),
        ),
        int,
    )
    return np.diff(
        lengths_to_offsets(counts[words.indices.to_numpy()])[
            np.searchsorted(cuts, offsets)
        ]
    )


def _count_token_batches(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count = None
    for batch in rebatch_by_text_size(batches):
        count = count or tokenizer.counter()
        n_tokens = pa.array(count(batch["text"]), pa.int64())
        yield pa.record_batch(
            {"content_digest": batch["content_digest"], "n_tokens": n_tokens}
        )
