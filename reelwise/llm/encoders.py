"""Encode texts to the same token ids as the tokenizer's own library, without adding tokens, truncating or padding.

Most tokenizers always split at a space that follows a visible character. Byte-level tokenizers also split at a line
break in that position, and at punctuation that follows a letter or digit. For these tokenizers, a worker encodes each
distinct *word* between two such boundaries once and caches its ids. All other tokenizers encode whole texts.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelwise.functions.arrays import lengths_to_offsets
from reelwise.llm.text_batches import from_bytes, hash_strings, to_bytes
from reelwise.llm.token_counts import TokenizerFile, supports_per_word_encoding
from reelwise.session import broadcast_object

# Size of a worker's word cache, at about 50 bytes per word, and number of buckets in the hash table that indexes it.
REMEMBERED_BYTES = 32 << 20
HASH_CELLS = 1 << 22

# Number of uncached words encoded per tokenizer library call.
WORDS_PER_CALL = 16

ID_TYPE = np.dtype("<u4")

_SPACE_MARK = "▁"

# Bit flags for the character classes that can precede a word boundary, for code points up to the end of Cyrillic.
_VISIBLE, _ALPHANUMERIC = 1, 2
_KINDS = np.array(
    [
        _VISIBLE * (char.isprintable() and char != " ") | _ALPHANUMERIC * char.isalnum()
        for char in map(chr, range(0x500))
    ],
    np.uint8,
)


class Encoder(ABC):
    """A loaded tokenizer. ``surfaces`` holds the bytes of each token id. Some tokenizers prepend a space to every text."""

    def __init__(self, surfaces: list[bytes], adds_space: bool, is_word_by_word: bool):
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = pc.binary_length(self.surfaces).to_numpy()
        self.adds_space = adds_space
        self.is_word_by_word = is_word_by_word
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._rows = np.zeros(HASH_CELLS, np.int32)
        self._starts_after = np.zeros(0x100, np.uint8)
        self._starts_after[ord(" ")] = _VISIBLE

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and each text's offset into it."""
        if not self.is_word_by_word:
            return self._encode_whole(texts)
        data, offsets = to_bytes(self._as_spelled(texts))
        if not len(data):
            return np.empty(0, ID_TYPE), offsets
        is_boundary = self._word_starts(data)
        # Keep a trailing space with its word: on its own it would be an empty text to a tokenizer that adds a prefix space.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes(data, word_offsets).dictionary_encode()
        ids, bounds = to_bytes(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            bounds[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each text's token ids to bytes."""
        data, bounds = to_bytes(self.surfaces.take(ids))
        return from_bytes(data, bounds[offsets])

    @abstractmethod
    def _call_library(self, text: str) -> list[int]: ...

    def _as_spelled(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts to the form that their token ids will decode to."""
        return texts

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries over all offsets of a UTF-8 buffer, including the end offset."""
        candidates = np.flatnonzero(self._starts_after.take(data[1:]) > 0) + 1
        lead_byte = data[candidates - 2].astype(np.int16)
        last_byte = data[candidates - 1]
        prev_code_point = np.where(
            last_byte < 0x80,
            last_byte,
            (lead_byte >> 5 == 0b110) * ((lead_byte & 0x1F) << 6 | last_byte & 0x3F),
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[candidates] = (
            _KINDS[prev_code_point * (prev_code_point < len(_KINDS))]
            & self._starts_after[data[candidates]]
        )
        return is_start

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._call_library(text)
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            np.fromiter(map(len, id_lists), int)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words. A full cache evicts its newer half, since frequent words appear first."""
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        buckets = hash_strings(words) % HASH_CELLS
        rows = self._rows[buckets] % len(self._words)
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        if len(new_words := words.filter(is_miss)):
            rows[is_miss] = self._rows[buckets[is_miss]] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return self._ids.take(rows)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenating them at guaranteed token boundaries and splitting the ids by byte offset."""
        data, offsets = to_bytes(words)
        is_batch_boundary = ~self._word_starts(data)[offsets]
        is_batch_boundary[::WORDS_PER_CALL] = True
        concatenated = pc.binary_replace_slice(
            from_bytes(data, offsets[is_batch_boundary]), 0, int(self.adds_space), b""
        )
        ids, _ = self._encode_whole(concatenated)
        return from_bytes(
            ids,
            ID_TYPE.itemsize
            * np.searchsorted(lengths_to_offsets(self.lengths[ids]), offsets),
        )


class _TokenizersEncoder(Encoder):
    def __init__(self, content: bytes, special_as_text: bool):
        # Each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text

        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        alphabet = _byte_alphabet()
        is_byte_level = isinstance(tokenizer.pre_tokenizer, ByteLevel)
        surfaces = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            is_byte_encoded = is_byte_level and token_id not in added_tokens
            surfaces[token_id] = (
                token.translate(alphabet).encode("latin-1")
                if is_byte_encoded
                else _piece_bytes(token)
            )
        has_every_byte = all(chr(code_point) in vocabulary for code_point in alphabet)
        super().__init__(
            surfaces, False, has_every_byte and supports_per_word_encoding(tokenizer)
        )
        self._starts_after[list(b"\t\n\r")] = _VISIBLE
        # Single-word added tokens treat an underscore as a word character, and added tokens must never be split.
        self._starts_after[list(punctuation.replace("_", "").encode())] = _ALPHANUMERIC
        self._starts_after[
            list("".join(token.content for token in added_tokens.values()).encode())
        ] = 0

    def _call_library(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=content)
        surfaces = [
            _piece_bytes(processor.id_to_piece(token_id))
            for token_id in range(processor.get_piece_size())
        ]
        # Every common normalisation rule changes at least one of these characters.
        probe = " A  ﬁ\t\n é\x01 "
        only_adds_space = (
            processor.normalize(probe).replace(_SPACE_MARK, " ") == f" {probe}"
        )
        has_every_byte = processor.is_byte(processor.piece_to_id("<0x00>"))
        spans_words = any(re.search(rb"[!-\xff] ", surface) for surface in surfaces)
        adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        super().__init__(
            surfaces, adds_space, only_adds_space and has_every_byte and not spans_words
        )

    def _call_library(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def _as_spelled(self, texts: pa.Array) -> pa.Array:
        return add_prefix_space(pc.replace_substring(texts, _SPACE_MARK, " "))


@dataclass(frozen=True)
class _LazyEncoder:
    """A tokenizer file that each worker loads on first use."""

    file: TokenizerFile
    special_as_text: bool

    @cached_property
    def encoder(self) -> Encoder:
        if self.file.library == "sentencepiece":
            return _SentencePieceEncoder(self.file.content)
        return _TokenizersEncoder(self.file.content, self.special_as_text)


def broadcast_encoder(
    spark: SparkSession, path: str, special_as_text: bool = False
) -> Broadcast:
    """Broadcast a tokenizer file. Its ``value.encoder`` is an :class:`Encoder` that each worker reuses across tasks.

    With ``special_as_text``, special token strings are encoded as plain text.
    """
    return broadcast_object(
        spark, _LazyEncoder(TokenizerFile.read(path), special_as_text)
    )


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Cast the texts to binary and prepend a space to each non-empty one."""
    texts = texts.cast(pa.large_binary())
    return pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
    )


def _piece_bytes(piece: str) -> bytes:
    byte_match = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
    return (
        bytes.fromhex(byte_match[1])
        if byte_match
        else piece.replace(_SPACE_MARK, " ").encode()
    )


def _byte_alphabet() -> dict[int, int]:
    """Map a byte-level vocabulary's code points to bytes. Visible bytes map to themselves; the rest are numbered from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: byte for byte in visible} | dict(
        enumerate(sorted(set(range(0x100)) - visible), start=0x100)
    )
