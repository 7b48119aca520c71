"""Tests for token counts, compared with the tokenizer libraries, and for the token count cache."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelwise.llm.inputs import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from reelwise.llm.token_counts import TokenizerFile, count_tokens
from reelwise.sources.tables import Table
from tests.llm.corpora import as_multiset, documents, edge_case_rows


def expected(count_fn):
    return as_multiset(
        (doc_id, len((text or "").encode()), count_fn(text or ""))
        for doc_id, text, *_ in edge_case_rows()
    )


def test_shared_cache_isolates_counts_per_tokenizer(odd_docs, tmp_path, no_broadcast):
    byte_tokenizer_path = tokenizer_path(BYTE_TOKENIZER)
    piece_model_path = tokenizer_path(PIECE_MODEL)
    tokenizer = Tokenizer.from_file(byte_tokenizer_path)
    processor = SentencePieceProcessor(model_file=piece_model_path)
    assert as_multiset(
        count_tokens(odd_docs, byte_tokenizer_path, str(tmp_path))
    ) == expected(
        lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    )
    assert as_multiset(
        count_tokens(odd_docs, piece_model_path, str(tmp_path))
    ) == expected(lambda text: len(processor.encode(text)))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_counts_match_library_for_whitespace_and_special_tokens(name):
    fragments = [
        *"   \n\t\r\xa0\u2003\x85\x1c\x7f",
        "a",
        "é",
        "7",
        "!",
        "'",
        "'s",
        "the",
        "🎬",
        "<|endoftext|>",
    ]
    rng, path = random.Random(1), tokenizer_path(name)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    tokenizer = Tokenizer.from_file(path)
    count_fn = TokenizerFile.read(path).counter()
    assert list(count_fn(pa.array(texts))) == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert list(count_fn(pa.array([""]))) == [0]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    path = tokenizer_path(BYTE_TOKENIZER)

    def get_token_counts(*texts):
        counts = count_tokens(
            documents(spark, enumerate(texts)), path, str(tmp_path), normalize=trim
        )
        return [row.n_tokens for row in counts.orderBy("doc_id").collect()]

    assert get_token_counts("a b", " a b ", "c", None, "") == [2, 2, 1, 0, 0]
    assert get_token_counts("c", "d e f", "d e f") == [1, 3, 3]
    assert get_token_counts("a b", "d e f") == [2, 3]
    cache = Table(spark, f"{tmp_path}/{TokenizerFile.read(path).digest()}")
    assert [cache.added(commit.label).count() for commit in cache.commits()] == [3, 1]


def test_empty_table(no_docs, tmp_path):
    assert count_tokens(
        no_docs, tokenizer_path(BYTE_TOKENIZER), str(tmp_path)
    ).isEmpty()
