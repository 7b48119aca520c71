"""Test that word-by-word encoding matches the tokenizer libraries' output on whole texts."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from reelwise.llm import encoders
from reelwise.llm.inputs import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from reelwise.llm.token_counts import TokenizerFile
from tests.llm.corpora import edge_case_rows, generate_prose

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "a",
    "the",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "▁",
    "🎬",
    "\x00",
    "<|endoftext|>",
    "<s>",
]
TEXT_FRAGMENTS += [
    "\r",
    "\x85",
    "\u2003",
    "\u0301",
    ",",
    "_",
    "|",
    "<",
    "×",
    "²",
    "я",
    "ע",
    "中",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=8
)


@pytest.fixture(
    scope="module",
    params=[
        (BYTE_TOKENIZER, False),
        (BYTE_TOKENIZER, True),
        (PIECE_MODEL, True),
        ("word_bpe_49k.json", False),
    ],
    ids=str,
)
def assert_as_the_library(request):
    name, special_as_text = request.param
    encoder = encoders._LazyEncoder(
        TokenizerFile.read(tokenizer_path(name)), special_as_text
    ).encoder
    assert encoder.is_word_by_word == (name in (BYTE_TOKENIZER, PIECE_MODEL))
    if name == PIECE_MODEL:
        reference_encode = SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        tokenizer.encode_special_tokens = special_as_text

        def reference_encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
            map(reference_encode, texts)
        )

    return assert_matches_reference


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_matches_library_on_mixed_whitespace_punctuation_and_special_tokens(
    assert_as_the_library, texts
):
    assert_as_the_library(texts)


def test_matches_library_on_edge_cases_and_long_texts(assert_as_the_library):
    assert_as_the_library([text or "" for _, text, *_ in edge_case_rows()])


def test_matches_library_on_low_code_points_before_word_boundaries(
    assert_as_the_library,
):
    word_starts = (" a", "  a", "\na", "\n\na", "\r\n", ".", "...", "'s", '",')
    assert_as_the_library(
        [
            f"a{chr(code_point)}{word_start}"
            for code_point in range(0x880)
            for word_start in word_starts
        ]
    )


def test_word_is_cached_once_regardless_of_following_text():
    encoder = encoders._LazyEncoder(
        TokenizerFile.read(tokenizer_path(BYTE_TOKENIZER)), False
    ).encoder
    encoder.encode(pa.array([" café café, café.\nDa café\nDa"]))
    assert encoder._words.cast(pa.string()).to_pylist() == [
        "",
        " café",
        ",",
        ".",
        "\nDa",
    ]


def test_added_tokens_with_punctuation_or_newlines_are_not_split():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.add_tokens(["e.g", "a\nb", AddedToken("qq", single_word=True)])
    encoder = encoders._TokenizersEncoder(tokenizer.to_str().encode(), False)
    text = "so, e.g. a\nb qq_ qq, qq! end."
    assert (
        encoder.is_word_by_word
        and encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
    )


def test_cache_eviction_does_not_change_token_ids(assert_as_the_library, monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_BYTES", 5000)
    for seed in range(6):
        assert_as_the_library([generate_prose(seed), generate_prose(seed, lang="de")])
