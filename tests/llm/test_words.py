import base64
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS
from tickloom.llm.arrays import slice_by_size
from tickloom.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from tickloom.llm.words import Words, build_char_class_table, rolling_hashes

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x00",
    "\x1c",
    "'s",
    "'",
    ".",
]
TEXT_FRAGMENTS += [
    "a",
    "the",
    "longerword",
    "é",
    "ß",
    "я",
    "語",
    "\U0001f600",
    "7",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)
LETTERS = build_char_class_table(r"\p{L}")


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_word_splitting_matches_regex(texts, letters_only):
    words = Words.split(
        pa.array(["cut off", *texts])[1:], LETTERS if letters_only else None
    )
    pattern = (
        regex.compile(r"\p{L}+") if letters_only else re.compile(r"[^\x20\x09-\x0d]+")
    )
    expected = [pattern.findall(text) for text in texts]
    codes, vocabulary = words.encode()
    assert words.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(codes).to_pylist() == sum(expected, [])
    assert (
        len(set(zip(codes, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )
    starts = [match.start() for text in texts for match in pattern.finditer(text)]
    assert words.code_point_offsets(words.starts, words.owners).tolist() == starts


def test_long_words_are_hashed_without_truncation():
    words = [
        "a" * 100 + "b",
        "a" * 100 + "c",
        "b" * 8 + "a" * 8,
        "a" * 8 + "b" * 8,
        "a",
        "a\0",
    ]
    assert len(set(Words.split(pa.array(words)).hashes())) == len(words)


@settings(deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=40), st.integers(1, 13))
def test_rolling_hashes_match_iff_windows_are_equal(words, width):
    hashes = rolling_hashes(
        Words.split(pa.array([" ".join(words)])).hashes(), width
    ).tolist()
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_slices_respect_size_limit_except_for_oversized_rows():
    slices = slice_by_size(np.array([4, 6, 0, 25, 3, 8]), 10)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def encode_to_ids(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(packed, encoder.id_type).tolist() for packed in encoded]


@pytest.fixture(scope="module")
def byte_pair():
    tokenizer = Tokenizer.named()
    lines = map(bytes.split, tokenizer.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokenizer.load(), reference


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_deduplicated_word_encoding_matches_tiktoken(byte_pair, texts):
    encoder, reference = byte_pair
    assert encode_to_ids(encoder, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_long_character_runs_are_encoded_losslessly(byte_pair):
    encoder, reference = byte_pair
    runs = [
        f"a{whitespace * n}{suffix}"
        for whitespace in " \n"
        for n in range(254, 260)
        for suffix in ("", "b")
    ]
    assert encode_to_ids(encoder, runs) == [
        reference.encode_ordinary(text) for text in runs
    ]
    long_runs = [f"a {character * 1_200_000}b" for character in " x7!"]
    assert [
        reference.decode(ids) for ids in encode_to_ids(encoder, long_runs)
    ] == long_runs


def test_other_vocabulary_formats_match_reference_libraries():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["an <|endoftext|> inside"]
    hf_tokenizer, sp_tokenizer = map(
        Tokenizer.named, ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    hf_reference = tokenizers.Tokenizer.from_buffer(hf_tokenizer.content)
    assert [
        hf_reference.decode(ids) for ids in encode_to_ids(hf_tokenizer.load(), texts)
    ] == texts
    sp_reference = sentencepiece.SentencePieceProcessor(
        model_proto=sp_tokenizer.content
    )
    assert encode_to_ids(sp_tokenizer.load(), texts) == sp_reference.encode(texts)
    assert (hf_tokenizer.load().end_of_text, sp_tokenizer.load().end_of_text) == (
        50256,
        2,
    )
    with pytest.raises(ValueError, match="none of"):
        Tokenizer("words.txt", b"").load()
