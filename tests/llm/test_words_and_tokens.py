"""Test the array helpers against plain Python and the tokenizer library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmloom.llm import tokens
from filmloom.llm.batches import slice_batches
from filmloom.llm.tokens import Encoder, default_tokenizer_path
from filmloom.llm.words import Words, shingle_sets
from tests.llm.corpus import encode_text, split_words

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'sté9\x00\x1f\x85\xa0 　×語",
    "'ll",
    "  ",
    "longerthan8",
    "<|endoftext|>",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
TEXTS = st.lists(st.none() | TEXT, min_size=1)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.hashes().sizes.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})
    joined = words.joined(np.ones(len(words.starts), bool)).to_pylist()
    assert joined == [" ".join(row).encode() for row in expected]


def test_short_text_produces_single_shingle():
    texts = pa.array(["a b", "a  b ", "b a", "", None, "a b a b a b"])
    shingles = shingle_sets(Words.split(texts).hashes(), 3)
    assert shingles.sizes.tolist() == [1, 1, 1, 0, 0, 2]
    assert shingles[0] == shingles[1] != shingles[2]


def test_batch_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch(
        {"text": ["x" * 900, None, "y" * 5000, "", "z" * 900, "z" * 1200]}
    )
    assert [len(rows) for rows in slice_batches([batch, batch[:0]], "text", 2048)] == [
        2,
        1,
        2,
        1,
    ]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_chunked_encoding_preserves_token_ids(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [encode_text(text) for text in texts]


def test_encoding_is_correct_after_full_cache_resets(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 3)
    for text in ("some words to start with", "other words, to go on with"):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(text)


def test_other_tokenizer_types_encode_without_chunking():
    path = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    text = "Two  Words.\nMore!"
    encoded = Encoder(path.read_text(encoding="utf-8")).encode(pa.array([text, None]))
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert [ids.tolist() for ids in encoded] == [expected, []]
