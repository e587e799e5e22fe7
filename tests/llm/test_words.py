"""Tests for splitting, hashing and tokenizing batches of text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapehouse.llm.arrays import iter_slices_by_size
from tapehouse.llm.queries import WORD_TOKENIZER, tokenizer_path
from tapehouse.llm.tokenizing import DocumentEncoder
from tapehouse.llm.words import Words, hash_strings, rolling_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

TEXTS = st.lists(st.text(" \t\n\x0b\x1c aB'sé́Σ1.") | st.text(), min_size=1, max_size=6)
ENCODER = DocumentEncoder.from_file(tokenizer_path(WORD_TOKENIZER), 7)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["sliced off", *texts, None])[1:])
    all_words = words.vocabulary.take(words.codes).to_pylist()
    words_by_text = [
        all_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [split_words(text) for text in [*texts, None]]


@given(st.lists(st.text("a\x00", max_size=20) | st.text()))
def test_string_hashes_match_iff_strings_are_equal(strings):
    hashes = hash_strings(pa.array(["sliced off", *strings])[1:]).tolist()
    assert hashes == [hash_strings(pa.array([string]))[0] for string in strings]
    assert len(set(hashes)) == len(set(strings))


@given(st.lists(st.sampled_from("abc"), min_size=4, max_size=200))
def test_rolling_hashes_match_iff_windows_are_equal(words):
    starts = np.arange(len(words) - 3)
    hashes = rolling_hashes(hash_strings(pa.array(words)), starts, 4).tolist()
    windows = [tuple(words[start : start + 4]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_slices_preserve_row_boundaries_and_order():
    slices = list(iter_slices_by_size(np.array([4, 4, 4, 50, 0, 1]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]


@settings(deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(library_ids, texts):
    offsets, ids = ENCODER.encode(pa.array(texts))
    expected = [[*library_ids(text), 7] for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_whitespace_handling(name):
    texts = EDGE_CASE_TEXTS[1:]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    offsets, ids = DocumentEncoder.from_file(tokenizer_path(name), 7).encode(
        pa.array(texts)
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
