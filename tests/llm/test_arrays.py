"""Test the vectorised text helpers against a pure Python reference implementation."""

import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leaselens.llm.arrays import blocks, from_binary, word_hashes

UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"


def reference_tokenize(text):
    spaced_text = re.sub(f"([{UNSPACED_SCRIPT_RANGES}])", r" \1 ", text)
    runs = groupby(
        spaced_text, lambda character: unicodedata.category(character)[0] in "LMN"
    )
    return [
        "".join(character.lower()[0] for character in run)
        for is_word, run in runs
        if is_word
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAbéÉ9 \n\0.-世😀", max_size=30) | st.text(max_size=10),
        min_size=1,
        max_size=6,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array([text.encode() for text in texts]))
    words = [word for text in texts for word in reference_tokenize(text)]

    assert np.diff(hashes.bounds).tolist() == [
        len(reference_tokenize(text)) for text in texts
    ]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_word_hashes_are_independent_of_text_length():
    short_hashes = word_hashes(pa.array([b"one Two \xff three"]))
    long_hashes = word_hashes(pa.array([b"one two three " * 100_000]))
    assert np.array_equal(long_hashes.values, np.tile(short_hashes.values, 100_000))


def test_blocks_cover_each_text_once_and_isolate_oversized_texts():
    texts = pa.array([b"aa", b"", b"bb", b"x" * 50, b"c", b"", b"", b""])
    assert [(block.start, block.stop) for block in blocks(texts, 4, 3)] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]
    assert from_binary(texts[1:3], np.uint8).to_binary().to_pylist() == [b"", b"bb"]
