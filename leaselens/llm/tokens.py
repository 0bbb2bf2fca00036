"""Encode batches of text to token ids with a byte-level BPE tokenizer, encoding each distinct word only once.

These tokenizers pre-tokenize text into words before merging bytes, so a word's ids don't depend on its
neighbours. Texts are therefore split at guaranteed pre-tokenizer boundaries, and the ids of each
segment are cached. The result is identical to encoding whole texts, but several times faster.
"""

import json
import os
import re
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leaselens.llm.arrays import RaggedArray, from_binary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 32

# Byte-level vocabulary mapping: visible bytes keep their code point, and the rest are numbered from U+0100.
_IS_NON_PRINTABLE = np.array(
    [not chr(byte).isprintable() or chr(byte) == " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_NON_PRINTABLE, 255 + _IS_NON_PRINTABLE.cumsum(), np.arange(256)
).astype("<u2")

# This byte never occurs in valid UTF-8, so no tokenizer has a merge rule for it.
_SEPARATOR = 0xFF

# Matches a single pre-token: Basic Latin and Latin-1 letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a local file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The JSON is serialized with the tasks, so executors don't need the file. Raises ValueError if the
    tokenizer's encoding of a word could depend on its neighbours.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "only a byte-level tokenizer that neither normalizes, adds nor strips spaces is supported"
        )
    return tokenizer_json


def get_token_id_dtype(tokenizer_json: str) -> str:
    """Return the smallest unsigned dtype (16 or 32 bits) that fits all of the tokenizer's ids."""
    return (
        "<u2"
        if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16
        else "<u4"
    )


class WordEncoder:
    """Per-task encoder with a word cache. As in the tokenizer itself, special tokens in a text map to their ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts to token ids. Texts must be non-null and valid UTF-8."""
        data = from_binary(texts, np.uint8)
        split_points = _find_safe_split_points(data, self._special)
        ids = self._ids_of(RaggedArray(data.values, split_points).to_binary())
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, data.bounds)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        if len(self._words) > _MAX_CACHE_SIZE:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(self._words[num_cached:].cast(pa.string()))]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encode = self._tokenizer.encode
        non_plain_ids = [
            encode(word, add_special_tokens=False).ids
            for word in words.filter(~is_plain).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                pa.array(non_plain_ids, self._ids.type),
                self._encode_plain(words.filter(is_plain)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode plain words in batches directly with the BPE model, which is much cheaper than pre-tokenizing them."""
        data = from_binary(words, np.uint8)
        text = (
            _BYTE_TO_UNICODE[np.insert(data.values, data.bounds[1:], _SEPARATOR)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (data.bounds + np.arange(len(data.bounds)))[
            :-1:_WORDS_PER_CALL
        ].tolist()
        token_batches = (
            self._tokenizer.model.tokenize(text[start:end])
            for start, end in pairwise([*starts, len(text)])
        )
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(token_batches)), np.uint32
        )
        word_ends = np.flatnonzero(
            ids == self._tokenizer.token_to_id(chr(_BYTE_TO_UNICODE[_SEPARATOR]))
        )
        return pa.LargeListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )


def _find_safe_split_points(
    texts: RaggedArray, special_tokens: list[bytes]
) -> np.ndarray:
    """Return the byte offsets of text boundaries and of positions where the tokenizer splits regardless of context."""
    byte_values = np.arange(256)
    letter_lookup = np.array([chr(byte).isalpha() for byte in byte_values]) & (
        byte_values < 128
    )
    non_space_lookup = (byte_values > 32) & ~np.isin(
        byte_values, _UNICODE_SPACE_LEAD_BYTES
    )

    data = texts.values
    is_letter = letter_lookup[data]
    is_non_space = non_space_lookup[data]
    is_ascii = data < 128
    is_split = np.zeros(len(data) + 1, bool)
    # Split before a word's leading space, after a word's last letter, and after an isolated line feed.
    is_split[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & is_ascii[1:]
    is_split[2:-1] |= (
        is_non_space[:-2] & is_ascii[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    for token in special_tokens:
        for match in re.finditer(re.escape(token), data.data):
            is_split[max(match.start() - 1, 0) : match.end()] = False
    is_split[texts.bounds] = True
    return np.flatnonzero(is_split)
