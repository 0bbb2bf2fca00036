"""Compute exact word and phrase (n-gram) counts by language, one pass over the corpus at a time.

Tasks pre-aggregate the phrases in each block of text, keyed by their bytes, and Spark sums the partial
counts, so even a very common phrase shuffles only one row per task. Hashes are used only to filter which
phrases are emitted. All occurrences of a phrase hash alike, so collisions never affect a count.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_count,
    substr,
    substring_index,
    when,
)

from leaselens.distributed.scratch import scratch_table
from leaselens.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    blocks,
    sizes_to_offsets,
    from_binary,
    mix64,
    polynomial_hashes,
)
from leaselens.llm.memory import release_memory
from leaselens.llm.sieve import build_bloom_filter, passes

# Phrases never span a clause delimiter. Both kinds of delimiter end a word.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

# Lowercase the text and map each kind of delimiter to one byte. The period also separates phrase from language in a key.
_STOP, _SPACE = b". "
_NORMALIZATION_TABLE = bytes(
    _STOP if byte in CLAUSE_DELIMITERS else _SPACE if byte in WORD_DELIMITERS else byte
    for byte in range(256)
).lower()

_MAX_BLOCK_BYTES = 2 << 20

# A phrase length in words, and the word indices at which phrases of that length start.
_Occurrences = tuple[int, np.ndarray]


def count_unigrams_and_bigrams(texts: DataFrame, min_count: int) -> DataFrame:
    """Return the ``lang``, ``phrase``, number of ``words`` and ``count`` of each frequent unigram and bigram.

    ``texts`` must have non-null binary ``lang`` and ``text`` columns. The empty phrase holds the total word count.
    """
    return _count_frequent_phrases(texts, _find_unigrams_and_bigrams, min_count)


def count_extensions(
    texts: DataFrame, phrases: DataFrame, expected: int, min_count: int
) -> DataFrame:
    """Count the one-word left and right extensions of ``phrases``, with output like ``count_unigrams_and_bigrams``.

    ``expected`` is the approximate number of phrases, used to size the Bloom filter. Suffixes of two or more
    words are also extended to the right, since they become the suffixes of the longer phrases. False
    positives may add other phrases to the result, but their counts are also exact.
    """
    phrase_texts_df = phrases.select(
        col("lang").cast("binary"), col("phrase").cast("binary").alias("text")
    )
    bloom_filter = build_bloom_filter(
        phrase_texts_df.mapInArrow(_iter_extension_hashes, "hash bigint"), expected
    )
    try:
        return _count_frequent_phrases(
            texts,
            partial(
                _find_phrase_extensions,
                bloom_filter,
                phrases.agg(F.max("words")).first()[0],
            ),
            min_count,
        )
    finally:
        bloom_filter.destroy()


class _TokenBlock:
    """A tokenized batch of texts, with each word's byte offset (``starts``), clause (``piece``) and text index (``owns``)."""

    def __init__(self, texts: pa.RecordBatch) -> None:
        text = from_binary(texts["text"], np.uint8)
        self._data = np.frombuffer(
            np.insert(text.values, text.bounds, _STOP)
            .tobytes()
            .translate(_NORMALIZATION_TABLE),
            np.uint8,
        )
        self._in_word = (self._data != _STOP) & (self._data != _SPACE)
        self.starts, self._ends = (
            (np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1)
            .reshape(-1, 2)
            .T
        )
        self.piece = self._count_before(np.flatnonzero(self._data == _STOP))
        self.owns = self._count_before(text.bounds + np.arange(len(text.bounds))) - 1
        self._langs = texts["lang"]

    def _count_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(self.starts, byte_offsets), minlength=len(self.starts) + 1
        )[:-1].cumsum()

    def is_phrase(self, ngram_size: int) -> np.ndarray:
        """Return whether each window of ``ngram_size`` consecutive words lies within a single clause."""
        end_clauses = self.piece[ngram_size - 1 :]
        return self.piece[: len(end_clauses)] == end_clauses

    def hashes(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(n, hashes)`` for n = 2, 3, ... indefinitely, hashing the language and the n-gram starting at each word."""
        word_hashes = polynomial_hashes(self._data * self._in_word, self.starts)
        lang_hashes = np.array(
            [crc32(lang) for lang in self._langs.to_pylist()], np.uint64
        )
        ngram_hashes = lang_hashes[self.owns] * GOLDEN_GAMMA + word_hashes
        ngram_size = 1
        while True:
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[ngram_size:]
            ngram_size = ngram_size + 1
            yield ngram_size, mix64(ngram_hashes)

    def tally(self, occurrences: Iterator[_Occurrences]) -> Iterator[pa.RecordBatch]:
        """Yield the ``key`` and ``count`` of each distinct phrase in ``occurrences``."""
        words = RaggedArray(
            self._data[self._in_word], sizes_to_offsets(self._ends - self.starts)
        ).to_binary()
        for ngram_size, start_indices in occurrences:
            word_columns = (
                words.take(start_indices + offset) for offset in range(ngram_size)
            )
            phrases = (
                pc.binary_join_element_wise(*word_columns, b" ") if ngram_size else b""
            )
            keys = pc.binary_join_element_wise(
                phrases, self._langs.take(self.owns[start_indices]), b"."
            )
            if len(keys):
                yield pa.record_batch(keys.value_counts().flatten(), ["key", "count"])


def _count_frequent_phrases(
    texts: DataFrame,
    find_occurrences: Callable[[_TokenBlock], Iterator[_Occurrences]],
    min_count: int,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_token_blocks(batches):
            yield from block.tally(find_occurrences(block))
        release_memory()

    grouped_counts = texts.mapInArrow(
        count_partition, "key binary, count bigint"
    ).groupBy("key")
    frequent_df = grouped_counts.agg(F.sum("count").alias("count")).filter(
        col("count") >= min_count
    )
    key = col("key").cast("string")
    phrase = substring_index(key, ".", 1)
    word_count = when(phrase == "", 0).otherwise(regexp_count(phrase, lit(" ")) + 1)
    lang = substr(key, length(phrase) + 2)
    return scratch_table(
        frequent_df.select(
            lang.alias("lang"),
            phrase.alias("phrase"),
            word_count.alias("words"),
            "count",
        )
    )


def _iter_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    token_blocks = (
        _TokenBlock(batch[row_slice])
        for batch in batches
        for row_slice in blocks(batch["text"], _MAX_BLOCK_BYTES, len(batch))
    )
    return (block for block in token_blocks if len(block.starts))


def _find_unigrams_and_bigrams(block: _TokenBlock) -> Iterator[_Occurrences]:
    for ngram_size in range(3):
        yield ngram_size, np.flatnonzero(block.is_phrase(max(ngram_size, 1)))


def _iter_extension_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield Bloom filter keys: phrase and suffix hashes for right extensions, and remixed phrase hashes for left ones."""
    for block in _iter_token_blocks(batches):
        is_first = np.diff(block.piece, prepend=-1) != 0
        is_last = np.diff(block.piece, append=-1) != 0
        for ngram_size, hashes in block.hashes():
            suffix_starts = np.flatnonzero(
                block.is_phrase(ngram_size) & is_last[ngram_size - 1 :]
            )
            if not len(suffix_starts):
                break
            extension_hashes = np.concatenate(
                [
                    hashes[suffix_starts],
                    mix64(hashes[suffix_starts[is_first[suffix_starts]]]),
                ]
            )
            yield pa.record_batch({"hash": extension_hashes.view(np.int64)})


def _find_phrase_extensions(
    sieve: Broadcast, longest: int, block: _TokenBlock
) -> Iterator[_Occurrences]:
    for ngram_size, hashes in islice(block.hashes(), longest - 1):
        extends_right, extends_left = (
            passes(sieve.value, keys.view(np.int64))
            for keys in (hashes[:-1], mix64(hashes[1:]))
        )
        yield ngram_size + 1, np.flatnonzero(
            block.is_phrase(ngram_size + 1) & (extends_right | extends_left)
        )
