"""A blocked Bloom filter made of built-in functions (Putze, Sanders and Singler, 2007).

A key picks one block of 512 bits and sets one bit in each of its eight words. The filter is a table
with a row per block, so it is built by an aggregate and probed by one lookup and eight bit tests.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from leaselens.llm.columns import unique_column_name

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Those of the ``n_blocks`` that have a bit set, as rows of ``blocks``: ``block`` and its ``words``."""

    n_blocks: int
    blocks: DataFrame

    def possible_hits(self, rows: DataFrame, *key: str) -> DataFrame:
        """The rows whose key may be in the filter: all that are, and a few others. The rows are not shuffled."""
        block = unique_column_name(rows, "block")
        words = unique_column_name(rows, "words")
        probed = rows.join(
            broadcast(self.blocks.toDF(block, words)),
            col(block) == _block(key, self.n_blocks),
        )
        is_set = (
            col(words)[word].bitwiseAND(_bit_mask(key, word)) != 0
            for word in range(_WORDS_PER_BLOCK)
        )
        return probed.filter(reduce(and_, is_set)).drop(block, words)


def build_filter(
    keys: DataFrame, bits_per_key: int = 12, max_blocks: int = 1 << 19
) -> BlockedBloomFilter:
    """A filter of these rows, all of whose columns are the key. Twelve bits let about 0.5% of other keys through.

    ``max_blocks`` bounds what is broadcast, by default to 32 MB of bits. More keys than fit only raise
    the share of false positives.
    """
    n_blocks = min(max(ceil(keys.count() * bits_per_key / _BLOCK_BITS), 1), max_blocks)
    words = array(
        *(bit_or(_bit_mask(keys.columns, word)) for word in range(_WORDS_PER_BLOCK))
    )
    blocks = keys.groupBy(_block(keys.columns, n_blocks).alias("block")).agg(
        words.alias("words")
    )
    return BlockedBloomFilter(n_blocks, blocks)


def _block(key: tuple[str, ...] | list[str], n_blocks: int) -> Column:
    return pmod(F.hash(*key), lit(n_blocks))


def _bit_mask(key: tuple[str, ...] | list[str], word: int) -> Column:
    place = shiftright(xxhash64(*key), 6 * word).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), place)
