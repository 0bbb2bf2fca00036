"""A size-capped Bloom filter that tasks use to prefilter 64-bit hashes before emitting rows."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# The filter allocates a 64-bit word per hash, up to this cap (32 MB). Beyond it, only the false positive rate grows.
MAX_SIEVE_WORDS = 1 << 22


def build_bloom_filter(hashes: DataFrame, expected_count: int) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of about ``expected_count`` hashes.

    Each hash sets three bits in one word. The words are aggregated in Spark.
    """
    num_words = min(1 << expected_count.bit_length(), MAX_SIEVE_WORDS)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    word_index = shiftright("hash", 32).bitwiseAND(num_words - 1).alias("index")
    nonzero_words = (
        hashes.toDF("hash")
        .groupBy(word_index)
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words)


def passes(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the signed hashes that may be in the Bloom filter. There are no false negatives."""
    words = bloom_filter[(hashes >> 32) & (len(bloom_filter) - 1)]
    return (words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & (
        words >> (hashes >> 12 & 63)
    ) & 1 == 1
