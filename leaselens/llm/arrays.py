"""NumPy helpers for vectorized character- and word-level processing of text batches."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_WORDS_PER_BATCH = 1 << 17

# Half-open Unicode ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),
        (0x1000, 0x10A0),
        (0x1780, 0x1800),
        (0x2E80, 0xA000),
        (0xF900, 0xFB00),
        (0xFF66, 0xFFA0),
        (0x20000, 0x40000),
    ]
)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in one flat array. Row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def to_binary(self) -> pa.Array:
        """Serialize the rows to an Arrow binary array, one element per row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def from_binary(binary: pa.Array, dtype: np.dtype | str) -> RaggedArray:
    """Deserialize an Arrow binary array into rows of ``dtype`` values. The array must not contain nulls."""
    sizes = pc.binary_length(binary).to_numpy()
    if not sizes.any():
        return RaggedArray(np.empty(0, dtype), sizes_to_offsets(sizes))
    large = binary.cast(pa.large_binary())
    offsets = np.frombuffer(large.buffers()[1], np.int64)[
        large.offset : large.offset + len(large) + 1
    ]
    values = np.frombuffer(large.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ``[start, end]`` ranges into parallel arrays of range indices and values."""
    counts = ends - starts + 1
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(counts)[:-1])[range_ids],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def blocks(
    texts: pa.Array, max_bytes: int = 1 << 18, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of a batch limited to ``max_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes, max_rows)


def chunk_by_size(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Yield slices like ``blocks``, given precomputed row sizes."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def lowercase_code_points(
    texts: pa.Array, predicate: Callable[[str], bool]
) -> RaggedArray:
    """Decode UTF-8 texts to lowercase code points.

    Characters that fail ``predicate`` become zero, and every text is delimited by a zero on both sides.
    """
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "\0".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    lookup[present] = [
        ord(character.lower()[0]) if predicate(character) else 0
        for character in map(chr, present)
    ]
    return RaggedArray(
        lookup[code_points], sizes_to_offsets([len(text) + 1 for text in decoded])
    )


def _in_word(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Tokenize the texts and return a case-insensitive 64-bit hash of each word.

    A word is a run of letters, marks and digits. In scripts written without spaces, each character is a word.
    """
    code_points = lowercase_code_points(texts, _in_word)
    in_word = code_points.values != 0
    can_join = in_word.copy()
    high_idx = np.flatnonzero(
        code_points.values >= np.uint32(_UNSPACED_SCRIPT_RANGES[0])
    )
    can_join[high_idx] = (
        np.searchsorted(
            _UNSPACED_SCRIPT_RANGES, code_points.values[high_idx], side="right"
        )
        % 2
        == 0
    )
    word_starts = np.flatnonzero(in_word[1:] & ~(can_join[1:] & can_join[:-1])) + 1
    batch_offsets = np.append(word_starts[::_WORDS_PER_BATCH], len(in_word))
    hashes = np.empty(len(word_starts), np.uint64)
    for batch_idx, (start, end) in enumerate(zip(batch_offsets, batch_offsets[1:])):
        word_slice = slice(
            batch_idx * _WORDS_PER_BATCH, (batch_idx + 1) * _WORDS_PER_BATCH
        )
        hashes[word_slice] = polynomial_hashes(
            code_points.values[start:end], word_starts[word_slice] - start
        )
    return RaggedArray(hashes, np.searchsorted(word_starts, code_points.bounds))


def polynomial_hashes(code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word, modulo 2**64.

    Code points are weighted by powers of an odd base and summed per word. Each sum is divided by the power
    at the word's start, so the hash does not depend on the word's position.
    """
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    sums = np.add.reduceat(
        code_points * np.full(len(code_points), GOLDEN_GAMMA).cumprod(), word_starts
    )
    return mix64(sums * np.full(len(code_points), inverse).cumprod()[word_starts])
