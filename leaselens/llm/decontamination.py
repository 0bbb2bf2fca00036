"""Detect benchmark passages in training documents using spaced seeds, which tolerate word substitutions.

A *seed* is a hash of the words that a fixed mask selects from a short span of text, so it is
unaffected by substitutions at ignored positions. Documents and benchmark items are joined on
their seeds, and each hit is then verified by comparing the surrounding words.

A phrase shared by many items, such as a common instruction, would join all of them to every document that
contains it. Its seeds are *hot* (``crowded``), and both sides replace them with *full seeds*: hashes of the
entire surrounding windows, one per combination of ignored positions. Full seeds only match on true overlaps.
Items shorter than the window are matched the same way, using full seeds around any of their short n-grams.
See Ma, Tromp and Li, "PatternHunter" (2002), and Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration" (2005).
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
)

from leaselens.distributed.scratch import scratch_table
from leaselens.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    blocks,
    from_binary,
    mix64,
    word_hashes,
)
from leaselens.llm.columns import text_bytes
from leaselens.llm.memory import use_small_batches
from leaselens.llm.sieve import build_bloom_filter, passes

# A seed is hot if it occurs more than this many times in the benchmark. The threshold does not affect results.
_MAX_SEED_PLACES = 32

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words that match in all but at most ``substitutions`` positions.

    In ``masks``, 1 marks a hashed word and 0 an ignored one. The masks are rejected unless they are
    lossless: for every combination of substituted positions, some mask placement must avoid them all.

    A shorter item must occur in full, with proportionally fewer substitutions, rounded down. Items under ``min_words``,
    such as "yes", would flag every text and are skipped; see ``unchecked_items``. Set it to 1 to check those too.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")
    min_words: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.min_words <= self.window:
            raise ValueError("min_words must lie between 1 and the window")
        if not all(
            mask.startswith("1") and mask.endswith("1") and set(mask) <= {"0", "1"}
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and starts and ends with 1")
        placements = [
            {shift + position for position in _unmasked_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"no mask finds an overlap with substitutions at {replaced}"
                )

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def allowance(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the number of substitutions allowed in an overlap of ``length`` words (at most ``window``)."""
        return length * self.substitutions // self.window

    def full_masks(self, length: int) -> Iterator[str]:
        """Yield masks that span a whole overlap of ``length`` words, one per combination of substituted positions."""
        for replaced in combinations(range(length), self.allowance(length)):
            yield "".join(
                "0" if position in replaced else "1" for position in range(length)
            )

    def families(self, short_lengths: Sequence[int]) -> Iterator["_Family"]:
        """Yield the masks for full-window items, then a contiguous mask that hits any overlap with a shorter item."""
        yield _Family(self.masks, [self.window])
        if short_lengths:
            min_exact_run = min(
                length // (self.allowance(length) + 1)
                for length in range(self.min_words, self.window)
            )
            yield _Family(["1" * min_exact_run], short_lengths)


class _Family(NamedTuple):
    """A seed family: the ``masks`` used to detect overlaps of the given ``lengths``."""

    masks: Sequence[str]
    lengths: Sequence[int]


def _unmasked_positions(mask: str) -> list[int]:
    return [position for position, symbol in enumerate(mask) if symbol == "1"]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment of a document (``doc_id``, ``text``) with a benchmark item (``item_id``, ``text``).

    The overlap spans the document's words from ``first_word`` (zero-based) to ``end_word`` (exclusive), and
    starts at ``item_word`` in the item. Words are case-insensitive runs of letters and digits, or single
    characters in scripts written without spaces. Null and empty texts never match, texts are never
    truncated, and an empty input returns no rows. Duplicate rows and extra columns, regardless of their
    names, do not affect the result. Logs a warning if there are any ``unchecked_items``.

    The corpus is scanned once and never shuffled. A size-bounded Bloom filter drops nearly all of its seeds
    map-side, and the remaining seeds include the few context words needed to verify them.
    A passage shared by n documents and m items produces n * m rows; ``contamination_report`` avoids this fan-out.
    """
    hits = _verified_hits(*_build_seed_tables(documents, benchmark, rule), rule)
    shift = (col("at") - col("item_at")).alias("shift")
    alignments = hits.groupBy("doc_id", "item_id", shift).agg(*_overlap_bounds())
    return alignments.withColumn("item_word", col("first_word") - col("shift")).drop(
        "shift"
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``contaminated`` flag, based on overlaps as defined in ``find_overlaps``.

    For contaminated rows, ``item_id`` is the smallest matching item id, and ``first_word`` and ``end_word``
    bound all overlaps; otherwise these are null. Rows that share an id, including null, get the same result.
    The cost per document does not grow with the number of items that share a passage with it.
    """
    contaminated = _find_contaminated_ids(documents, benchmark, rule).withColumnRenamed(
        "doc_id", "leaked_id"
    )
    report = documents.select("doc_id").join(
        contaminated, col("doc_id").eqNullSafe(col("leaked_id")), "left"
    )
    return report.select(
        "doc_id",
        isnotnull("first_word").alias("contaminated"),
        "item_id",
        "first_word",
        "end_word",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Rows that share an id, including null, are dropped together."""
    contaminated_ids = scratch_table(
        _find_contaminated_ids(documents, benchmark, rule).select("doc_id")
    )
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def unchecked_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``item_id`` and word count (``words``) of items too short to check, including null and empty ones."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.diff(word_hashes(texts[rows]).bounds) for rows in blocks(texts)]
            )
        )

    word_count = count_words.asNondeterministic()(text_bytes("text")).alias("words")
    return benchmark.select("item_id", word_count).filter(col("words") < rule.min_words)


def _find_contaminated_ids(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per contaminated id. A full seed matches all its items, so only the smallest id is joined."""
    document_seeds, item_seeds = _build_seed_tables(documents, benchmark, rule)
    first_item = min_by(
        struct(*item_seeds.columns), struct(isnull("item_id"), "item_id")
    ).alias("first")
    unique_full_seeds = (
        item_seeds.filter("is_full").groupBy("seed").agg(first_item).select("first.*")
    )
    hits = _verified_hits(
        document_seeds, item_seeds.filter("NOT is_full").union(unique_full_seeds), rule
    )
    return hits.groupBy("doc_id").agg(
        F.min("item_id").alias("item_id"), *_overlap_bounds()
    )


def _build_seed_tables(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate document seeds and the benchmark seeds, with hot seeds replaced by full seeds."""
    use_small_batches(documents.sparkSession)
    items = benchmark.select(col("item_id").alias("id"), "text").distinct()
    if n_unchecked := unchecked_items(benchmark, rule).count():
        _logger.warning(
            "%d benchmark items have under %d words and are not looked for",
            n_unchecked,
            rule.min_words,
        )
    length = least("words", lit(rule.window)).alias("length")
    seed_counts = scratch_table(
        _extract_seeds(items, rule, range(rule.min_words, rule.window))
        .groupBy("seed", length)
        .count()
    )
    is_short = col("length") < rule.window
    short_lengths = [
        row.length
        for row in seed_counts.filter(is_short).select("length").distinct().collect()
    ]
    # A Bloom filter false positive marks the seed as hot on both sides of the join, so no matches are lost.
    hot_filter = _build_seed_filter(
        seed_counts.filter(is_short | (col("count") > _MAX_SEED_PLACES))
    )
    item_seeds = scratch_table(_extract_seeds(items, rule, short_lengths, hot_filter))
    benchmark_filter = _build_seed_filter(
        seed_counts.select("seed").union(item_seeds.filter("is_full").select("seed"))
    )

    # Materialize the seeds first: a task that both extracted and verified them would need two Python workers.
    texts = documents.select(col("doc_id").alias("id"), "text")
    document_seeds = scratch_table(
        _extract_seeds(texts, rule, short_lengths, hot_filter, benchmark_filter)
    )
    return (
        document_seeds.select(col("id").alias("doc_id"), "seed", "at", "context"),
        item_seeds.withColumnsRenamed(
            {name: f"item_{name}" for name in ("id", "at", "words", "context")}
        ),
    )


def _verified_hits(
    document_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    return (
        document_seeds.join(item_seeds, "seed")
        .withColumn("span", _verified_span(rule))
        .dropna(subset="span")
    )


def _overlap_bounds() -> tuple[Column, Column]:
    begin = col("at") + col("span.begin")
    end = col("at") + col("span.end")
    return F.min(begin).alias("first_word"), F.max(end).alias("end_word")


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    return build_bloom_filter(seeds.select("seed"), seeds.count())


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    short_lengths: Sequence[int],
    crowded: Broadcast | None = None,
    known: Broadcast | None = None,
) -> DataFrame:
    """Return each ``seed`` with its text's ``id`` and word count (``words``), its offset (``at``) and its ``context``.

    Hot seeds, those in the ``crowded`` Bloom filter, are replaced by full seeds flagged ``is_full``. Documents keep
    only the seeds in the ``known`` Bloom filter; if it is omitted, the texts are treated as benchmark items.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, seed bigint, at bigint, words bigint, context binary, is_full boolean"
    seed_batches = partial(
        _seed_batches, rule, list(rule.families(short_lengths)), crowded, known
    )
    return texts.withColumn("text", text_bytes("text")).mapInArrow(seed_batches, schema)


def _seed_batches(
    rule: OverlapRule,
    families: Sequence[_Family],
    crowded: Broadcast | None,
    known: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in blocks(batch["text"]):
            words = word_hashes(batch["text"][rows])
            family_seeds = (
                _seeds_by_mask(words, rule, family, crowded, known)
                for family in families
            )
            for seeds, starts, is_full in chain.from_iterable(family_seeds):
                if len(starts):
                    text_indices = words.owners(starts)
                    yield pa.record_batch(
                        {
                            "id": batch["id"][rows].take(text_indices),
                            "seed": seeds,
                            "at": starts - words.bounds[text_indices],
                            "words": np.diff(words.bounds)[text_indices],
                            "context": _context_hashes(words, starts, rule),
                            "is_full": pa.repeat(is_full, len(starts)),
                        }
                    )


def _seeds_by_mask(
    words: RaggedArray,
    rule: OverlapRule,
    family: _Family,
    crowded: Broadcast | None,
    known: Broadcast | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield the seeds, their start offsets and whether they are full seeds, for each mask in a family."""
    window, sizes = rule.window, np.diff(words.bounds)
    windows = sliding_window_view(np.pad(words.values, (0, window)), window)[:-1]
    words_left = np.repeat(words.bounds[1:], sizes) - np.arange(len(windows))

    def select_candidates(
        seeds: np.ndarray,
        mask: str,
        lengths: Sequence[int],
        offsets: slice | np.ndarray,
    ) -> np.ndarray:
        """Return the indices of seeds to emit. Documents cover every overlap length, and items only their own."""
        eligible = (
            passes(known.value, seeds)
            if known
            else np.repeat(np.isin(sizes.clip(max=window), lengths), sizes)[offsets]
        )
        return np.flatnonzero(eligible & (words_left[offsets] >= len(mask)))

    hot_starts = []
    for mask in family.masks:
        seeds = _masked_hash(mask, windows)
        starts = select_candidates(seeds, mask, family.lengths, slice(None))
        is_hot = (
            passes(crowded.value, seeds[starts])
            if crowded
            else np.zeros(len(starts), bool)
        )
        hot_starts.append(starts[is_hot])
        yield seeds[starts[~is_hot]], starts[~is_hot], False

    lookback = window - min(map(len, family.masks))
    window_starts = np.unique(
        (np.concatenate(hot_starts)[:, None] - np.arange(lookback + 1)).clip(0)
    )
    if not len(window_starts):
        return
    windows = windows[window_starts]
    for mask in chain.from_iterable(map(rule.full_masks, family.lengths)):
        seeds = _masked_hash(mask, windows)
        selected = select_candidates(seeds, mask, [len(mask)], window_starts)
        yield seeds[selected], window_starts[selected], True


def _masked_hash(mask: str, windows: np.ndarray) -> np.ndarray:
    """Return the seed at the start of each window, salted with the mask so that only seeds of the same mask match."""
    seeds = np.full(len(windows), crc32(mask.encode()), np.uint64)
    for position in _unmasked_positions(mask):
        seeds *= GOLDEN_GAMMA
        seeds += windows[:, position]
    return mix64(seeds).view(np.int64)


def _context_hashes(
    words: RaggedArray, starts: np.ndarray, rule: OverlapRule
) -> pa.Array:
    """Return the words of all windows around each start as odd 32-bit hashes, zero-padded outside the text."""
    positions = starts[:, None] + np.arange(-rule.lead, rule.window)
    text_indices = words.owners(starts)[:, None]
    in_bounds = (positions >= words.bounds[text_indices]) & (
        positions < words.bounds[text_indices + 1]
    )
    contexts = np.where(
        in_bounds, words.values.take(positions, mode="clip").astype("<u4") | 1, 0
    )
    return RaggedArray(
        contexts.ravel(), np.arange(len(starts) + 1) * positions.shape[1]
    ).to_binary()


def _verified_span(rule: OverlapRule) -> Column:
    """Return the ``begin`` and ``end`` of the matching windows around a hit, relative to it, or null if none match."""

    @arrow_udf("begin bigint, end bigint")
    def verify(
        context: pa.Array, item_context: pa.Array, item_words: pa.Array
    ) -> pa.Array:
        doc_hashes, item_hashes = (
            from_binary(arr, "<u4").values.reshape(len(arr), -1)
            for arr in (context, item_context)
        )
        in_both = (doc_hashes != 0) & (item_hashes != 0)
        equal = in_both & (doc_hashes == item_hashes)
        n_equal, n_present = (
            sliding_window_view(flags, rule.window, axis=1).sum(axis=2)
            for flags in (equal, in_both)
        )
        is_match = (n_present == rule.window) & (
            n_equal >= rule.window - rule.substitutions
        )
        item_lengths = item_words.to_numpy()[:, None]
        is_match |= (n_present == item_lengths) & (
            n_equal >= item_lengths - rule.allowance(item_lengths)
        )

        positions = np.arange(equal.shape[1])
        first = is_match.argmax(axis=1)[:, None]
        last = rule.lead - is_match[:, ::-1].argmax(axis=1)[:, None]
        covered = equal & (positions >= first) & (positions < last + rule.window)
        begin = covered.argmax(axis=1)
        end = len(positions) - covered[:, ::-1].argmax(axis=1)
        fields = [pa.array(begin - rule.lead), pa.array(end - rule.lead)]
        return pa.StructArray.from_arrays(
            fields, ["begin", "end"], mask=pa.array(~is_match.any(axis=1))
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in the filter on its result.
    return verify.asNondeterministic()("context", "item_context", "item_words")
