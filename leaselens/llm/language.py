"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds its three letters by
rotating each letter vector by its position and multiplying them elementwise. A profile bundles trigrams by
summing their vectors, weighted by the square root of their counts so that frequent trigrams don't dominate.
A document is assigned the language whose prototype has the highest cosine similarity to its profile.
See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    median,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.columns import ColumnOrName
from leaselens.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    blocks,
    lowercase_code_points,
    mix64,
)
from leaselens.llm.columns import text_bytes, unique_column_name
from leaselens.llm.memory import use_small_batches

UNDETERMINED = "und"

# A trigram is packed into one integer as three code points of this many bits; zero marks a word boundary.
_CODE_POINT_BITS = 21

# The weight of a trigram that occurs once.
_WEIGHT_STEPS = 256

# A text must reach this fraction of the expected score, minus a margin in standard deviations of the vector noise.
_EXPECTED_SCORE_FRACTION = 0.5
_NOISE_MARGIN = 3

_TEXTS_PER_BATCH = 256
_LETTERS_PER_BATCH = 1 << 20
_TRIGRAMS_PER_BATCH = 512
_COUNTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned ``languages`` in sorted order, each with a unit-norm row in ``prototypes``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_profiles(
    documents: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageProfiles:
    """Build a prototype for each ``lang`` from the full ``text`` of all its documents.

    Documents with no language label or no letters are ignored, and duplicates count each time.
    Trigram counts are pre-aggregated in each task before the shuffle, so a dominant language causes no skew.
    Only the prototypes are collected to the driver. Raises ValueError if there are more than ``max_languages``.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and 256 at least")
    use_small_batches(documents.sparkSession)
    labelled = documents.dropna(subset="lang").select(
        "lang", text_bytes("text").alias("text")
    )
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, trigram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    partial_sums = totals.mapInPandas(
        partial(_bundle_by_language, dimensions), "lang string, vector array<double>"
    )
    components = (
        partial_sums.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("x"))
    )
    vectors = components.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "x")))["x"].alias("vector")
    )

    rows = sorted(vectors.limit(max_languages + 1).collect())
    if len(rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    prototypes = np.array([row.vector for row in rows]).reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(row.lang for row in rows), _normalize_rows(prototypes)
    )


def identify_language(text: ColumnOrName, profiles: LanguageProfiles) -> Column:
    """Return a struct of the full text's nearest language (``lang_pred``) and cosine similarity (``score``, 0 to 1).

    Ties are broken alphabetically by language. Null texts and texts with no letters get ``und`` and 0,
    as does every text if ``profiles`` has no languages.
    """

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_nearest_language(counts, profiles)
                for counts in count_trigrams(texts)
            ]
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in a filter on its result.
    return identify.asNondeterministic()(text_bytes(text))


def filter_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.05
) -> DataFrame:
    """Return the documents whose ``text`` is in one of the learned languages, unchanged.

    Scores increase with text length, even for an unknown language in the same script. A text must therefore
    reach about half the median score of similar-length documents whose ``lang`` label is its predicted
    language. Length is measured in distinct trigrams, so repetition does not inflate it.

    Every text must also reach ``min_score``, the only threshold for languages with no labelled documents in the input.
    Unrelated profiles have a cosine similarity of about 0 ± 0.02 at 2,048 dimensions. If ``profiles`` has no
    languages, every document containing a letter is kept. All columns are preserved regardless of their names.
    """
    if not profiles.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    use_small_batches(documents.sparkSession)
    prediction_col, key_col, expected_col = (
        unique_column_name(documents, stem) for stem in ("guess", "kind", "usual")
    )
    # Scoring is expensive, so materialize it once for both the medians and the filter.
    scored = scratch_table(
        documents.withColumn(prediction_col, _identify_with_band("text", profiles))
    )
    prediction = col(prediction_col)
    label = col("lang") if "lang" in documents.columns else lit(None)
    expected_scores = _expected_scores(
        scored.filter(prediction.lang_pred == label).select(f"{prediction_col}.*")
    )
    lookup = expected_scores.select(
        struct("lang_pred", "band").alias(key_col), col("score").alias(expected_col)
    )

    join_key = struct(
        prediction.lang_pred.alias("lang_pred"), prediction.band.alias("band")
    )
    joined = lookup_join(
        scored.withColumn(key_col, join_key), broadcast(lookup), key_col, "left"
    )
    threshold = (
        _EXPECTED_SCORE_FRACTION * col(expected_col)
        - _NOISE_MARGIN / profiles.prototypes.shape[1] ** 0.5
    )
    is_known = (prediction.lang_pred != UNDETERMINED) & (
        prediction.score >= greatest(threshold, lit(min_score))
    )
    return joined.filter(is_known).drop(prediction_col, key_col, expected_col)


def _identify_with_band(text: ColumnOrName, profiles: LanguageProfiles) -> Column:
    """Like ``identify_language``, but add a length ``band``: the bit length of the text's distinct trigram count."""

    def predict_with_band(counts: pd.DataFrame) -> pa.StructArray:
        _, bands = np.frexp(np.count_nonzero(counts.to_numpy(), axis=0))
        fields = [
            *_predict_nearest_language(counts, profiles).flatten(),
            pa.array(bands, pa.int32()),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "band"])

    @arrow_udf("lang_pred string, score double, band int")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_with_band(counts) for counts in count_trigrams(texts)]
        )

    return identify(text_bytes(text))


def _expected_scores(predictions: DataFrame) -> DataFrame:
    """Return the expected ``score`` for each ``lang_pred`` in every ``band``, including bands with no predictions.

    Scores don't decrease with length, and grow at most with its square root. Each band's median therefore gives
    a lower bound for every band, so a band containing only mislabelled texts cannot lower its own threshold.
    """
    # Rounding keeps the cardinality low, so the exact median needs little memory.
    medians = predictions.groupBy("lang_pred", col("band").alias("seen")).agg(
        median(F.round("score", 2)).alias("mid")
    )
    exploded = medians.withColumn(
        "band", explode(sequence(lit(0), lit(3 * _CODE_POINT_BITS)))
    )
    lower_bound = col("mid") * F.pow(2, least(col("band") - col("seen"), lit(0)) / 2)
    return exploded.groupBy("lang_pred", "band").agg(F.max(lower_bound).alias("score"))


def count_trigrams(
    texts: pa.Array, max_texts: int = _TEXTS_PER_BATCH
) -> Iterator[pd.DataFrame]:
    """Yield a count matrix of trigrams (rows) by texts (columns) for each consecutive batch of UTF-8 texts.

    Trigrams never span two words. Texts in scripts with thousands of letters share few trigrams, so their matrix
    would be large and sparse. Such batches are recursively halved until it is small, which does not affect the counts.
    """
    for rows in blocks(texts, max_rows=max_texts):
        letters, n_texts = (
            lowercase_code_points(texts[rows], str.isalpha),
            rows.stop - rows.start,
        )
        chunks = (
            _find_trigram_occurrences(letters, start)
            for start in range(0, len(letters.values), _LETTERS_PER_BATCH)
        )
        first_chunk = next(chunks)
        if n_texts > 1 and n_texts * len(first_chunk.trigrams) > _COUNTS_PER_BATCH:
            yield from count_trigrams(texts[rows], (n_texts + 1) // 2)
            continue
        counts = first_chunk.table(n_texts)
        for chunk in chunks:
            counts = counts.add(chunk.table(n_texts), fill_value=0)
        yield counts


class _TrigramOccurrences(NamedTuple):
    """The distinct ``trigrams``, plus each position's text index (``owners``) and trigram index (``numbers``)."""

    owners: np.ndarray
    numbers: np.ndarray
    trigrams: np.ndarray

    def table(self, n_texts: int) -> pd.DataFrame:
        width = len(self.trigrams)
        counts = np.bincount(
            self.owners * width + self.numbers, minlength=n_texts * width
        ).reshape(n_texts, width)
        in_word = (self.trigrams >> _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS) != 0
        return pd.DataFrame(counts[:, in_word].T, index=self.trigrams[in_word])


def _find_trigram_occurrences(letters: RaggedArray, start: int) -> _TrigramOccurrences:
    code_points = letters.values[start : start + _LETTERS_PER_BATCH + 2].astype(
        np.int64
    )
    trigrams = (
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:]
    )
    sizes = np.diff(np.clip(letters.bounds - start, 0, len(trigrams)))
    return _TrigramOccurrences(
        np.repeat(np.arange(len(sizes)), sizes),
        *pd.factorize(trigrams, size_hint=1 << 13),
    )


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the trigram vectors as packed bits. A set bit represents -1, so multiplication is XOR."""
    lanes = np.arange(dimensions // 64, dtype=np.uint64)
    trigram_vectors = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letter_indices, letters = pd.factorize(
            (trigrams >> position * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS)
        )
        letter_vectors = mix64(
            (letters.astype(np.uint64)[:, None] * len(lanes) + lanes + 1) * GOLDEN_GAMMA
        )
        trigram_vectors ^= np.roll(letter_vectors, position, axis=1)[letter_indices]
    return trigram_vectors


def _bundle_profiles(counts: pd.DataFrame, dimensions: int) -> np.ndarray:
    """Return one profile per column of trigram counts. Integer weights make the sums exact and order-independent."""
    weights = np.rint(_WEIGHT_STEPS * np.sqrt(counts.to_numpy(np.float32))).T
    # Single precision is twice as fast, but exact only up to 2 ** 24.
    if weights.max(initial=0) * _TRIGRAMS_PER_BATCH > 1 << 24:
        weights = weights.astype(np.float64)
    vectors = _bind_trigrams(counts.index.to_numpy(np.int64), dimensions).view(np.uint8)
    negative_sums = np.zeros((len(weights), dimensions))
    for start in range(0, len(vectors), _TRIGRAMS_PER_BATCH):
        chunk = slice(start, start + _TRIGRAMS_PER_BATCH)
        negative_sums += weights[:, chunk] @ np.unpackbits(
            vectors[chunk], axis=1
        ).astype(weights.dtype)
    return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, rows in pd.Series(range(len(batch))).groupby(
            batch["lang"].to_pandas()
        ):
            partial_counts = [
                counts.sum(axis=1)
                for counts in count_trigrams(batch["text"].take(rows.to_numpy()))
            ]
            totals = pd.concat(partial_counts).groupby(level=0).sum()
            columns = [
                pa.repeat(language, len(totals)),
                totals.index.to_numpy(np.int64),
                totals.to_numpy(np.int64),
            ]
            yield pa.record_batch(columns, ["lang", "trigram", "count"])


def _bundle_by_language(
    dimensions: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, counts in batch.set_index("trigram").groupby("lang"):
            yield pd.DataFrame(
                {
                    "lang": language,
                    "vector": _bundle_profiles(counts[["count"]], dimensions).tolist(),
                }
            )


def _predict_nearest_language(
    counts: pd.DataFrame, profiles: LanguageProfiles
) -> pa.StructArray:
    labels = np.full(len(counts.columns), UNDETERMINED, object)
    scores = np.zeros(len(counts.columns))
    if profiles.languages:
        has_letters = counts.to_numpy().any(axis=0)
        vectors = _normalize_rows(
            _bundle_profiles(counts, profiles.prototypes.shape[1])
        )
        similarities = (vectors[has_letters] @ profiles.prototypes.T).round(6)
        labels[has_letters] = np.array(profiles.languages, object)[
            similarities.argmax(axis=1)
        ]
        scores[has_letters] = similarities.max(axis=1).clip(0, 1)
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )
