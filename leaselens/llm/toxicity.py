"""Score documents for toxicity with a convolutional network and flag them using per-language thresholds."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    length,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.columns import ColumnOrName
from leaselens.llm.arrays import RaggedArray, blocks, word_hashes
from leaselens.llm.columns import text_bytes
from leaselens.llm.convnet import ConvNet, TrainingSettings, train
from leaselens.llm.memory import use_small_batches

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


def flag_toxic(
    documents: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Score each row's ``text`` and return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged``.

    The per-language thresholds, and the model if none is given, are fitted on ``labels`` (``doc_id``,
    ``toxic`` 0 or 1). The score depends only on the text. Null or empty text is scored as having no words,
    a null language uses the default threshold, and duplicate rows are preserved. Texts are never
    truncated, empty input produces empty output, and extra columns are ignored.
    """
    model = model or fit_classifier(documents, labels)
    score = toxicity_score(documents.sparkSession, "text", model)
    scores = scratch_table(documents.select("doc_id", "lang", score.alias("score")))
    thresholds = scratch_table(
        calibrate_thresholds(scores.join(_aggregate_labels(labels), "doc_id"))
    )
    with_thresholds = lookup_join(scores, thresholds, "lang", "left").fillna(
        DEFAULT_THRESHOLD, ["threshold"]
    )
    return with_thresholds.withColumn("flagged", col("score") >= col("threshold"))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 24_000_000,
    settings: TrainingSettings = TrainingSettings(),
) -> ConvNet:
    """Train a model on a sample of labelled documents, capped at ``max_examples`` full texts and ``max_bytes``.

    Each class gets half of both limits. Texts are deduplicated and sampled in hash order, so the sample
    doesn't depend on the partitioning. Null labels are ignored, and a text with conflicting labels is
    treated as toxic. Only the sample's word hashes are collected to the driver, never the text itself.
    """
    texts = documents.select("doc_id", text_bytes("text").alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    labelled = texts.select("doc_id", "draw", length("text").alias("size")).join(
        _aggregate_labels(labels), "doc_id"
    )
    deduplicated = labelled.groupBy("draw", "size").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    candidates = scratch_table(deduplicated.filter(col("size") <= max_bytes // 2))

    sampled_rows = []
    for label in (0, 1):
        # Materialize before collecting, or every partition would send up to the limit to the driver.
        class_sample = (
            candidates.filter(col("toxic") == label)
            .orderBy("draw", "size")
            .limit(max_examples // 2)
        )
        rows = sorted(scratch_table(class_sample).collect())
        sampled_rows += [
            row
            for row, total in zip(rows, accumulate(row.size for row in rows))
            if total <= max_bytes // 2
        ]
    sample_keys = documents.sparkSession.createDataFrame(
        sampled_rows, candidates.schema
    )
    sample = texts.join(broadcast(sample_keys), ["doc_id", "draw"])
    features = sample.select("draw", "toxic", _word_buckets(col("text")).alias("words"))
    examples = sorted(features.distinct().collect())
    bucket_ids = [np.frombuffer(example.words, np.uint32) for example in examples]
    return train(
        bucket_ids, np.array([example.toxic for example in examples], int), settings
    )


def toxicity_score(spark: SparkSession, text: ColumnOrName, model: ConvNet) -> Column:
    """Predict the probability that the full text is toxic. The broadcast model's size is bounded by its training sample."""
    use_small_batches(spark)
    broadcast_weights = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        local_model = ConvNet(**broadcast_weights.value)
        return pa.array(
            np.concatenate(
                [
                    local_model.probabilities(_to_bucket_ids(texts[batch]))
                    for batch in blocks(texts)
                ]
            )
        )

    return score_udf(text_bytes(text))


def calibrate_thresholds(examples: DataFrame, min_examples: int = 20) -> DataFrame:
    """For each ``lang``, find the ``threshold`` on ``score`` that maximizes F1 against the ``toxic`` labels.

    Ties prefer the threshold closest to the default, then the lower one. Languages with fewer than
    ``min_examples`` of either class are omitted. Scores are binned first to avoid sorting within a language.
    """
    histogram = examples.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
    ).agg(count_if(col("toxic") == 1).alias("toxic"), count("*").alias("texts"))
    is_flagged = (col("bin") >= col("step")).cast("int")
    by_threshold = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    ).groupBy("lang", "step")
    true_positives = F.sum(is_flagged * col("toxic"))
    predicted_positives = F.sum(is_flagged * col("texts"))
    metrics = by_threshold.agg(
        try_divide(2 * true_positives, predicted_positives + F.sum("toxic")).alias(
            "f1"
        ),
        least(F.sum("toxic"), F.sum(col("texts") - col("toxic"))).alias("rarer_class"),
    )
    threshold = col("step") / _THRESHOLD_STEPS
    best_threshold = max_by(
        threshold,
        struct(
            "f1", -F.abs(col("step") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), -threshold
        ),
    )
    return (
        metrics.filter(col("rarer_class") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    is_toxic = col("toxic").cast("boolean").cast("int")
    return (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(is_toxic).alias("toxic"))
    )


def _to_bucket_ids(texts: pa.Array) -> RaggedArray:
    hashes = word_hashes(texts)
    return RaggedArray(hashes.values.astype(np.uint32), hashes.bounds)


def _word_buckets(text: Column) -> Column:
    @arrow_udf("binary")
    def hash_words_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_to_bucket_ids(texts[batch]).to_binary() for batch in blocks(texts)]
        )

    return hash_words_udf(text)
