"""Vendor prediction from hostnames, for devices whose MAC prefix doesn't identify the vendor.

Default hostnames contain product names. The model is a decision list over character n-grams: each
n-gram predicts its most frequent vendor, and a hostname takes the prediction of its highest-confidence
n-gram. The model is stored as a regular table, so it scales with the number of vendors and hostnames,
and it is deterministic because it is built from counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from leaselens.distributed.joins import lookup_join
from leaselens.functions.text import BLANK, folded
from leaselens.operators.vendors import UNKNOWN_VENDOR

NGRAM_LENGTH = 6
# One labelled device in this many is held out for testing.
TEST_SPLIT_MODULUS = 5

# Pseudo-count of negative examples added to every n-gram, to lower the confidence of rare ones.
_CONFIDENCE_SMOOTHING = 2
# Emitted for every hostname, so its rule predicts the most frequent vendor.
_FALLBACK_NGRAM = ""


def build_vendor_examples(devices: DataFrame) -> DataFrame:
    """Return ``uid``, ``name_key``, ``label`` and ``split`` (train, test or unlabelled) for devices with a hostname."""
    label = when(~folded("vendor").isin("", UNKNOWN_VENDOR.lower()), folded("vendor"))
    split = (
        when(label.isNull(), "unlabelled")
        .when(col("uid") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples = devices.select(
        "uid",
        folded("hostname").alias("name_key"),
        label.alias("label"),
        split.alias("split"),
    )
    return examples.filter(~col("name_key").isin("", BLANK))


def _char_ngrams() -> Column:
    """Explode ``name_key`` into overlapping character n-grams. Padding marks the boundaries and extends short names."""
    padded = concat(lit("^^^"), "name_key", lit("$$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))"))
    return explode(array_union(ngrams, array(lit(_FALLBACK_NGRAM)))).alias("fragment")


def train_vendor_rules(examples: DataFrame) -> DataFrame:
    """Learn the ``predicted`` vendor and ``confidence`` for each n-gram (``fragment``) from the ``train`` split."""
    train_examples = examples.filter(col("split") == "train")
    label_counts = (
        train_examples.select(_char_ngrams(), "label")
        .groupBy("fragment", "label")
        .count()
    )
    ngram_stats = label_counts.groupBy("fragment").agg(
        F.max(struct("count", "label")).alias("top"), F.sum("count").alias("all")
    )
    frequent_ngrams = ngram_stats.filter(
        (col("top.count") > 1) | (col("fragment") == _FALLBACK_NGRAM)
    )
    confidence = col("top.count") / (col("all") + _CONFIDENCE_SMOOTHING)
    return frequent_ngrams.select(
        "fragment", col("top.label").alias("predicted"), confidence.alias("confidence")
    )


def predict_vendors(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each example's ``predicted`` vendor and ``confidence``. Both are null only if there are no rules."""
    matches = lookup_join(
        examples.select("name_key").distinct().select("name_key", _char_ngrams()),
        rules,
        "fragment",
    )
    best_matches = matches.groupBy("name_key").agg(
        F.max(struct("confidence", "predicted")).alias("best")
    )
    scored = lookup_join(examples, best_matches, "name_key", "left")
    return scored.select("uid", "split", "label", "best.predicted", "best.confidence")


def compute_vendor_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``test_rows`` and the ``accuracy`` on the test split."""
    is_correct = (col("predicted") == col("label")).cast("int")
    test_predictions = predictions.filter(col("split") == "test")
    return test_predictions.agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    )
