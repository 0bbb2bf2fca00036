"""Tests for toxicity scoring. The toxic words are synthetic."""

from zlib import crc32

import numpy as np
import pytest

from leaselens.llm import queries
from leaselens.llm.arrays import RaggedArray, sizes_to_offsets
from leaselens.llm.convnet import ConvNet, TrainingSettings, train
from leaselens.llm.toxicity import calibrate_thresholds, fit_classifier, flag_toxic
from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    documents,
    make_jvm_df,
    make_numbered_documents,
    with_extra_columns,
)

TOXIC_WORDS = ["zorg", "Blarg", "fnord"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_examples(seed, count):
    generator = TextGenerator(seed)
    for doc_id in range(count):
        lang = generator.choice(list(SYLLABLES))
        toxic = doc_id % 5 == 0
        words = generator.words(generator.randint(3, 120), lang) + generator.choices(
            TOXIC_WORDS, k=toxic
        )
        generator.shuffle(words)
        yield doc_id, " ".join(words), lang, int(toxic)


def tables(spark, rows):
    return documents(spark, [row[:3] for row in rows]), make_jvm_df(
        spark, [(row[0], row[3]) for row in rows], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def network(spark):
    return fit_classifier(
        *tables(
            spark,
            [*generate_examples(1, 300), (-1, None, None, 0), (-2, "zorg", None, None)],
        )
    )


def score_texts(spark, texts, network):
    return [
        row.score
        for row in sorted(
            flag_toxic(
                make_numbered_documents(spark, texts),
                make_jvm_df(spark, [], LABEL_SCHEMA),
                network,
            ).collect()
        )
    ]


def probabilities(network, texts):
    return network.probabilities(
        RaggedArray(
            np.concatenate(texts), sizes_to_offsets([len(text) for text in texts])
        )
    )


def test_classifies_unseen_texts(spark, network):
    unseen = list(generate_examples(2, 200))
    assert [
        score >= 0.5
        for score in score_texts(spark, [row[1] for row in unseen], network)
    ] == [row[3] for row in unseen]


def test_detects_single_toxic_word_anywhere_in_long_text(spark, network):
    clean_text = TextGenerator(3).text(60_000)
    scores = score_texts(
        spark,
        [clean_text, f"{clean_text} ZORG!", f"{clean_text} fnord {clean_text}"],
        network,
    )
    assert [score >= 0.5 for score in scores] == [False, True, True]


def test_scores_all_edge_case_rows_by_text_only(spark, network):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!", "aa"),
        (4, "zorg", "aa"),
        (4, "zorg", "aa"),
        (None, "zorg", "bb"),
    ]
    labels_df = with_extra_columns(
        make_jvm_df(spark, [(4, 0), (4, 1), (None, 1)], LABEL_SCHEMA), "score", "lang"
    )
    scored = flag_toxic(
        with_extra_columns(documents(spark, rows), "score", "toxic"), labels_df, network
    ).collect()
    assert (
        len(scored),
        len({row.score for row in scored}),
        sum(row.flagged for row in scored),
    ) == (6, 2, 3)


@pytest.mark.parametrize(
    "rows", [[], [(1, "ka lo", "aa", 0)]], ids=["empty", "one class"]
)
def test_flags_nothing_with_too_few_labels(spark, rows):
    assert [
        0 < score < 0.5
        for score in score_texts(
            spark, ["ka", None], fit_classifier(*tables(spark, rows))
        )
    ] == [True] * 2


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        "leaselens.llm.toxicity.train", lambda texts, labels, _: sorted(labels)
    )
    rows = [
        (doc_id, f"text {doc_id:05d}", None, int(doc_id < 3)) for doc_id in range(100)
    ]
    assert fit_classifier(*tables(spark, rows), max_examples=10) == [0] * 5 + [1] * 3
    assert fit_classifier(*tables(spark, rows), max_bytes=40) == [0, 0, 1, 1]


def test_wide_filters_learn_word_order():
    rng = np.random.default_rng(0)
    labels = np.arange(600) % 2
    texts = [
        np.insert(rng.integers(3, 9, 6), rng.integers(6), [1, 2] if label else [2, 1])
        for label in labels
    ]
    texts = [text.astype(np.uint32) for text in texts]
    assert (
        np.mean(
            (probabilities(train(texts[:400], labels[:400]), texts[400:]) >= 0.5)
            == labels[400:]
        )
        > 0.95
    )


def test_training_learns_rare_word_in_long_texts():
    rng = np.random.default_rng(2)
    labels = np.arange(800) % 2
    texts = [rng.integers(5, 3000, 300).astype(np.uint32) for _ in labels]
    for index in np.flatnonzero(labels):
        texts[index][rng.integers(300)] = rng.integers(5)

    def compute_auc(steps):
        scores = probabilities(
            train(texts[:500], labels[:500], TrainingSettings(steps=steps)), texts[500:]
        )
        return np.mean(scores[1::2, None] > scores[::2])

    assert 0.4 < compute_auc(0) < 0.6
    assert compute_auc(400) > 0.99


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    labels = np.array([0, 1, 1, 0])
    network = ConvNet(
        None, *(rng.standard_normal(shape) for shape in [(6, 2), (3, 2, 4), 4, 4, 1])
    )
    texts = [rng.integers(6, size=size) for size in (0, 1, 5, 9)]
    for weights, gradient in zip(
        network.weights, network.loss_and_gradients(texts, labels, 0.5)[1], strict=True
    ):
        perturbation = 1e-6 * rng.standard_normal(weights.shape)
        losses = []
        for multiplier in (1, -2, 1):
            weights += multiplier * perturbation
            losses.append(network.loss_and_gradients(texts, labels, 0.5)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-5
        )


def test_forward_pass_matches_reference_convolution(network):
    text = (
        np.random.default_rng(1)
        .choice([*network.buckets, 1, 2], 9000)
        .astype(np.uint32)
    )
    embedded = np.pad(
        network.embeddings[network.buckets.get_indexer(text) + 1], [(0, 2), (0, 0)]
    )
    feature_maps = sum(
        embedded[shift : shift + len(text)] @ kernel
        for shift, kernel in enumerate(network.kernels)
    )
    logit = (
        np.maximum(feature_maps + network.kernel_bias, 0).max(axis=0) @ network.output
        + network.output_bias
    )
    assert probabilities(network, [text]) == pytest.approx(
        1 / (1 + np.exp(-logit)), abs=1e-5
    )
    assert (network.kernels != 0).any(axis=1).sum(axis=0).tolist() == [1] * 8 + [
        2
    ] * 8 + [3] * 8


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "shy": (0.105, 0.305),
        "loud": (0.705, 0.905),
        "clear": (0.1, 0.9),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 2 + [("rare", 0.2, 1)]
    thresholds_df = calibrate_thresholds(
        make_jvm_df(spark, rows, "lang string, score double, toxic int"), min_examples=2
    )
    assert dict(thresholds_df.collect()) == {"shy": 0.3, "loud": 0.71, "clear": 0.5}


def test_f1_score_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(
        queries.read_table(spark, sample_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    prediction_label_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]

    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert (
        2 * prediction_label_pairs.count((1, 1)) / np.sum(prediction_label_pairs) > 0.7
    )
