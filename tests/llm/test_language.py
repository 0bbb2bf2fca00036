"""Tests for language identification: held-out accuracy, hypervector arithmetic and edge cases."""

from collections import Counter
from math import sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from leaselens.llm import queries
from leaselens.llm.arrays import GOLDEN_GAMMA, mix64
from leaselens.llm.language import (
    count_trigrams,
    identify_language,
    filter_known_languages,
    learn_profiles,
)
from tests.helpers import values
from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    documents,
    make_numbered_documents,
    with_extra_columns,
)

TEXT_GENERATOR = TextGenerator(1)
TRAINING_ROWS = [
    (doc_id, TEXT_GENERATOR.text(40, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES, "aa"] * 15)
]


@pytest.fixture(scope="module")
def profiles(spark):
    unusable_rows = [(-1, None, "aa"), (-2, "1234", "digits"), (-3, "unlabelled", None)]
    return learn_profiles(documents(spark, TRAINING_ROWS + unusable_rows))


def predict_languages(spark, texts, profiles):
    rows = (
        make_numbered_documents(spark, texts)
        .select("doc_id", identify_language("text", profiles).alias("guess"))
        .collect()
    )
    return [tuple(row.guess) for row in sorted(rows)]


def trigram_weights(texts):
    counts = Counter(
        f" {word} "[i : i + 3]
        for text in texts
        for word in text.split()
        for i in range(len(word))
    )
    return {trigram: sqrt(count / counts.total()) for trigram, count in counts.items()}


def reference_hypervector(texts, lanes=32):
    """Build a normalized hypervector by binding and bundling bipolar (+1/-1) vectors one trigram at a time."""

    def encode_char(char):
        bits = mix64(
            (np.arange(1, lanes + 1, dtype=np.uint64) + ord(char) * lanes)
            * GOLDEN_GAMMA
        )
        return 1 - 2.0 * np.unpackbits(bits.view(np.uint8))

    counts = Counter(
        f"\0{word}\0"[i : i + 3]
        for text in texts
        for word in text.split()
        for i in range(len(word))
    )
    bundle = sum(
        round(256 * sqrt(count))
        * np.roll(encode_char(first), 128)
        * np.roll(encode_char(second), 64)
        * encode_char(third)
        for (first, second, third), count in counts.items()
    )
    return bundle / np.linalg.norm(bundle)


def test_scores_match_cosine_similarity_of_reference_hypervectors(spark, profiles):
    prototypes = {
        lang: reference_hypervector(row[1] for row in TRAINING_ROWS if row[2] == lang)
        for lang in SYLLABLES
    }
    texts = [
        TextGenerator(5).text(count, lang) for lang in SYLLABLES for count in (1, 30)
    ]
    best_matches = [
        max(
            (reference_hypervector([text]) @ prototype, lang)
            for lang, prototype in prototypes.items()
        )
        for text in texts
    ]
    assert predict_languages(spark, texts, profiles) == [
        (lang, pytest.approx(score, abs=1e-5)) for score, lang in best_matches
    ]


def test_classifies_unseen_texts_with_scores_close_to_exact_cosine(spark, profiles):
    generator = TextGenerator(2)
    unseen = [
        (lang, generator.text(count, lang))
        for lang in SYLLABLES
        for count in (4, 10, 200)
    ]
    assert profiles.languages == tuple(SYLLABLES)

    for (lang, text), (predicted_lang, score) in zip(
        unseen, predict_languages(spark, [text for _, text in unseen], profiles)
    ):
        prototype = trigram_weights(
            text for _, text, label in TRAINING_ROWS if label == lang
        )
        exact_cosine = sum(
            weight * prototype.get(trigram, 0)
            for trigram, weight in trigram_weights([text]).items()
        )
        assert (predicted_lang, score) == (lang, pytest.approx(exact_cosine, abs=0.08))


def test_prediction_depends_on_character_order(spark):
    mirrored_profiles = learn_profiles(
        documents(spark, [(1, "abcde", "forward"), (2, "edcba", "backward")])
    )
    assert [
        lang
        for lang, _ in predict_languages(spark, ["ABCD", "dcba"], mirrored_profiles)
    ] == ["forward", "backward"]


def test_scores_very_long_text_without_truncation(spark, profiles):
    prefix = TextGenerator(3).text(100, "aa") + " "
    body = TextGenerator(3).text(100, "bb") + " "
    (_, expected_score), (predicted_lang, score) = predict_languages(
        spark, [prefix + body * 2, prefix * 2000 + body * 4000], profiles
    )
    assert (predicted_lang, score) == ("bb", pytest.approx(expected_score, abs=1e-4))


def test_large_alphabet_trigram_counts_are_exact_with_bounded_table_size():
    generator = TextGenerator(5)
    alphabet = [chr(0x4E00 + i) for i in range(5000)]
    texts = ["".join(generator.choices(alphabet, k=300)) for _ in range(255)] + [""]
    tables = list(count_trigrams(pa.array([text.encode() for text in texts])))

    assert max(table.size for table in tables) <= 1 << 20
    actual = [
        sorted(counts[counts > 0]) for table in tables for counts in table.to_numpy().T
    ]
    assert actual == [
        sorted(Counter(f" {text} "[i : i + 3] for i in range(len(text))).values())
        for text in texts
    ]


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert (
        predict_languages(spark, [None, "", " \n", "12 + 3 😀", "\0"], profiles)
        == [("und", 0.0)] * 5
    )


def test_profiles_are_partition_independent_and_ties_break_alphabetically(
    spark, profiles, scattered
):
    assert np.array_equal(
        learn_profiles(documents(spark, TRAINING_ROWS).coalesce(1)).prototypes,
        profiles.prototypes,
    )
    tied_profiles = learn_profiles(documents(spark, [(1, "a", "zz"), (2, "a", "mm")]))
    assert predict_languages(spark, ["a"], tied_profiles)[0][0] == "mm"


def test_filter_preserves_columns_duplicate_rows_and_null_ids(spark, profiles):
    text = TextGenerator(4).text(5)
    docs_df = documents(
        spark,
        [
            (1, text),
            (1, text),
            (None, text),
            (2, None),
            (3, "42"),
            (4, "привет большой мир"),
        ],
    )
    docs_df = with_extra_columns(docs_df, "_guess", "score", "a.b")
    filtered_df = filter_known_languages(docs_df, profiles)
    assert (filtered_df.columns, Counter(values(filtered_df, "doc_id"))) == (
        docs_df.columns,
        {1: 2, None: 1},
    )


def test_filter_drops_unknown_language_in_same_script_and_keeps_short_texts(
    spark, profiles
):
    # A synthetic language that shares two syllables with a trained language. One of its texts is mislabelled.
    generator = TextGenerator(6)
    syllables = [
        "ka",
        "mi",
        "yö",
        "hää",
        "pu",
        "dz",
        "wy",
        "jo",
        "xe",
        "fa",
        "zu",
        "ot",
        "by",
        "ux",
    ]
    unknown_texts = [
        " ".join("".join(generator.choices(syllables, k=3)) for _ in range(size))
        for size in (30, 100, 2000)
    ]
    short_rows = [
        (generator.text(size, lang), None) for lang in SYLLABLES for size in (1, 2, 5)
    ]
    known_rows = [
        *TRAINING_ROWS,
        *((doc_id, *row) for doc_id, row in enumerate(short_rows, 100)),
    ]
    assert all(
        score > 0.05 for _, score in predict_languages(spark, unknown_texts, profiles)
    )

    filtered_df = filter_known_languages(
        documents(
            spark,
            [*known_rows, *zip((200, 201, 202), unknown_texts, (None, None, "aa"))],
        ),
        profiles,
    )
    assert sorted(values(filtered_df, "doc_id")) == [row[0] for row in known_rows]


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    empty_profiles = learn_profiles(documents(spark, []))
    assert predict_languages(spark, ["text"], empty_profiles) == [("und", 0.0)]
    assert values(
        filter_known_languages(
            make_numbered_documents(spark, ["text", "1", None]), empty_profiles
        ),
        "doc_id",
    ) == [0]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(documents(spark, TRAINING_ROWS), max_languages=2)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = queries.document_languages(spark, sample_dir).collect()

    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
