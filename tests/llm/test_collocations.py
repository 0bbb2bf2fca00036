"""Tests that mined collocations match a brute-force count of all n-grams. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from leaselens.llm import collocations, queries
from leaselens.llm.collocations import dice_score, mine_collocations
from tests.helpers import to_multiset
from tests.llm.corpus import (
    documents,
    fail_first_task_attempt,
    make_jvm_df,
    run_duckdb_sql,
    with_extra_columns,
)


def brute_force_collocations(rows, top, min_count, max_words=4):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                parts(words, range(1, max_words + 1))
            )
    for lang, freq in counts_by_lang.items():
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrase_pairs = (
            (subphrase, phrase)
            for phrase in candidates
            for subphrase in parts(phrase, range(2, len(phrase)))
        )
        scored = []
        for phrase in candidates - {
            subphrase
            for subphrase, parent in subphrase_pairs
            if 100 * freq[parent] >= 80 * freq[subphrase]
        }:
            split_counts = [
                (freq[phrase[:split]], freq[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * freq[phrase] // sum(pair)
            )
            scored.append(
                (
                    -(2_000_000 * freq[phrase] // sum(weakest_split)),
                    -freq[phrase],
                    b" ".join(phrase),
                    weakest_split,
                )
            )
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        for rank, (neg_score, neg_count, phrase, weakest_split) in enumerate(
            sorted(scored)[:top], start=1
        ):
            yield lang, rank, phrase.decode(), -neg_count, *weakest_split, total_words, -neg_score


def parts(words, sizes):
    return (
        words[start : start + size]
        for size in sizes
        for start in range(len(words) - size + 1)
    )


def make_edge_case_corpus():
    rng = Random(4)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "ｚ",
        "𝒛",
        "x\0y",
        "no\xa0break",
        *(f"w{i}" for i in range(12)),
    ]
    idioms = [" ".join(f"i{i}{pos}" for pos in range(2 + i % 4)) for i in range(8)]
    vocabulary = [
        *words,
        *words[:4] * 4,
        *idioms,
        "i00",
        "i10 i11",
        "i21 i22 i23",
        "bank a w1",
    ]
    separators = [
        *" " * 20,
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
        "?!",
        ";",
        ":",
    ]

    def generate_text(size):
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(size)
        )

    rows = [
        (doc_id, generate_text(60), rng.choice(["aa", "aa", "b.b", None, "und", ""]))
        for doc_id in range(90)
    ]
    edge_cases = [
        (90, None, "aa"),
        (91, "", "cc"),
        (92, "ha " * 50, "aa"),
        (None, "word", "dd"),
        (93, generate_text(30_000), "long"),
    ]
    return rows + edge_cases + rows[:2] * 3


@pytest.mark.parametrize(("top", "min_count", "max_words"), [(3, 4, 4), (2000, 2, 3)])
def test_edge_case_corpus_matches_brute_force(
    spark, scattered, top, min_count, max_words
):
    rows = make_edge_case_corpus()
    corpus_df = fail_first_task_attempt(
        with_extra_columns(documents(spark, rows), "phrase", "count", "score", "key")
    )
    result_df = mine_collocations(corpus_df, top, min_count, max_words)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_collocations(rows, top, min_count, max_words)
    )


def test_breaks_ties_at_threshold_and_prunes_lower_scores(spark, monkeypatch):
    def spy_count_extensions(
        texts_df, frontier_df, *args, original=collocations.count_extensions
    ):
        expanded_phrases.update(row.phrase for row in frontier_df.collect())
        return original(texts_df, frontier_df, *args)

    tied_phrases = [f"k{n} v{n}" for n in range(40)]
    low_score_phrases = [f"the w{n}" for n in range(40)]
    rows = [
        (
            0,
            ".".join(tied_phrases * 2 + low_score_phrases * 2 + tied_phrases[-1:]),
            "aa",
        )
    ]
    expanded_phrases = set()
    monkeypatch.setattr(collocations, "count_extensions", spy_count_extensions)
    monkeypatch.setattr("leaselens.llm.sieve.MAX_SIEVE_WORDS", 1)
    result_df = mine_collocations(documents(spark, rows), top=2, min_count=2).orderBy(
        "rank"
    )
    assert ([row.phrase for row in result_df.collect()], expanded_phrases) == (
        ["k39 v39", "k0 v0"],
        set(tied_phrases),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, " . "), (4, "too rare")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(documents(spark, rows)).collect() == []


def test_dice_score_is_exact_beyond_64_bits(spark):
    counts_df = make_jvm_df(
        spark, [(2**62 - 1, 2**62, 2**62)], "a bigint, l bigint, r bigint"
    )
    assert counts_df.select(dice_score("a", "l", "r")).first()[0] == 999_999


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_duckdb_sql(
        queries.COLLOCATIONS_SQL,
        documents=queries.read_table(spark, sample_dir, "documents"),
    )
    assert expected and to_multiset(
        queries.collocations(spark, sample_dir).collect()
    ) == to_multiset(expected)
