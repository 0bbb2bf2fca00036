"""Tests that spaced-seed matching finds the same overlaps as a brute-force search of all alignments."""

import re
from itertools import combinations

import pytest

from leaselens.llm import decontamination, queries
from leaselens.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
    unchecked_items,
)
from tests.helpers import to_multiset, values
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_jvm_df,
    make_numbered_documents,
    with_extra_columns,
)

pytestmark = pytest.mark.usefixtures("scattered")

BENCHMARK_ITEM = [f"w{i}" for i in range(13)]


def make_benchmark(spark, texts):
    return make_jvm_df(spark, enumerate(texts), "item_id bigint, text string")


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(doc_words, item_words):
    for shift in range(-len(item_words), len(doc_words)):
        positions = range(max(shift, 0), min(len(doc_words), len(item_words) + shift))
        matches = {
            pos for pos in positions if doc_words[pos] == item_words[pos - shift]
        }
        windows = [
            matches.intersection(positions[start : start + 13])
            for start in range(len(positions) - 12)
        ]
        covered = set().union(*(window for window in windows if len(window) >= 11))
        if (
            len(positions) == len(item_words) < 13
            and len(matches) / len(item_words) >= 11 / 13
        ):
            covered = matches
        if covered:
            yield min(covered), max(covered) + 1, min(covered) - shift


def brute_force_report(texts, items):
    for doc_id, text in enumerate(texts):
        overlaps = [
            (item_id, *span)
            for item_id, item in enumerate(items)
            for span in brute_force_overlaps(text, item)
        ]
        item_ids, starts, ends, _ = zip(*overlaps) if overlaps else [[None]] * 4
        yield doc_id, bool(overlaps), min(item_ids), min(starts), max(ends)


@pytest.mark.parametrize(
    "max_places", [0, 32], ids=["all seeds crowded", "none crowded"]
)
def test_random_passages_match_brute_force(spark, monkeypatch, max_places):
    monkeypatch.setattr(decontamination, "_MAX_SEED_PLACES", max_places)
    generator = TextGenerator(1)
    items = [
        generator.words(count) for count in (1, 2, 3, 6, 7, 9, 12, 13, 14, 20, 40)
    ] + [["ha"] * 15]
    texts = []
    for _ in range(250):
        passage = generator.choice(items)[generator.choice([0, 0, 1, 5]) :]
        edit_rate = generator.choice([0, 0.1, 0.3])
        edited = [
            "other" if generator.random() < edit_rate else word for word in passage
        ]
        texts.append(
            generator.words(generator.choice([0, 2, 20]))
            + edited
            + generator.words(generator.choice([0, 20]))
        )
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for span in brute_force_overlaps(text, item)
    ]
    input_dfs = make_numbered_documents(spark, map(", ".join, texts)), make_benchmark(
        spark, (" ".join(item).upper() for item in items)
    )
    overlaps_df = find_overlaps(*input_dfs, OverlapRule(min_words=1))
    assert 50 < len({row[0] for row in expected}) < 200
    assert to_multiset(overlaps_df.collect()) == to_multiset(expected)


def test_instruction_shared_by_items_does_not_cause_join_explosion(spark, monkeypatch):
    generator = TextGenerator(2)
    join_row_counts = []
    original_verified_hits = decontamination._verified_hits

    def spy_verified_hits(document_seeds, item_seeds, rule):
        join_row_counts.append(document_seeds.join(item_seeds, "seed").count())
        return original_verified_hits(document_seeds, item_seeds, rule)

    monkeypatch.setattr(decontamination, "_verified_hits", spy_verified_hits)
    instruction = generator.words(16)
    items = [
        instruction + [f"q{item_id}x{pos}" for pos in range(9)]
        for item_id in range(200)
    ]
    items[5] = instruction[2:11]
    quotes = [
        instruction,
        instruction[:10],
        instruction[1:11],
        instruction[5:],
        instruction[6:],
        items[30][8:],
    ]
    quotes += [
        ["other" if pos in (3, 9) else word for pos, word in enumerate(quote)]
        for quote in quotes
    ]
    texts = [
        generator.words(padding) + quote + generator.words(padding)
        for quote in quotes
        for padding in (0, 1, 8)
    ]

    for num_items in (50, 200):
        docs_df = make_numbered_documents(spark, map(" ".join, texts))
        report = sorted(
            contamination_report(
                docs_df, make_benchmark(spark, map(" ".join, items[:num_items]))
            ).collect()
        )
        assert report == list(brute_force_report(texts, items[:num_items]))
    assert {row.item_id for row in report} == {None, 0, 5, 30}
    assert join_row_counts[1] <= 1.1 * join_row_counts[0]


@pytest.mark.parametrize("sieve_words", [1, 1 << 22])
def test_matches_with_two_substitutions_but_not_three(spark, monkeypatch, sieve_words):
    monkeypatch.setattr("leaselens.llm.sieve.MAX_SIEVE_WORDS", sieve_words)
    substitutions = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "x" if pos in positions else word for pos, word in enumerate(BENCHMARK_ITEM)
        )
        for positions in substitutions
    ]
    report = sorted(
        contamination_report(
            make_numbered_documents(spark, texts),
            make_benchmark(spark, [" ".join(BENCHMARK_ITEM)]),
        ).collect()
    )
    assert [row.contaminated for row in report] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_matches_short_and_cjk_items_and_reports_unchecked_items(spark, caplog):
    # The questions are synthetic.
    chinese = "一列火车每小时行驶六十公里那么它三个半小时一共行驶多少公里"
    benchmark_df = make_benchmark(
        spark,
        [
            "who wrote the tale of kalo",
            " ".join(BENCHMARK_ITEM[:12]),
            chinese,
            "yes",
            None,
        ],
    )
    quotes = [
        "So, who wrote the tale of Kalo?",
        " ".join([*BENCHMARK_ITEM[:5], "x", *BENCHMARK_ITEM[6:12]]),
        f"题目{chinese}答案",
    ]
    texts = [
        *quotes,
        chinese.replace("六", "七"),
        "yes, who wrote the book of kalo",
        "一列火车",
    ]
    report_df = contamination_report(
        make_numbered_documents(spark, texts), benchmark_df
    )
    assert values(report_df.orderBy("doc_id"), "item_id") == [0, 1, 2, 2, None, None]
    assert (
        sorted(unchecked_items(benchmark_df).collect()),
        "2 benchmark items" in caplog.text,
    ) == ([(3, 1), (4, 0)], True)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapRule(masks=("1111111",))


def test_handles_null_duplicate_and_very_long_rows(spark):
    item_text = " ".join(BENCHMARK_ITEM)
    docs = [
        (1, None),
        (2, ""),
        (3, item_text),
        (3, item_text),
        (None, item_text),
        (4, "filler " * 300_000 + item_text),
        (5, "a"),
        (5, "a"),
    ]
    docs = with_extra_columns(documents(spark, docs), "id", "seed", "contaminated")
    benchmark_df = make_jvm_df(
        spark,
        [(None, item_text), (1, item_text), (1, item_text), (2, None), (3, "")],
        "item_id bigint, text string",
    )

    clean_rows = [(doc_id, False, None, None, None) for doc_id in (1, 2, 5, 5)]
    contaminated_rows = [(doc_id, True, 1, 0, 13) for doc_id in (3, 3, None)] + [
        (4, True, 1, 300_000, 300_013)
    ]
    assert to_multiset(
        contamination_report(docs, benchmark_df).collect()
    ) == to_multiset(clean_rows + contaminated_rows)
    expected_pairs = [
        (doc_id, item_id) for doc_id in (3, 4, None) for item_id in (1, None)
    ]
    assert to_multiset(
        find_overlaps(docs, benchmark_df).select("doc_id", "item_id").collect()
    ) == to_multiset(expected_pairs)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (clean_df.columns, sorted(values(clean_df, "doc_id"))) == (
        docs.columns,
        [1, 2, 5, 5],
    )


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            make_numbered_documents(spark, [" ".join(BENCHMARK_ITEM)]),
            make_benchmark(spark, []),
        ).count()
        == 1
    )
    assert (
        contamination_report(
            documents(spark, []), make_benchmark(spark, [" ".join(BENCHMARK_ITEM)])
        ).collect()
        == []
    )


def test_flags_sample_documents_containing_a_benchmark_item(spark, sample_dir):
    def load_normalized_texts(table_name):
        return {
            row[0]: f" {' '.join(tokenize(row.text))} "
            for row in queries.read_table(spark, sample_dir, table_name).collect()
        }

    items = load_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in load_normalized_texts("documents").items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_contamination(spark, sample_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
