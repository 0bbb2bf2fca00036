"""Tests that each corpus pipeline stage removes exactly the bad documents injected for that stage."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leaselens.distributed.scratch import scratch_table, get_shared_folder
from leaselens.llm.tokens import read_tokenizer
from tests.helpers import values
from tests.llm.corpus import TextGenerator, documents, make_jvm_df, with_extra_columns

TEXT_GENERATOR = TextGenerator(1)
QUESTION = TEXT_GENERATOR.text(30)
STORY = TEXT_GENERATOR.text(3000)
BANNER = "kalo mitu rensa"
CLEAN_DOCS = [
    (doc_id, f"{BANNER}\n{TEXT_GENERATOR.text(60)}", "aa", "site")
    for doc_id in range(20)
]
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (100, None, "aa"),
        (101, "", None),
        (102, "12 34", "aa"),
        (103, "привет большой мир"),
    ],
    "line_dedup": [(200, BANNER, "aa", "site")],
    "simhash_near_dedup": [
        (301, STORY),
        (302, f"{STORY} kalo"),
        (None, TEXT_GENERATOR.text(30)),
    ],
    "decontamination": [(400, f"{TEXT_GENERATOR.text(80)} {QUESTION.upper()}")],
}
RETAINED_DOCS = [*CLEAN_DOCS, (300, STORY), (300, STORY)]


@pytest.fixture
def folder(spark, tmp_path):
    make_jvm_df(
        spark, [(1, QUESTION), (2, None)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_its_target_documents(spark, folder):
    rows = RETAINED_DOCS + [
        row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs
    ]
    docs_df = input_df = with_extra_columns(
        documents(spark, rows), "score", "fingerprint", "_site", "ids"
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for stage_name, stage in filter_stages:
        ids_before = set(values(docs_df, "doc_id"))
        docs_df = scratch_table(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert ids_before - set(values(docs_df, "doc_id")) == {
            row[0] for row in BAD_DOCS_BY_STAGE[stage_name]
        }

    retained_rows = docs_df.collect()
    assert sorted(row.doc_id for row in retained_rows) == [*range(20), 300]
    assert all(
        f"{BANNER}\n" not in row.text and row.n_chars == len(row.text)
        for row in retained_rows
    )
    packed_totals = (
        pack_stage(spark, docs_df, folder)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert sorted(
        (doc_id, doc_tokens == packed_tokens)
        for doc_id, doc_tokens, packed_tokens in packed_totals
    ) == [(n, True) for n in [*range(20), 300]]


def test_deduplicates_large_groups_and_packs_long_text_without_truncation(
    spark, folder
):
    generator = TextGenerator(2)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    exact_dup_text, padded_text, near_dup_text = (
        "\n".join(generator.text(size) for _ in range(10)) for size in (10, 10, 250)
    )
    groups = [
        [exact_dup_text] * 40,
        [padded_text + " " * size for size in range(10)],
        [f"{near_dup_text}\nnote {n}" for n in range(30)],
    ]
    groups += [[generator.text(size)] for size in [60] * 20 + [100_000]]
    texts = dict(enumerate(text for group in groups for text in group))
    rows = [
        (doc_id, text, "aa", f"site {doc_id % 2}") for doc_id, text in texts.items()
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")

    scratch_before = set(Path(get_shared_folder(spark)).glob("leaselens-*"))
    packed_totals = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length").collect()
    )
    expected = [
        (first_text, len(tokenizer.encode(first_text, add_special_tokens=False)) + 1)
        for first_text, *_ in groups
    ]
    assert [
        (texts[doc_id], num_tokens) for doc_id, num_tokens in sorted(packed_totals)
    ] == expected
    assert (
        len(set(Path(get_shared_folder(spark)).glob("leaselens-*")) - scratch_before)
        == 1
    )


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
