"""Tests for byte-exact deduplication and the invariants of its extendible hash index."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from leaselens.llm import exact_dedup, queries
from leaselens.llm.bloom import build_filter
from leaselens.llm.exact_dedup import find_exact_duplicates, open_index
from tests.helpers import to_multiset
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_numbered_documents,
    run_duckdb_sql,
    with_extra_columns,
)

pytestmark = pytest.mark.usefixtures("scattered")

LONG_TEXT = "long " * 200_000
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + "!",
    *["hot"] * 100,
    *TextGenerator(1).words(200),
]


def expected_duplicates(docs_df):
    return to_multiset(run_duckdb_sql(queries.EXACT_DUPLICATES_SQL, documents=docs_df))


def test_directory_doubles_until_buckets_are_within_capacity(spark, tmp_path):
    docs_df = with_extra_columns(
        make_numbered_documents(spark, TEXTS), "key", "bytes", "keep_id"
    )
    assert to_multiset(
        find_exact_duplicates(docs_df, str(tmp_path), bucket_capacity=8).collect()
    ) == expected_duplicates(docs_df)

    index = open_index(spark, str(tmp_path))
    slots_by_bucket = defaultdict(list)
    for slot, bucket, local_depth in index.directory.collect():
        slots_by_bucket[bucket, local_depth].append(slot)
    assert sorted(slot for slots in slots_by_bucket.values() for slot in slots) == list(
        range(2**index.depth)
    )
    assert all(
        len(slots) == 2 ** (index.depth - local_depth)
        for (_, local_depth), slots in slots_by_bucket.items()
    )
    assert len({local_depth for _, local_depth in slots_by_bucket}) > 1

    bucket_sizes = Counter(row.bucket for row in index.entries.collect())
    assert (max(bucket_sizes.values()) <= 8, bucket_sizes.total()) == (
        True,
        len({text or "" for text in TEXTS}),
    )


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark, tmp_path):
    docs_df = make_numbered_documents(spark, TEXTS)
    result_df = find_exact_duplicates(
        docs_df, str(tmp_path), 2, key=lambda text: (length(text) % 5).cast("bigint")
    )
    assert to_multiset(result_df.collect()) == expected_duplicates(docs_df)
    assert open_index(spark, str(tmp_path)).chains.count() > 100


def test_bloom_filter_false_positives_are_indexed_once(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "build_filter", lambda keys: build_filter(keys, max_blocks=1)
    )
    docs_df = make_numbered_documents(
        spark, [str(i) for i in [*range(600), *range(300)]]
    )
    assert to_multiset(find_exact_duplicates(docs_df).collect()) == expected_duplicates(
        docs_df
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    ).drop("text_sha256")
    assert to_multiset(result_df.collect()) == to_multiset(
        [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    )
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    assert to_multiset(
        queries.exact_duplicates(spark, sample_dir).collect()
    ) == expected_duplicates(docs_df)


def test_duplicate_groups_match_pairwise_comparison(spark):
    duplicate_groups = [
        [doc_id for doc_id, other in enumerate(TEXTS) if (other or "") == (text or "")]
        for text in TEXTS
    ]
    result_df = find_exact_duplicates(
        make_numbered_documents(spark, TEXTS), bucket_capacity=8
    ).drop("text_sha256")
    assert sorted(result_df.collect()) == [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in enumerate(duplicate_groups)
    ]
