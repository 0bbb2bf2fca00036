"""Tests that SimHash connected components match a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from leaselens.llm import queries
from leaselens.llm.pivots import (
    assign_tiles,
    generate_pivot_families,
    find_spanning_edges,
)
from leaselens.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.helpers import to_multiset, settings, values
from tests.llm.corpus import TextGenerator, documents, make_jvm_df, with_extra_columns

pytestmark = pytest.mark.usefixtures("scattered")


def fingerprint(text):
    normalized = "".join(
        char.lower() if "A" <= char <= "Z" else " " if "\t" <= char <= "\r" else char
        for char in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints, max_distance):
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


def expected_rows(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    components = brute_force_components(fingerprints, 3)
    return to_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id, _ in rows
    )


def test_edge_case_texts_and_edit_chains_match_brute_force(spark):
    generator = TextGenerator(1)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one",
        "one two",
        "ONE\ntwo ",
        "É",
        "é",
        "a\xa0b",
        "a b c " * 40_000,
    ]
    for _ in range(8):
        words = generator.words(300)
        for _ in range(12):
            words[generator.randrange(300)] = generator.text(1)
            texts.append(" ".join(words))
    rows = list(zip(generator.sample(range(-500, 500), len(texts)), texts))
    rows += rows[:4]
    actual = find_near_duplicates(
        with_extra_columns(documents(spark, rows), "fingerprint", "component")
    ).collect()

    assert to_multiset(actual) == expected_rows(rows)
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 20
    )


@pytest.mark.parametrize(("limit", "slice_size"), [(3, 256), (3, 7), (1, 3), (5, 20)])
def test_spanning_edges_yield_same_components_as_brute_force(spark, limit, slice_size):
    rng, unsigned_fingerprints = Random(limit), set()
    for _ in range(150):
        base = rng.getrandbits(64)
        unsigned_fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([limit, limit + 1]))
            ),
        }
    unsigned_fingerprints |= {
        base ^ sum(1 << bit for bit in rng.sample(range(20), 5)) for _ in range(200)
    }
    fingerprints = {fp - (fp >> 63 << 64): fp for fp in unsigned_fingerprints}
    edges = find_spanning_edges(
        make_jvm_df(
            spark, zip(fingerprints, fingerprints), "node bigint, fingerprint bigint"
        ),
        limit,
        slice_size,
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == brute_force_components(fingerprints, limit)


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    """Each of the 4,096 fingerprints is within Hamming distance 3 of 298 others."""
    edges = find_spanning_edges(
        spark.range(4096).selectExpr("id AS node", "id AS fingerprint"), 3
    ).collect()
    assert set(reference_connected_components(range(4096), edges).values()) == {0}
    assert len(edges) < 4096 * 15


def test_splits_skewed_cell_without_losing_connectivity(spark):
    """All 12,000 fingerprints share a cell in three pivot families; without splitting, each would be replicated to 47 of its tiles."""
    families = np.array(generate_pivot_families(6)[:3]).view(np.uint64)
    varying_mask = int(np.bitwise_or.reduce(families ^ families[:, :1], axis=None))
    rng, varying_bits, fingerprints = (
        Random(1),
        [1 << bit for bit in range(63) if varying_mask >> bit & 1],
        set(),
    )
    for _ in range(6000):
        base = rng.getrandbits(63) & varying_mask
        fingerprints |= {base, base ^ sum(rng.sample(varying_bits, rng.choice([3, 4])))}
    fingerprints_df = make_jvm_df(
        spark, zip(fingerprints, fingerprints), "node bigint, fingerprint bigint"
    )

    candidates = np.array(list(fingerprints))
    close_pairs = [
        (fp, int(neighbor))
        for fp in fingerprints
        for neighbor in candidates[np.bitwise_count(candidates ^ fp) <= 3]
    ]
    assert reference_connected_components(
        fingerprints, find_spanning_edges(fingerprints_df, 3).collect()
    ) == reference_connected_components(fingerprints, close_pairs)
    assert assign_tiles(fingerprints_df, 3).count() < 20 * len(fingerprints)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (5, "a b c"),
            (3, "A b  c"),
            (3, "A b  c"),
            (8, None),
            (9, ""),
            (None, "x"),
            (7, "other"),
        ],
    )
    docs_df = with_extra_columns(docs_df, "component_id")
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, sorted(values(deduped_df, "doc_id"))) == (
        docs_df.columns,
        [3, 7, 8],
    )


def test_duplicate_ids_are_resolved_independently_of_row_order(spark):
    rows = [
        (1, "second text"),
        (1, "first text"),
        (2, "alone"),
        (3, "Alone"),
        (3, "ALONE"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = with_extra_columns(
            documents(spark, ordered_rows), "row", "stays", "a.b"
        ).selectExpr("map(1, 2) AS tags", "*")
        deduped_df = drop_near_duplicates(docs_df)
        assert deduped_df.dtypes == docs_df.dtypes
        assert to_multiset(
            deduped_df.select("doc_id", "text").collect()
        ) == to_multiset([(1, "first text"), (2, "alone")])


def test_dropping_few_duplicates_does_not_shuffle_text(spark, tmp_path):
    documents(spark, [(1, "a b c"), (2, "A b c"), (3, "other")]).write.parquet(
        f"{tmp_path}/documents"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        deduped_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/documents"))
        assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert ("hashpartitioning" in final_plan, final_plan.count("text:string")) == (
        False,
        1,
    )


def test_handles_null_ids_and_empty_input(spark):
    result_df = find_near_duplicates(
        documents(spark, [(None, "same"), (4, "same"), (None, "alone")])
    )
    assert to_multiset(
        result_df.select("doc_id", "component_id").collect()
    ) == to_multiset([(None, 4), (4, 4), (None, None)])
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == expected_rows(rows)
