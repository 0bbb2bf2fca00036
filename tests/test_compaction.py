"""Test that compaction counts each lease entry exactly once, regardless of arrival order or reruns."""

from datetime import timedelta

import pytest

from leaselens.jobs import compaction
from leaselens.jobs.compaction import COMPACT_LEASES, compact_leases
from leaselens.operators.leases import merge_leases, sift_entries
from leaselens.plans.sql import load_sql
from leaselens.sources.quarantine import read_quarantine
from leaselens.sources.tables import read_tables
from tests import row_model
from tests.helpers import (
    AS_OF,
    to_multiset,
    entry,
    load_tables,
    physical_plan,
    run_sql,
    table,
    values,
)

DAY = timedelta(days=1)


def test_late_entries_and_failed_run_do_not_affect_archive_or_devices(
    spark, store, odd_dir, monkeypatch
):
    entries, devices = read_tables(spark, odd_dir, "raw_leases", "devices")
    processed = compact_leases(store, entries.filter("hash(seq) % 2 = 0"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(compaction, "quarantine", None)
        compact_leases(store, entries)
    processed += compact_leases(store, entries)
    final_version = store.version

    rows = load_tables(odd_dir)["raw_leases"]
    archived = COMPACT_LEASES.read(store)
    assert (processed, compact_leases(store, entries), store.version) == (
        len(rows),
        0,
        final_version,
    )
    assert to_multiset(archived.collect()) == to_multiset(
        run_sql(odd_dir, load_sql("compact_lease_archive"))[1]
    )
    assert to_multiset(merge_leases(devices, archived).collect()) == to_multiset(
        run_sql(odd_dir, load_sql("merge_leases"))[1]
    )
    assert read_quarantine(store, "raw_leases").count() == len(rows) - len(
        row_model.valid_leases(rows)
    )


def test_merges_repeated_entries_but_keeps_mac_case_variants_separate(spark, store):
    def make_entry(seq, mac, days):
        return {**entry(seq, mac, "0.0.0.1", None), "polled_at": AS_OF + days * DAY}

    first_batch = [
        make_entry(63, "aa", 0),
        make_entry(63, "aa", 0),
        make_entry(64, "AA", 0),
    ]
    compact_leases(store, table(spark, "raw_leases", first_batch))
    compact_leases(
        store,
        table(
            spark,
            "raw_leases",
            [*first_batch, make_entry(-1, "aa", 900), make_entry(62, " aa", -1)],
        ),
    )

    result = COMPACT_LEASES.read(store).drop(
        "interface", "ip_num", "hostname", "lease_time"
    )
    assert sorted(result.collect()) == [
        (-1, "aa", 63, AS_OF - DAY, AS_OF + 900 * DAY, 3),
        (64, "AA", 64, AS_OF, AS_OF, 1),
    ]


def test_new_entries_are_not_shuffled_before_parsing(spark, store, monkeypatch):
    def capture_plan(entries):
        plans.append(physical_plan(entries))
        return sift_entries(entries)

    plans = []
    rows = [entry(seq, "aa", "0.0.0.1", AS_OF) for seq in range(200)]
    monkeypatch.setattr(compaction, "sift_entries", capture_plan)
    assert [
        compact_leases(store, table(spark, "raw_leases", rows[:end]))
        for end in (100, 200)
    ] == [100, 100]
    assert plans and not any("hashpartitioning" in plan for plan in plans)
    assert values(COMPACT_LEASES.read(store), "sightings") == [200]


def test_counts_entries_once_with_duplicates_gaps_and_nulls_without_broadcast_joins(
    spark, store, scattered
):
    rows = [
        entry(seq, None, "0.0.0.1" if seq % 10 else None, None) for seq in range(200)
    ]
    batches = [], rows[::3], rows[:150] + rows[95:105], rows * 2
    assert [
        compact_leases(store, table(spark, "raw_leases", batch), 2) for batch in batches
    ] == [0, 67, 100, 33]
    result = COMPACT_LEASES.read(store).select(
        "interface", "mac", "seq", "last_seq", "sightings"
    )
    assert result.collect() == [(None, "blank", 1, 199, 180)]
    assert sorted(values(read_quarantine(store, "raw_leases"), "seq")) == list(
        range(0, 200, 10)
    )


def test_count_mismatch_raises_without_committing(spark, store):
    conflicting_rows = [entry(1, mac, "0.0.0.1", AS_OF) for mac in ("aa", "bb")]
    with pytest.raises(RuntimeError, match="took 1 entries"):
        compact_leases(store, table(spark, "raw_leases", conflicting_rows))
    assert values(COMPACT_LEASES.read(store), "seq") == []
