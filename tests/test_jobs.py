"""Tests for job-level guarantees: quarantining, idempotent reruns, resuming after failure, and no key reuse."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote_plus
from xml.etree import ElementTree

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from leaselens.jobs import admin, browse, collect, cycles, export, intake, maintenance
from leaselens.operators.forms import union_forms
from leaselens.operators.messages import message_entries
from leaselens.plans.sql import load_sql
from leaselens.plans.workspace import create_temp_registry
from leaselens.schemas import FORM_SCHEMAS, REGISTRY_SCHEMAS
from leaselens.sources.outbox import read_outbox, read_xml_messages
from leaselens.sources.quarantine import read_quarantine
from leaselens.sources.store import Store
from leaselens.sources.tables import read_forms, read_table, read_tables
from tests import row_model
from tests.helpers import (
    AS_OF,
    DEVICE_COLUMNS,
    ENTRY_COLUMNS,
    STATUS_COLUMNS,
    assert_rows,
    to_multiset,
    entry,
    count_files_read,
    populate_registry,
    load_tables,
    run_sql,
    table,
    values,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def collect_tables(store):
    return {name: to_multiset(store.read(name).collect()) for name in store.tables()}


def forms(spark, **tables):
    return union_forms(
        {name: table(spark, name, tables.get(name, [])) for name in FORM_SCHEMAS}
    )


@pytest.fixture
def registry(spark, odd_dir):
    return create_temp_registry(spark, odd_dir, *REGISTRY_SCHEMAS)


def test_refresh_is_idempotent_and_quarantines_all_invalid_entries(
    spark, registry, store, odd_dir, monkeypatch
):
    lease_docs, system_docs, vendors = read_tables(
        spark, odd_dir, "lease_docs", "system_docs", "mac_vendors"
    )
    inputs = {"lease_docs": lease_docs, "system_docs": system_docs, "vendors": vendors}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(cycles, "fill_outbox", stop)
        cycles.refresh(registry, store, AS_OF, **inputs)
    saved_before_export = collect_tables(registry)
    cycles.refresh(registry, store, AS_OF, **inputs)

    tables = load_tables(odd_dir)
    assert collect_tables(registry) == saved_before_export
    expected_entries = row_model.Registry(tables).collect_leases().message_entries()
    assert_rows(message_entries(read_outbox(store)), ENTRY_COLUMNS, expected_entries)

    entries = row_model.parse_lease_entries(tables["lease_docs"])
    documents = tables["system_docs"]
    for feed, columns, all_rows, valid_rows in (
        (
            "lease_docs",
            "interface polled_at ip mac hostname leasetime",
            entries,
            row_model.valid_leases(entries),
        ),
        (
            "system_docs",
            f"polled_at {STATUS_COLUMNS}",
            row_model.parse_snapshots(documents),
            row_model.valid_snapshots(documents),
        ),
    ):
        valid_keys = {(row["doc_id"], row["entry_no"]) for row in valid_rows}
        rejected_df = read_quarantine(registry, feed).dropna(
            subset=["entry_no", "reject_reason"]
        )
        expected = [
            row
            for row in all_rows
            if (row["doc_id"], row["entry_no"]) not in valid_keys
        ]
        assert_rows(
            rejected_df.drop("xml", "reject_reason"),
            f"doc_id entry_no {columns}",
            expected,
        )


def test_leases_and_status_are_committed_atomically(
    spark, registry, odd_dir, monkeypatch
):
    monkeypatch.setattr(cycles, "collect_firewall_status", stop)
    with pytest.raises(SimulatedCrash):
        cycles.collect_responses(
            registry,
            *read_tables(spark, odd_dir, "lease_docs", "system_docs", "mac_vendors"),
        )
    assert registry.version == 1


def test_task_retries_do_not_affect_backfill_result(spark, store, odd_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    entries, vendors = read_tables(spark, odd_dir, "raw_leases", "mac_vendors")
    collect.backfill_registry(
        store,
        entries.repartition(3).mapInArrow(fail_first_attempt, entries.schema),
        vendors,
        1,
    )
    assert to_multiset(store.read("devices").collect()) == to_multiset(
        run_sql(odd_dir, load_sql("backfill_registry"))[1]
    )


def test_collect_leases_filters_by_interface(spark, registry, odd_dir):
    collect.collect_leases(
        registry,
        *read_tables(spark, odd_dir, "lease_docs", "mac_vendors"),
        "ethernet1/2",
    )

    tables = load_tables(odd_dir)
    tables["lease_docs"] = [
        row for row in tables["lease_docs"] if row["interface"] == "ethernet1/2"
    ]
    expected = row_model.Registry(tables).collect_leases().devices.values()
    assert_rows(registry.read("devices").drop("uid"), DEVICE_COLUMNS, expected)


def test_backfill_resumes_and_preserves_keys(spark, store, odd_dir):
    entries, vendors = read_tables(spark, odd_dir, "raw_leases", "mac_vendors")
    assert collect.backfill_registry(store, entries, vendors, 3, stop_after=1) == 2
    initial_keys = set(store.read("devices").select("uid", "mac").collect())

    assert collect.backfill_registry(store, entries, vendors, 5) == 0
    completed_version = store.version
    assert collect.backfill_registry(store, entries, vendors, 3) == 0

    assert store.version == completed_version == 4
    assert initial_keys < set(store.read("devices").select("uid", "mac").collect())
    rows = load_tables(odd_dir)["raw_leases"]
    assert read_quarantine(store, "raw_leases").count() == len(rows) - len(
        row_model.valid_leases(rows)
    )


def test_interrupted_nightly_cycle_resumes_at_first_unfinished_job(
    spark, registry, store, odd_dir, monkeypatch
):
    def run_nightly_cycle():
        documents, vendors = read_tables(spark, odd_dir, "lease_docs", "mac_vendors")
        reopened_registry = Store(spark, registry.location)
        forms_df = read_forms(spark, odd_dir)
        return cycles.nightly_cycle(
            reopened_registry,
            store,
            AS_OF,
            forms=forms_df,
            lease_docs=documents,
            vendors=vendors,
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(cycles, "retention_sweep", stop)
        run_nightly_cycle()
    assert run_nightly_cycle() == ["retention", "export"]
    assert run_nightly_cycle() == []

    expected = (
        row_model.Registry(load_tables(odd_dir))
        .apply_forms()
        .collect_leases()
        .sweep()
        .message_entries()
    )
    assert_rows(message_entries(read_xml_messages(store)), ENTRY_COLUMNS, expected)


def test_export_overwrites_previous_output_with_one_document_per_line(
    spark, registry, store
):
    export.export_update_messages(registry, store, AS_OF)
    device = {
        "uid": 1,
        "mac": "aa",
        "ip_num": 1,
        "hostname": "two\nlines",
        "lease_time": AS_OF,
    }
    export.export_update_messages(
        populate_registry(registry, devices=[device], device_groups=[]), store, AS_OF
    )

    [folder] = store.paths("xml_messages")
    [line] = [
        line
        for path in Path(folder).glob("*.txt")
        for line in path.read_bytes().splitlines()
    ]
    assert ElementTree.fromstring(line).find("payload/login/entry").attrib == {
        "name": "two\nlines",
        "ip": "0.0.0.1",
    }


def test_large_group_is_exported_as_single_document_in_each_format(
    spark, store, tmp_path, scattered
):
    ids_df = spark.range(150_000)
    outbox = Store(spark, tmp_path / "outbox")
    populate_registry(
        store,
        device_groups=[
            {"uid": 1, "group_name": "everyone"},
            {"uid": 2, "group_name": "nobody"},
        ],
    )
    devices = ids_df.selectExpr(
        "id AS uid", "string(id) AS mac", "concat('host-', id) AS hostname"
    )
    store.replace(
        "devices",
        table(spark, "devices").unionByName(devices, allowMissingColumns=True),
    )
    store.replace(
        "memberships",
        ids_df.selectExpr("id AS uid", "id AS device_uid", "1 AS group_uid"),
    )
    export.export_update_messages(store, outbox, AS_OF)
    export.fill_outbox(store, outbox, AS_OF)

    [folder] = outbox.paths("xml_messages")
    lines = [
        line
        for path in Path(folder).glob("*.txt")
        for line in path.read_text().splitlines()
    ]
    for messages in (lines, map(unquote_plus, values(read_outbox(outbox), "encoded"))):
        member_counts = [
            len(ElementTree.fromstring(xml).find("payload/groups/entry/members"))
            for xml in messages
        ]
        assert sorted(member_counts) == [0, 150_000]


def test_truncated_message_raises_parse_error(registry):
    truncated_df = export.build_current_messages(registry, AS_OF).selectExpr(
        "substring_index(xml, '</members>', 1) AS xml"
    )
    with pytest.raises(PythonException, match="ParseError"):
        message_entries(truncated_df).collect()


def test_forms_are_applied_sequentially_and_exactly_once(spark, store):
    nas = {"uid": 1, "mac": "stnas", "display_name": "nas", "ip_num": 1}
    populate_registry(
        store,
        devices=[nas, {"uid": 2, "mac": "aa"}],
        device_groups=[{"uid": 5, "group_name": "lab"}],
    )
    forms_df = forms(
        spark,
        device_changes=[
            {
                "seq": 1,
                "action": "add_static",
                "display_name": "NAS",
                "ip": "0.0.0.9",
            },  # name is still in use
            {
                "seq": 2,
                "action": "edit_static",
                "uid": 1,
                "display_name": "box",
                "ip": "0.0.0.2",
            },
            {
                "seq": 3,
                "action": "delete_static",
                "uid": 1,
                "display_name": "nas",
                "ip": "0.0.0.1",
            },  # stale name and IP
            {"seq": 4, "action": "set_display_name", "uid": 1, "display_name": "crate"},
            {
                "seq": 5,
                "action": "edit_static",
                "uid": 1,
                "display_name": "",
                "ip": "0.0.0.3",
            },
            {
                "seq": 6,
                "action": "delete_static",
                "uid": 1,
                "display_name": "CRATE ",
                "ip": "0.0.0.02",
            },
            {
                "seq": 7,
                "action": "add_static",
                "display_name": "Nas",
                "ip": "0.0.0.9",
            },  # name is available again
            {
                "seq": 8,
                "action": "set_display_name",
                "uid": 3,
                "display_name": "guessed key",
            },
        ],
        group_changes=[
            {"seq": 9, "action": "delete_group", "uid": 5, "group_name": "lab"},
            {"seq": 10, "action": "add_group", "group_name": "new"},
        ],
        member_changes=[
            {
                "seq": 5,
                "action": "add_member",
                "device_uid": 1,
                "group_uid": 0,
            },  # cascade-deleted with its device
            {
                "seq": 6,
                "action": "add_member",
                "device_uid": 1,
                "group_uid": 0,
            },  # same seq: device is deleted first
            {
                "seq": 8,
                "action": "add_member",
                "device_uid": 2,
                "group_uid": 5,
            },  # cascade-deleted with its group
            {
                "seq": 9,
                "action": "add_member",
                "device_uid": 2,
                "group_uid": 5,
            },  # same seq: group is deleted first
            {
                "seq": 11,
                "action": "add_member",
                "device_uid": 2,
                "group_uid": 6,
            },  # must not reference the new group
        ],
    )
    admin.apply_admin_changes(store, forms_df, AS_OF)
    after_first_run = collect_tables(store)
    admin.apply_admin_changes(store, forms_df, AS_OF)
    admin.apply_bulk_change(store, forms_df, "add_group", AS_OF)

    assert collect_tables(store) == after_first_run
    assert dict(store.read("devices").select("uid", "display_name").collect()) == {
        2: None,
        3: "Nas",
    }
    assert store.read("device_groups").collect() == [(7, "new", None)]
    assert sorted(
        values(admin.read_with_origin(store, "memberships"), "origin_id")
    ) == [9, 11]
    reasons = Counter(values(read_quarantine(store, "forms"), "reject_reason"))
    assert reasons == {"name_taken": 1, "bad_name": 1, "unknown_device": 1}


def test_key_of_device_deleted_by_retention_is_not_reused(spark, store):
    populate_registry(
        store,
        devices=[{"uid": 40, "mac": "aa", "lease_time": AS_OF.replace(year=2020)}],
    )
    maintenance.retention_sweep(store, AS_OF)
    collect.merge_history(
        store, table(spark, "raw_leases", [entry(1, "aa", "10.0.0.1", AS_OF)])
    )
    assert values(store.read("devices"), "uid") == [41]


def test_new_device_does_not_inherit_orphaned_membership(spark, store):
    populate_registry(
        store,
        memberships=[{"uid": 1, "device_uid": 1}, {"uid": 2, "device_uid": 2**63 - 1}],
    )
    collect.merge_history(
        store, table(spark, "raw_leases", [entry(1, "aa", "10.0.0.1", AS_OF)])
    )
    assert values(store.read("devices"), "uid") == [2]


def test_retention_sweep_and_vendor_enrichment_are_idempotent(spark, registry, odd_dir):
    results = []
    for _ in range(2):
        maintenance.retention_sweep(registry, AS_OF)
        collect.fill_vendors(registry, read_table(spark, odd_dir, "mac_vendors"))
        results.append(collect_tables(registry))
    assert results[0] == results[1]


def test_second_cycle_parses_only_new_responses_and_does_not_restore_deleted_devices(
    spark, store, monkeypatch
):
    def run_cycle(*doc_ids):
        rows = [
            {
                "doc_id": n,
                "xml": f"<entry><ip>10.0.0.{n}</ip><mac>m{n}</mac></entry>" * (n < 9),
            }
            for n in doc_ids
        ]
        cycles.collect_responses(
            store,
            table(spark, "lease_docs", rows),
            table(spark, "system_docs"),
            table(spark, "mac_vendors"),
        )

    def spy_split_feed(feed, documents, split=intake.split_feed):
        parsed_doc_ids.extend(values(documents, "doc_id"))
        return split(feed, documents)

    parsed_doc_ids = []
    populate_registry(store)
    run_cycle(3, 5, 9)
    store.replace("devices", store.read("devices").filter("mac != 'm3'"))
    monkeypatch.setattr(intake, "split_feed", spy_split_feed)
    run_cycle(1, 3, 4, 5, 9)

    assert sorted(parsed_doc_ids) == [1, 4]
    assert dict(store.read("devices").select("uid", "mac").collect()) == {
        2: "m5",
        3: "m1",
        4: "m4",
    }
    assert values(read_quarantine(store, "lease_docs"), "doc_id") == [9]


def test_late_arriving_status_does_not_overwrite_newer_status(spark, store):
    populate_registry(store)
    for doc_id in (9, 3):
        status_xml = f"<system><hostname>gate</hostname><serial>7</serial><sw-version>{doc_id}</sw-version></system>"
        collect.collect_firewall_status(
            store, table(spark, "system_docs", [{"doc_id": doc_id, "xml": status_xml}])
        )
    assert values(store.read("firewall_status"), "sw_version") == ["9"]


def test_archive_stores_valid_entries_once_and_prunes_reads_by_day(spark, store):
    valid_entry = entry(1, "aa", "10.0.0.1", AS_OF)
    earlier_entry = {
        **entry(2, "bb", "10.0.0.2", None),
        "polled_at": AS_OF.replace(day=5),
    }
    intake.archive_entries(
        store,
        table(
            spark,
            "raw_leases",
            [valid_entry, earlier_entry, entry(3, " cc", "nowhere ", AS_OF)],
        ),
    )

    pruned_df = intake.read_archive(store, [date(2024, 1, 5), date(2024, 1, 6)])
    assert (values(pruned_df, "seq"), count_files_read(pruned_df)) == ([2], 1)
    assert sorted(values(intake.read_archive(store), "seq")) == [1, 2]
    assert read_quarantine(store, "raw_leases").select(
        "mac", "ip", "reject_reason"
    ).collect() == [(" cc", "nowhere ", "bad_ip")]


@pytest.mark.parametrize(
    ("action", "refused"),
    [
        ("add_static", {2: "name_taken", 3: "bad_ip"}),
        ("add_member", {4: "unknown_device"}),
        ("edit_group", {5: "missing_key"}),
    ],
)
def test_bulk_change_quarantines_only_invalid_forms_for_its_action(
    spark, store, action, refused
):
    static_forms = [
        {
            "seq": seq,
            "action": "add_static",
            "display_name": "nas",
            "ip": f"1.2.3.{seq}00",
        }
        for seq in (1, 2, 3)
    ]
    member_form = {"seq": 4, "action": "add_member", "device_uid": 5, "group_uid": 1}
    forms_df = forms(
        spark,
        device_changes=static_forms,
        member_changes=[member_form],
        group_changes=[{"seq": 5, "action": "edit_group"}],
    )
    admin.apply_bulk_change(populate_registry(store), forms_df, action, AS_OF)
    assert (
        dict(read_quarantine(store, "forms").select("seq", "reject_reason").collect())
        == refused
    )


def test_browsing_unknown_group_returns_no_rows_and_leaves_registry_unchanged(registry):
    assert (
        browse.browse(
            registry, AS_OF, ["group_members", "group_candidates"], "nobody"
        ).collect()
        == []
    )
    assert registry.version == 1


def test_listings_include_keys_required_by_forms(store):
    devices = [
        {"uid": uid, "mac": f"m{uid}", "hostname": "pc", "source": "FW"}
        for uid in (7, 8)
    ]
    membership = {"uid": 40, "device_uid": 7, "group_uid": 3}
    populate_registry(
        store,
        devices=devices,
        device_groups=[{"uid": 3, "group_name": "lab"}],
        memberships=[membership],
    )
    assert sorted(
        browse.browse(store, AS_OF, group="lab").select("listing", "uid").collect()
    ) == [
        ("dhcp_devices", 7),
        ("dhcp_devices", 8),
        ("group_candidates", 8),
        ("group_members", 40),
        ("list_groups", 3),
    ]


def test_clock_sleeps_until_next_tick_and_skips_missed_ticks():
    elapsed = [100]
    ticks = export.clock_ticks(
        now=lambda: AS_OF + timedelta(seconds=sum(elapsed)), sleep=elapsed.append
    )
    assert [next(ticks), next(ticks), elapsed] == [
        AS_OF,
        AS_OF + timedelta(seconds=1350),
        [100, 1250],
    ]
    elapsed.append(3000)
    assert next(ticks) == AS_OF + timedelta(seconds=3 * 1350)
