"""Compare the plans that parse XML or apply forms sequentially against the row-by-row reference model."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise
from operator import itemgetter
from re import fullmatch
from urllib.parse import unquote_plus
from xml.etree import ElementTree

import pytest

from leaselens.operators.messages import DEFAULT_MAX_LOGINS
from leaselens.plans import admin, exports, firewalls, leases, registry, streams
from leaselens.schemas import CONTENT_TYPES, VERSION_FIELDS
from leaselens.sources.quarantine import read_quarantine
from tests import row_model
from tests.helpers import (
    ARCHIVE_COLUMNS,
    AS_OF,
    DEVICE_COLUMNS,
    ENTRY_COLUMNS,
    STATUS_COLUMNS,
    ip_to_int,
    assert_rows,
    to_multiset,
    load_tables,
)
from tests.row_model import Registry


@pytest.fixture
def tables(data_dir):
    return load_tables(data_dir)


def latest_snapshots(tables):
    return {
        row["serial"]: row for row in row_model.valid_snapshots(tables["system_docs"])
    }


def stored_status_by_serial(tables):
    return {
        row["serial"]: row
        for row in sorted(tables["firewall_status"], key=itemgetter("uid"))
        if row["serial"]
    }


def polls_by_serial(tables):
    polls = sorted(
        row_model.valid_snapshots(tables["system_docs"]),
        key=itemgetter("serial", "polled_at"),
    )
    return {serial: list(rows) for serial, rows in groupby(polls, itemgetter("serial"))}


def test_read_leases(spark, data_dir, tables):
    columns = "doc_id entry_no interface ip mac hostname leasetime"
    assert_rows(
        leases.read_leases(spark, data_dir),
        columns,
        row_model.parse_lease_entries(tables["lease_docs"]),
    )


def test_read_system_info(spark, data_dir, tables):
    columns = f"doc_id entry_no polled_at {STATUS_COLUMNS}"
    assert_rows(
        firewalls.read_system_info(spark, data_dir),
        columns,
        row_model.parse_snapshots(tables["system_docs"]),
    )


def test_stream_lease_ingest(spark, data_dir, tables):
    expected = row_model.valid_leases(
        row_model.parse_lease_entries(tables["lease_docs"])
    )
    assert_rows(streams.stream_lease_ingest(spark, data_dir), ARCHIVE_COLUMNS, expected)


def test_collect_leases(spark, data_dir, tables):
    saved_df = leases.collect_leases(spark, data_dir)
    expected = sorted(
        Registry(tables).collect_leases().devices.values(), key=itemgetter("uid")
    )
    assert_rows(saved_df.drop("uid"), DEVICE_COLUMNS, expected)

    mac_by_uid = dict(saved_df.select("uid", "mac").collect())
    assert [mac_by_uid[uid] for uid in sorted(mac_by_uid)] == [
        device["mac"] for device in expected
    ]
    assert all(
        mac_by_uid[device["uid"]] == device["mac"] for device in tables["devices"]
    )


@pytest.mark.parametrize(
    ("plan", "keys"),
    [
        (firewalls.latest_firewall_status, "doc_id entry_no"),
        (streams.stream_firewall_status, "doc_id"),
    ],
)
def test_latest_snapshot_per_firewall(spark, data_dir, tables, plan, keys):
    assert_rows(
        plan(spark, data_dir),
        f"{keys} polled_at {STATUS_COLUMNS}",
        latest_snapshots(tables).values(),
    )


def test_collect_firewall_status(spark, data_dir, tables):
    saved_df = firewalls.collect_firewall_status(spark, data_dir)
    existing = stored_status_by_serial(tables)
    assert_rows(
        saved_df.drop("uid"),
        STATUS_COLUMNS,
        {**existing, **latest_snapshots(tables)}.values(),
    )

    uids = dict(saved_df.select("serial", "uid").collect())
    max_uid = max(row["uid"] for row in tables["firewall_status"])
    assert len(set(uids.values())) == len(uids)
    assert all(
        uid == existing[serial]["uid"] if serial in existing else uid > max_uid
        for serial, uid in uids.items()
    )


def test_firewall_version_history(spark, data_dir, tables):
    expected = []
    for polls in polls_by_serial(tables).values():
        for run_no, (_, run) in enumerate(
            groupby(polls, itemgetter(*VERSION_FIELDS)), start=1
        ):
            run = list(run)
            time_range = {
                "first_polled": run[0]["polled_at"],
                "last_polled": run[-1]["polled_at"],
            }
            expected.append(
                {**run[0], **time_range, "run_no": run_no, "snapshots": len(run)}
            )
    columns = (
        f"serial run_no {' '.join(VERSION_FIELDS)} first_polled last_polled snapshots"
    )
    assert_rows(firewalls.firewall_version_history(spark, data_dir), columns, expected)


def test_poll_gaps(spark, data_dir, tables):
    expected = []
    for serial, polls in polls_by_serial(tables).items():
        for start, end in pairwise(poll["polled_at"] for poll in polls):
            gap_seconds = (end - start) // timedelta(seconds=1)
            if gap_seconds > 1350:
                expected.append((serial, start, end, gap_seconds, gap_seconds > 2700))
    assert to_multiset(firewalls.poll_gaps(spark, data_dir).collect()) == to_multiset(
        expected
    )


def test_firewall_content_lag(spark, data_dir, tables):
    def parse_release_date(text):
        date_match = fullmatch(r"(\d{4})/(\d\d)/(\d\d)", (text or "")[:10])
        try:
            return date_match and date(*map(int, date_match.groups()))
        except ValueError:
            return None

    status = {**stored_status_by_serial(tables), **latest_snapshots(tables)}
    expected = []
    for content_type in CONTENT_TYPES:
        release_dates = {
            serial: parse_release_date(row[f"{content_type}_date"])
            for serial, row in status.items()
        }
        latest_date = max(filter(None, release_dates.values()), default=None)
        for serial, released_on in release_dates.items():
            lag = (
                ((AS_OF.date() - released_on).days, (latest_date - released_on).days)
                if released_on
                else (None, None)
            )
            expected.append(
                (
                    serial,
                    content_type,
                    status[serial][f"{content_type}_version"],
                    released_on,
                    *lag,
                )
            )
    assert to_multiset(
        firewalls.firewall_content_lag(spark, data_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "plan", [admin.apply_admin_changes, streams.stream_admin_changes]
)
def test_forms_are_applied_sequentially(spark, data_dir, tables, plan):
    result_df = plan(spark, data_dir)
    columns = "table_name origin origin_id mac name ip_num lease_time description device_uid group_uid"
    assert_rows(
        result_df.drop("uid"),
        columns,
        Registry(tables).apply_forms().rows_with_origin(),
    )

    added_uids = defaultdict(list)
    for name, uid in (
        result_df.filter("origin = 'added'")
        .orderBy("origin_id")
        .select("table_name", "uid")
        .collect()
    ):
        added_uids[name].append(uid)
    assert len(added_uids) == 3
    for name, uids in added_uids.items():
        assert uids == sorted(set(uids))
        assert uids[0] > max(row["uid"] for row in tables[name])


def test_validation_quarantines_all_invalid_forms(
    spark, data_dir, tables, store, monkeypatch
):
    monkeypatch.setattr(admin, "trial_store", lambda _: store)
    admin.validate_changes(spark, data_dir)
    forms = [(name, form) for name in row_model.FORM_TABLES for form in tables[name]]
    expected = [
        (name, form["seq"], reason)
        for name, form in forms
        if (reason := row_model.get_form_reject_reason(name, form))
    ]
    assert to_multiset(
        read_quarantine(store, "forms")
        .select("form_table", "seq", "reject_reason")
        .collect()
    ) == to_multiset(expected)


def test_form_outcomes(spark, data_dir, tables):
    expected = Registry(tables).apply_forms().outcomes
    assert_rows(
        admin.form_outcomes(spark, data_dir), "form_table seq action outcome", expected
    )


@pytest.mark.parametrize("plan", [exports.refresh_cycle, streams.stream_refresh])
def test_polling_cycle(spark, data_dir, tables, plan):
    assert_rows(
        plan(spark, data_dir),
        ENTRY_COLUMNS,
        Registry(tables).collect_leases().message_entries(),
    )


def test_nightly_cycle(spark, data_dir, tables):
    expected = Registry(tables).apply_forms().collect_leases().sweep().message_entries()
    assert_rows(exports.nightly_cycle(spark, data_dir), ENTRY_COLUMNS, expected)


def test_each_tick_exports_current_registry_state(spark, data_dir, tables):
    updated_model = Registry(tables).apply_forms()
    states = {
        AS_OF + timedelta(seconds=1350 * i): state
        for i, state in enumerate([Registry(tables), updated_model, updated_model])
    }
    expected = [
        {"tick": tick, **row}
        for tick, state in states.items()
        for row in state.message_entries(tick)
    ]
    assert_rows(
        exports.export_on_timer(spark, data_dir), f"tick {ENTRY_COLUMNS}", expected
    )


def test_each_response_is_ingested_exactly_once(spark, data_dir, tables):
    model, added_run_by_uid = Registry(tables), dict.fromkeys(
        (device["uid"] for device in tables["devices"]), 0
    )
    deletions = [
        form for form in tables["device_changes"] if form["action"] == "delete_dhcp"
    ]
    for run, forms in ((1, deletions), (2, [])):
        new_docs = [
            row
            for row in tables["lease_docs"]
            if (row["polled_at"] < datetime(2024, 1, 30, 7)) == (run == 1)
        ]
        model.tables = {
            **tables,
            "lease_docs": new_docs,
            "device_changes": forms,
            "group_changes": [],
            "member_changes": [],
        }
        added_run_by_uid = (
            dict.fromkeys(model.collect_leases().apply_forms().devices, run)
            | added_run_by_uid
        )

    saved_df = leases.collect_new_responses(spark, data_dir)
    expected = [
        {**device, "added_run": added_run_by_uid[uid]}
        for uid, device in sorted(model.devices.items())
    ]
    assert_rows(saved_df.drop("uid"), f"{DEVICE_COLUMNS} added_run", expected)
    assert [row.mac for row in sorted(saved_df.collect())] == [
        device["mac"] for device in expected
    ]


def test_saved_registry_listings(spark, data_dir, tables):
    tables["lease_docs"] = [
        row for row in tables["lease_docs"] if row["interface"] == "ethernet1/2"
    ]
    listings = Registry(tables).collect_leases().listings("staff")
    expected = [
        {**row, "listing": name, "position": pos}
        for name, rows in listings.items()
        for pos, row in enumerate(rows, 1)
    ]
    assert all(listings.values())
    assert_rows(
        registry.browse_live_registry(spark, data_dir),
        "listing position name ip mac lease_time description",
        expected,
    )


@pytest.mark.parametrize("plan", [exports.write_outbox, exports.build_update_messages])
def test_messages_round_trip_through_elementtree(spark, data_dir, tables, plan):
    messages = plan(spark, data_dir).collect()
    entries = []
    for message in messages:
        root = ElementTree.fromstring(message.xml)
        assert (root.tag, root.findtext("type")) == ("uid-message", "update")
        logins, groups = root.findall("payload/login/entry"), root.findall(
            "payload/groups/entry"
        )
        members = root.findall("payload/groups/entry/members/entry")
        assert len(groups) == (message.kind == "group")
        assert message.entries == len(logins) + len(members)
        ip_nums = [ip_to_int(login.get("ip")) for login in logins]
        assert ip_nums == sorted(ip_nums)
        if plan is exports.write_outbox:
            assert all(ip_num & ~255 == ip_to_int(message.chunk) for ip_num in ip_nums)
            assert unquote_plus(message.encoded) == message.xml
            assert fullmatch(r"(?:[A-Za-z0-9_.~*+-]|%[0-9A-F]{2})*", message.encoded)
        else:
            assert len(logins) <= DEFAULT_MAX_LOGINS
        entries += [
            ("login", None, login.get("name"), login.get("ip")) for login in logins
        ]
        entries += [("group", group.get("name"), None, None) for group in groups]
        entries += [
            ("member", groups[0].get("name"), member.get("name"), None)
            for member in members
        ]

    columns = ("kind", "group_name", "name", "ip")
    assert to_multiset(entries) == to_multiset(
        map(row.get, columns) for row in Registry(tables).message_entries()
    )
    assert set(
        Counter((message.kind, message.chunk) for message in messages).values()
    ) == {1}
