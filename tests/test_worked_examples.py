"""Test reports and lookups on a small registry against hand-computed results, independent of the reference SQL."""

from datetime import datetime

import pytest

from leaselens.plans import admin, groups, history, identity, leases
from tests.helpers import ip_to_int, to_multiset, entry, write_tables

MONDAY = datetime(2024, 1, 29)
TUESDAY = datetime(2024, 1, 30)
STALE = datetime(2023, 10, 1)


def device(uid, mac, ip, hostname, lease_time):
    return {
        "uid": uid,
        "mac": mac,
        "ip_num": ip_to_int(ip),
        "hostname": hostname,
        "lease_time": lease_time,
        "source": "FW",
    }


TABLES = {
    "devices": [
        device(1, "aa", "10.0.0.1", "ann", MONDAY),
        device(2, "bb", "10.0.0.2", "ANN", MONDAY),
        device(3, "cc", "10.0.0.3", "old", STALE),
    ],
    "device_groups": [
        {"uid": 1, "group_name": "staff"},
        {"uid": 2, "group_name": "empty"},
    ],
    "memberships": [
        {"uid": uid, "device_uid": device_uid, "group_uid": 1}
        for uid, device_uid in enumerate([1, 1, 3, 8], 1)
    ],
    "raw_leases": [
        entry(1, "AA", "10.0.0.9", TUESDAY, "ann"),
        entry(2, "bb", "10.0.0.7", None, "ann"),
        entry(3, "dd", "10.0.0.2", TUESDAY, "dan"),
        entry(4, "dd", "10.0.0.2", TUESDAY, "dan"),
        entry(5, "ee", "10.0.0.999", TUESDAY),
    ],
    "device_changes": [
        {"seq": 1, "action": "set_display_name", "uid": 3},
        {"seq": 2, "action": "delete_dhcp", "uid": 99},
    ],
    "group_changes": [{"seq": 3, "action": "add_group", "group_name": "EMPTY "}],
    "member_changes": [
        {"seq": seq, "action": "remove_member", "uid": seq - 1} for seq in (4, 5)
    ],
}
CASES = {
    leases.classify_leases: (
        "mac_key seq action",
        [("aa", 1, "update"), ("bb", 2, "ignore"), ("dd", 3, "insert")],
    ),
    leases.assign_uids: ("uid mac", [(4, "dd")]),
    identity.login_map_delta: (
        "ip old_name new_name change",
        [
            ("10.0.0.1", "ann", None, "removed"),
            ("10.0.0.2", "ANN", "dan", "changed"),
            ("10.0.0.9", None, "ann", "added"),
        ],
    ),
    identity.inherited_group_access: (
        "group_key name_key member_logins inherited_logins",
        [("staff", "ann", 1, 1)],
    ),
    identity.missed_reservations: (
        "uid reserved_ip wrong_address not_reserved",
        [(2, "10.0.0.7", True, True)],
    ),
    groups.group_health: (
        "uid memberships orphans devices logged_in expiring",
        [(1, 4, 1, 2, 1, 1), (2, 0, 0, 0, 0, 0)],
    ),
    history.ingest_quality_report: ("entries bad_ip reserved repeated", [(5, 1, 1, 1)]),
    admin.lookup_devices: ("seq uid name ip", [(1, 3, "old", "10.0.0.3")]),
    admin.lookup_groups: ("uid by_uid by_name", [(2, False, True)]),
    admin.lookup_memberships: ("membership_uid name ip", [(3, "old", "10.0.0.3")]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("plan", CASES)
def test_plan_returns_expected_rows(spark, folder, plan):
    columns, expected = CASES[plan]
    assert to_multiset(
        plan(spark, folder).select(*columns.split()).collect()
    ) == to_multiset(expected)
