"""Test registry operators against hand-computed results for 13 synthetic devices, each covering one rule."""

from datetime import datetime

import pytest

from leaselens.functions.times import RESERVATION_TIMESTAMP
from leaselens.operators import groups as group_rules
from leaselens.operators import identity
from leaselens.operators.leases import filter_interface, merge_leases
from leaselens.operators.messages import build_login_messages
from leaselens.operators.retention import (
    RetentionPolicy,
    find_expired_devices,
    purge_devices,
    purge_memberships,
)
from tests.helpers import AS_OF, ip_to_int, to_multiset, leases, table, values

DEVICES = [
    (
        1,
        "10.0.0.2",
        "laptop",
        "alice",
        datetime(2024, 1, 30, 10),
    ),  # Display name takes precedence over hostname
    (2, "10.0.0.10", "phone", None, datetime(2024, 1, 29, 9)),  # Sorts after 10.0.0.2
    (
        3,
        "10.0.0.2",
        "tablet",
        None,
        datetime(2024, 1, 29, 9),
    ),  # Superseded, but ties with another IP's latest lease
    (4, "10.0.0.10", "oldphone", None, datetime(2024, 1, 28)),  # Superseded
    (5, "10.0.0.5", "blank", None, datetime(2024, 1, 30, 11)),  # Unnamed
    (6, "10.0.0.6", "printer", None, RESERVATION_TIMESTAMP),
    (7, "10.0.0.7", "blank", None, RESERVATION_TIMESTAMP),
    (
        8,
        "192.168.1.8",
        None,
        "nas",
        datetime(2024, 1, 10),
    ),  # Manually added, and too old to export
    (9, "10.0.0.9", "edge", None, datetime(2024, 1, 24)),  # Exactly one week old
    (10, "10.0.0.20", "guest", None, datetime(2023, 12, 1)),  # Expired
    (
        11,
        "10.0.0.21",
        "oldpc",
        "alice",
        datetime(2023, 6, 1),
    ),  # Expired, with a display name
    (
        12,
        "10.0.0.5",
        "tv",
        None,
        datetime(2024, 1, 27),
    ),  # Superseded by a newer unnamed lease
    (13, "10.0.0.22", "kiosk", None, datetime(2023, 12, 31)),  # Exactly one month old
]


def mac(uid):
    return f"02:00:00:00:00:{uid:02x}"


@pytest.fixture
def devices(spark):
    rows = [
        {
            "uid": uid,
            "mac": mac(uid),
            "ip_num": ip_to_int(ip),
            "hostname": hostname,
            "display_name": display_name,
            "lease_time": lease_time,
            "source": "FW" if hostname else "form",
        }
        for uid, ip, hostname, display_name, lease_time in DEVICES
    ]
    return table(spark, "devices", rows)


@pytest.fixture
def groups(spark):
    names = enumerate(["staff", "iot", "empty"], start=1)
    return table(
        spark,
        "device_groups",
        [{"uid": uid, "group_name": name} for uid, name in names],
    )


@pytest.fixture
def memberships(spark):
    pairs = enumerate(
        [(1, 1), (11, 1), (2, 1), (2, 1), (5, 2), (10, 2), (99, 2)], start=1
    )
    return table(
        spark,
        "memberships",
        [{"uid": uid, "device_uid": d, "group_uid": g} for uid, (d, g) in pairs],
    )


def test_login_map_keeps_superseded_device_with_matching_lease_time(devices):
    assert values(identity.build_login_map(devices, AS_OF), "name") == [
        "alice",
        "tablet",
        "printer",
        "phone",
    ]


def test_login_map_deduplicates_by_ip(devices):
    assert values(identity.build_login_map(devices, AS_OF, per_ip=True), "name") == [
        "alice",
        "printer",
        "phone",
    ]


def test_firewall_list_includes_all_reservations_and_manual_devices(devices):
    names = values(identity.firewall_list(devices, AS_OF), "name")
    assert names == ["alice", "tablet", "printer", "blank", "phone", "nas"]


def test_forced_update_ignores_age(devices):
    names = values(identity.preview_forced_update(devices), "name")
    assert names == [
        "alice",
        "tablet",
        "printer",
        "edge",
        "phone",
        "guest",
        "alice",
        "kiosk",
        "nas",
    ]


def test_retention(devices, memberships):
    def get_removed_uids(before_df, after_df):
        return sorted(values(before_df.subtract(after_df), "uid"))

    assert sorted(values(find_expired_devices(devices, memberships, AS_OF), "uid")) == [
        10,
        11,
    ]
    assert get_removed_uids(
        memberships, purge_memberships(devices, memberships, AS_OF)
    ) == [2, 6]
    assert get_removed_uids(devices, purge_devices(devices, AS_OF)) == [10]
    assert get_removed_uids(
        devices, purge_devices(devices, AS_OF, RetentionPolicy(purge_named=True))
    ) == [10, 11]
    assert (
        get_removed_uids(
            devices,
            purge_devices(devices, AS_OF, RetentionPolicy(2, 8, purge_named=True)),
        )
        == []
    )


def test_retention_policy_rejects_zero_months():
    with pytest.raises(ValueError, match="at least one month"):
        RetentionPolicy(months=0)


def test_group_members_and_candidates(devices, groups, memberships):
    staff_df = group_rules.filter_groups_by_name(groups, ["STAFF "])
    assert values(
        group_rules.group_members(devices, memberships, staff_df), "membership_uid"
    ) == [1, 2, 3, 4]
    assert values(
        group_rules.group_candidates(devices, memberships, staff_df), "uid"
    ) == [3, 12, 6, 9, 4, 10, 13, 8]


def test_group_rosters(devices, groups, memberships):
    rosters = dict(
        group_rules.build_group_rosters(devices, groups, memberships).collect()
    )
    assert rosters == {
        "staff": ["alice", "phone"],
        "iot": ["blank", "guest"],
        "empty": [],
    }


def test_merge_updates_only_on_strictly_newer_lease(spark, devices):
    noon = datetime(2024, 1, 30, 12)
    batch_df = leases(
        spark,
        [
            (
                mac(1),
                "10.0.0.30",
                noon,
            ),  # Renews the lease and resets the hostname to "blank"
            (mac(1), "10.0.0.31", noon, "laptop"),  # Ties with the first row
            (
                mac(2),
                "10.0.0.32",
                datetime(2024, 1, 20),
                "phone",
            ),  # Older than the stored lease
            (
                mac(6),
                "10.0.0.33",
                None,
                "printer",
            ),  # A reservation never overwrites an existing row
            (mac(10).upper(), "10.0.0.34", noon, "guest"),
            (
                mac(14).upper(),
                "10.0.0.35",
                datetime(2024, 1, 2),
                "cam",
            ),  # Determines the new device's MAC casing
            (None, "10.0.0.40", None),
            (None, "10.0.0.41", None),  # Entries without a MAC map to a single device
            (
                mac(14),
                "10.0.0.36",
                noon,
                "cam",
            ),  # Determines the new device's other values
        ],
    )
    merged_df = merge_leases(devices, batch_df)

    assert to_multiset(
        merged_df.subtract(devices)
        .select("uid", "mac", "ip_num", "hostname", "display_name")
        .collect()
    ) == to_multiset(
        [
            (1, mac(1), ip_to_int("10.0.0.30"), "blank", "alice"),
            (10, mac(10), ip_to_int("10.0.0.34"), "guest", None),
            (14, mac(14).upper(), ip_to_int("10.0.0.36"), "cam", None),
            (15, "blank", ip_to_int("10.0.0.40"), "blank", None),
        ]
    )
    assert to_multiset(merge_leases(merged_df, batch_df).collect()) == to_multiset(
        merged_df.collect()
    )


def test_all_interfaces_filter_includes_null_interface(spark):
    entries_df = table(
        spark,
        "raw_leases",
        [{"interface": name} for name in ("ethernet1/2", "all", None)],
    )
    assert [
        filter_interface(entries_df, name).count()
        for name in ("all", "ALL", "ethernet1/2")
    ] == [3, 0, 1]


def test_message_size_is_bounded_when_all_logins_share_an_ip(spark):
    same_ip_df = table(
        spark,
        "devices",
        [{"uid": uid, "ip_num": 1, "hostname": "dock"} for uid in range(-20, 30)],
    )
    sizes = values(build_login_messages(same_ip_df, max_logins=7), "entries")
    assert (max(sizes), sum(sizes)) == (7, 50)
