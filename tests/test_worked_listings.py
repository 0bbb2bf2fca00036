"""Test device listings and reports on edge cases against hand-computed results, independent of the reference SQL."""

from datetime import datetime

import pytest

from leaselens.functions.times import RESERVATION_TIMESTAMP
from leaselens.plans import groups, history, identity, leases, registry, streams
from leaselens.schemas import REGISTRY_SCHEMAS
from tests.helpers import to_multiset, entry, write_tables

MONDAY, TUESDAY, AGEING, FUTURE = (
    datetime(2024, *date_parts)
    for date_parts in ((1, 29), (1, 30), (1, 24, 12), (2, 9))
)

DEVICES = [
    (1, "02:00:0a:01", None, 10, "ann", None, TUESDAY, "FW"),
    # Superseded by device 1, but still exported because its lease time matches device 3's.
    (2, "02:00:0b:02", None, 10, "Bob", None, MONDAY, "fw "),
    (3, "02:00:0c:03", "ACME", 2, "blank", None, MONDAY, "FW"),
    (4, "stnas", None, 256, None, "ANN ", AGEING, "form"),
    (5, "lost", None, None, None, "", None, "import"),
    (6, "02:00:0a:06", "Unknown", 3, None, None, FUTURE, "FW"),
    (7, "stprinter", None, 2, None, None, RESERVATION_TIMESTAMP, "FORM"),
]
DEVICE_GROUP_LINKS = [(1, 1), (4, 1), (3, 1), (1, 1), (99, 2), (2, None)]
TABLES = {
    "devices": [
        dict(zip(REGISTRY_SCHEMAS["devices"].names, device, strict=True))
        for device in DEVICES
    ],
    "device_groups": [
        {"uid": 1, "group_name": "staff"},
        {"uid": 2, "group_name": "STAFF "},
    ],
    "memberships": [
        {"uid": uid, "device_uid": link[0], "group_uid": link[1]}
        for uid, link in enumerate(DEVICE_GROUP_LINKS, 1)
    ],
    "mac_vendors": [{"prefix": "02:00:0A", "vendor": "Acme"}],
    "raw_leases": [
        entry(1, "STNAS", "0.0.0.1", MONDAY, "box"),
        entry(2, "aa", "0.0.0.1", MONDAY, "PHONE"),
        entry(3, "aa", "0.0.0.2", TUESDAY, "tablet"),
        entry(4, "aa", "0.0.0.2", AGEING, "phone"),
        entry(5, "bb", "0.0.0.2", None, "printer"),
    ],
}
CASES = {
    identity.named_devices: (
        "uid name ip",
        [
            (1, "ann", "0.0.0.10"),
            (2, "Bob", "0.0.0.10"),
            (4, "ANN ", "0.0.1.0"),
            (5, "", None),
        ],
    ),
    identity.device_export_status: (
        "uid named active latest exported",
        [
            (1, True, True, True, True),
            (2, True, True, True, True),
            (3, False, True, True, False),
            (4, True, True, True, True),
            (5, True, False, False, False),
            (6, False, True, True, False),
            (7, False, True, False, False),
        ],
    ),
    identity.static_devices: ("uid ip", [(7, "0.0.0.2"), (4, "0.0.1.0")]),
    identity.dhcp_devices: (
        "uid ip",
        [(3, "0.0.0.2"), (6, "0.0.0.3"), (1, "0.0.0.10"), (2, "0.0.0.10")],
    ),
    identity.lapsing_logins: (
        "uid manual lapses_at",
        [(4, True, datetime(2024, 1, 31, 12))],
    ),
    identity.ip_conflicts: (
        "ip logins names superseded",
        [("0.0.0.10", 2, ["ann", "bob"], 1)],
    ),
    leases.vendor_backlog: ("mac", [("02:00:0a:01",), ("02:00:0b:02",)]),
    leases.vendor_inventory: (
        "vendor_key devices named share",
        [("acme", 2, 1, 0.5), ("unknown", 2, 1, 0.5)],
    ),
    groups.group_member_names: ("group_uid name", [(1, "ANN "), (1, "blank")]),
    history.subnet_utilization: (
        "network prefix_length devices addresses",
        [
            ("0.0.0.0", 24, 5, 3),
            ("0.0.1.0", 24, 1, 1),
            ("0.0.0.0", 16, 6, 4),
            ("0.0.0.0", 8, 6, 4),
        ],
    ),
    history.hostname_changes: (
        "mac_key lease_time old_hostname new_hostname",
        [("aa", TUESDAY, "PHONE", "tablet")],
    ),
    streams.stream_ip_holders: (
        "ip mac_key name",
        [("0.0.0.1", "stnas", "ANN "), ("0.0.0.2", "aa", "tablet")],
    ),
    registry.registry_integrity_audit: (
        "table_name uid problem",
        [
            *(
                ("memberships", *finding)
                for finding in [(4, "repeated_pair"), (5, "no_device"), (6, "no_group")]
            ),
            *(("device_groups", 2, problem) for problem in ("repeated_name", "empty")),
            *(
                ("devices", 5, problem)
                for problem in ("no_address", "no_time", "unknown_source")
            ),
            ("devices", 6, "future_time"),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), TABLES)


@pytest.mark.parametrize("plan", CASES)
def test_plan_returns_expected_rows(spark, folder, plan):
    columns, expected = CASES[plan]
    rows = plan(spark, folder).select(*columns.split()).collect()
    assert to_multiset(rows) == to_multiset(expected)
    if plan in (identity.static_devices, identity.dhcp_devices):
        assert rows == expected
