"""Test traffic attribution and the usage report against hand-computed results."""

from datetime import datetime, timedelta

import pytest

from leaselens.analytics.traffic import attribute_traffic, traffic_usage_report
from tests.helpers import ip_to_int, to_multiset, leases, table

NOON = datetime(2024, 1, 10, 12)
WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)
DEVICES = [
    {"uid": 1, "mac": "AA ", "display_name": "Ann", "hostname": "old"},
    {
        "uid": 2,
        "mac": "cc",
        "hostname": "stored",
        "ip_num": ip_to_int("10.0.0.1"),
        "lease_time": NOON,
    },
    {
        "uid": 3,
        "mac": "dd",
        "hostname": "ANN",
        "ip_num": ip_to_int("10.0.0.3"),
        "lease_time": NOON,
    },
]
IP_OBSERVATIONS = [
    ("aa", "10.0.0.1", NOON, "laptop"),
    ("bb", "10.0.0.1", NOON, "later"),
    ("ee", "10.0.0.1", None),
]
CASES = [
    ("10.0.0.1", NOON - TICK, ("10.0.0.1", "held", "ee", None, "blank")),
    (" 010.0.0.1\n", NOON, ("10.0.0.1", "held", "aa", 1, "Ann")),
    ("10.0.0.1", NOON + WEEK - TICK, ("10.0.0.1", "held", "aa", 1, "Ann")),
    ("10.0.0.1", NOON + WEEK, ("10.0.0.1", "lapsed", None, None, None)),
    ("10.0.0.3", NOON - TICK, ("10.0.0.3", "unclaimed", None, None, None)),
    ("10.0.0.3", NOON, ("10.0.0.3", "held", "dd", 3, "ANN")),
    ("10.0.0.256", NOON, (None, "bad_ip", None, None, None)),
    (None, NOON, (None, "bad_ip", None, None, None)),
]


@pytest.fixture(scope="module")
def attributed(spark):
    records = [
        {
            "record_id": i,
            "src_ip": ip,
            "seen_at": seen_at,
            "bytes": 10**i if i else None,
        }
        for i, (ip, seen_at, _) in enumerate(CASES)
    ]
    return attribute_traffic(
        table(spark, "traffic", records),
        leases(spark, IP_OBSERVATIONS),
        table(spark, "devices", DEVICES),
    )


def test_attribution_uses_latest_lease_without_falling_back_to_older_ones(attributed):
    actual = (
        attributed.orderBy("record_id")
        .select("ip", "status", "mac_key", "device_uid", "name")
        .collect()
    )
    assert actual == [expected for *_, expected in CASES]


def test_group_usage_aggregates_by_member_name_without_double_counting(
    spark, attributed
):
    groups_df = table(
        spark,
        "device_groups",
        [{"uid": 1, "group_name": "Lab"}, {"uid": 2, "group_name": "lab "}],
    )
    memberships_df = table(
        spark,
        "memberships",
        [{"uid": uid, "device_uid": 1, "group_uid": 1 + uid % 2} for uid in range(3)],
    )
    day = NOON.date()
    week_later = (NOON + WEEK).date()
    assert to_multiset(
        traffic_usage_report(
            attributed, table(spark, "devices", DEVICES), groups_df, memberships_df
        ).collect()
    ) == to_multiset(
        [
            (day, "user", "ann", 2, 100_010, 1),
            (day, "group", "lab", 2, 100_010, 1),
            (day, "unidentified", "10.0.0.1", 1, 0, 0),
            (day, "unidentified", "10.0.0.3", 1, 10_000, 0),
            (day, "unidentified", "invalid", 2, 11_000_000, 0),
            (week_later, "user", "ann", 1, 100, 1),
            (week_later, "group", "lab", 1, 100, 1),
            (week_later, "unidentified", "10.0.0.1", 1, 1000, 0),
        ]
    )
