"""Test the withdrawn reservations report against hand-computed results."""

from datetime import timedelta

from leaselens.analytics.reservations import withdrawn_reservations
from leaselens.functions.times import RESERVATION_TIMESTAMP
from leaselens.operators.leases import accepted_leases
from tests.helpers import AS_OF, entry, table

LIMIT = AS_OF - timedelta(days=7)
TICK = timedelta(microseconds=1)


def test_counts_only_events_strictly_after_last_confirmation(spark, scattered):
    ip_num_by_mac = {"AA ": 1, "bb": 1, "cc": 1, "nowhere": None}
    devices = [
        {
            "uid": uid,
            "mac": mac,
            "ip_num": ip_num,
            "lease_time": RESERVATION_TIMESTAMP,
            "hostname": "pc" if uid < 2 else "blank",
        }
        for uid, (mac, ip_num) in enumerate(ip_num_by_mac.items())
    ]
    polls = [
        ("aa", "0.0.0.1", None, LIMIT),
        (
            "aa",
            "0.0.0.2",
            None,
            AS_OF,
        ),  # A different IP does not confirm the reservation
        (
            "aa",
            "0.0.0.1",
            AS_OF,
            AS_OF,
        ),  # A timed lease for the same MAC is neither a confirmation nor a conflict
        ("bb", "0.0.0.1", None, LIMIT + TICK),
        ("early", "0.0.0.1", AS_OF, LIMIT),
        (None, "0.0.0.1", AS_OF, AS_OF),
        ("BLANK", "0.0.0.1", AS_OF, AS_OF),
    ]
    entries = [
        {**entry(seq, *fields), "polled_at": polled_at}
        for seq, (*fields, polled_at) in enumerate(polls)
    ]
    traffic_rows = [
        {"seen_at": seen_at, "src_ip": " 0.0.0.01"}
        for seen_at in (LIMIT, LIMIT + TICK, LIMIT + TICK)
    ]

    leases_df = accepted_leases(table(spark, "raw_leases", entries))
    report_df = withdrawn_reservations(
        table(spark, "devices", devices),
        leases_df,
        table(spark, "traffic", traffic_rows),
        AS_OF,
    )
    assert sorted(report_df.collect()) == [
        (0, "AA ", "pc", "0.0.0.1", LIMIT, True, 2, 2),
        (2, "cc", "blank", "0.0.0.1", None, False, 4, 3),
        (3, "nowhere", "blank", None, None, False, 0, 0),
    ]
