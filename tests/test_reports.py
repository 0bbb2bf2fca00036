"""Test the history reports at their exact thresholds and across bucket boundaries."""

from datetime import datetime, timedelta

from leaselens.analytics import addresses, history, machines
from leaselens.operators.forms import union_forms
from tests.helpers import AS_OF, ip_to_int, to_multiset, leases, table

MIDNIGHT = datetime(2024, 1, 18)
ONE_SECOND = timedelta(seconds=1)
ONE_WEEK = timedelta(days=7)


def test_session_ends_after_one_week_of_inactivity(spark):
    times = [
        MIDNIGHT,
        MIDNIGHT + ONE_WEEK - ONE_SECOND,
        MIDNIGHT + 2 * ONE_WEEK - ONE_SECOND,
    ]
    leases_df = leases(
        spark,
        [("aa", "10.0.0.1", time) for time in times] + [("AA", "10.0.0.2", MIDNIGHT)],
    )
    assert to_multiset(history.device_sessions(leases_df).collect()) == to_multiset(
        [("aa", times[0], times[1], 2, 2), ("aa", times[2], times[2], 1, 1)]
    )


def test_concurrent_observations_are_detected_across_midnight_and_same_subnet_rows(
    spark,
):
    same_subnet_rows = [
        ("aa", "10.0.0.1", MIDNIGHT - offset * ONE_SECOND)
        for offset in (301, 300, 200, 100)
    ]
    leases_df = leases(
        spark,
        [
            *same_subnet_rows,
            ("aa", "10.0.1.1", MIDNIGHT),
            ("aa", "10.0.2.1", MIDNIGHT + 301 * ONE_SECOND),
        ],
    )
    assert history.multi_subnet_macs(leases_df).collect() == [
        ("aa", 6, 4, 2, MIDNIGHT - 300 * ONE_SECOND)
    ]


def test_ip_holder_period_spans_days_until_mac_changes(spark):
    days = [MIDNIGHT + timedelta(days=offset) for offset in range(5)]
    holders = zip(["aa", "aa", "aa", "bb", "aa"], days, strict=True)
    leases_df = leases(
        spark,
        [(mac, "10.0.0.1", day) for mac, day in holders]
        + [("late twin", "10.0.0.1", days[1])],
    )
    periods_df = (
        history.ip_holder_history(leases_df)
        .orderBy("valid_from")
        .select("mac_key", "valid_to", "leases")
    )
    assert periods_df.collect() == [
        ("aa", days[3], 3),
        ("bb", days[4], 1),
        ("aa", None, 1),
    ]


def test_clustering_ignores_high_degree_hostnames_and_macs(spark):
    mac_hostname_pairs = [
        *((f"family{i:02}", "shared by twenty") for i in range(20)),
        *((f"factory{i:02}", "android") for i in range(21)),
        *(("dock", f"guest{i}") for i in range(21)),
        ("visitor", "guest0"),
        ("prankster", "family00"),
    ]
    clusters_df = machines.identity_clusters(
        leases(
            spark, [(mac, "10.0.0.1", None, name) for mac, name in mac_hostname_pairs]
        )
    )
    linked_df = clusters_df.filter("cluster_size > 1").drop("mac_key")
    assert (clusters_df.count(), linked_df.collect()) == (44, [("family00", 20)] * 20)


def test_static_ip_request_conflicts_with_leases_in_one_week_lookback(spark):
    request_times = [
        MIDNIGHT - ONE_SECOND / 2,
        MIDNIGHT,
        MIDNIGHT + ONE_WEEK - ONE_SECOND / 2,
        MIDNIGHT + ONE_WEEK,
    ]
    request = {"action": "add_static", "display_name": "nas", "ip": "010.0.0.1"}
    changes = [
        {**request, "seq": seq, "submitted_at": time}
        for seq, time in enumerate(request_times)
    ]
    forms_df = union_forms({"device_changes": table(spark, "device_changes", changes)})
    leases_df = leases(
        spark, [("FIRST", "10.0.0.1", MIDNIGHT), ("second", "10.0.0.1", MIDNIGHT)]
    )
    conflicts = (
        addresses.static_address_conflicts(forms_df, leases_df).orderBy("seq").collect()
    )
    assert [row.holder_mac for row in conflicts] == [None, "first", "first", None]


def test_full_subnet_has_no_free_range_and_stale_subnet_is_entirely_free(spark):
    full_subnet_rows = [
        {"ip_num": ip_to_int("10.0.0.0") + host, "lease_time": AS_OF}
        for host in range(1, 255)
    ]
    devices_df = table(
        spark,
        "devices",
        [
            *full_subnet_rows,
            {"ip_num": ip_to_int("10.0.1.9"), "lease_time": AS_OF - ONE_WEEK},
        ],
    )
    assert addresses.free_address_ranges(devices_df, AS_OF).collect() == [
        ("10.0.1.0", "10.0.1.1", "10.0.1.254", 254)
    ]
