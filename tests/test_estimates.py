"""Test that sketch estimates stay within their error bounds, using exact results computed in plain Python."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval, when

from leaselens.analytics import sketches
from leaselens.functions.times import timestamp_ntz_literal
from leaselens.plans import history, sql
from tests import row_model
from tests.helpers import AS_OF, load_tables, run_sql


@pytest.fixture
def entries(data_dir):
    return load_tables(data_dir)["raw_leases"]


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    assert {mac for mac, count in exact_counts.items() if count >= 0.002 * total} <= {
        row.mac_key for row in rows
    }
    for row in rows:
        assert row.total == total
        assert exact_counts[row.mac_key] >= 0.001 * total
        assert abs(row.leases - exact_counts[row.mac_key]) <= 0.0005 * total


def test_approx_active_devices(spark, data_dir, entries):
    daily_macs = defaultdict(set)
    for lease in row_model.traceable_leases(entries):
        daily_macs[lease["interface"] or "", lease["lease_time"].date()].add(
            lease["mac_key"]
        )

    rows = history.approx_active_devices(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_macs)
    for interface, day, day_devices, week_devices in rows:
        week_macs = set().union(
            *(
                daily_macs.get((interface, day - timedelta(days=offset)), ())
                for offset in range(7)
            )
        )
        assert day_devices == pytest.approx(len(daily_macs[interface, day]), rel=0.05)
        assert week_devices == pytest.approx(len(week_macs), rel=0.05)


def test_approx_active_devices_at_high_cardinality(spark):
    lease_time = timestamp_ntz_literal(AS_OF) + make_dt_interval(
        (col("id") % 2).cast("int")
    )
    columns = {
        "mac_key": col("id").cast("string"),
        "interface": lit("a"),
        "lease_time": lease_time,
    }
    rows = (
        sketches.approx_active_devices(spark.range(400_000).withColumns(columns))
        .orderBy("day")
        .collect()
    )
    assert [count for row in rows for count in row[2:]] == pytest.approx(
        [200_000] * 3 + [400_000], rel=0.03
    )


def test_approx_renewal_quantiles(spark, data_dir, entries):
    vendor_by_prefix = dict(run_sql(data_dir, sql.load_sql("prefix_makers"))[1])
    times_by_mac = defaultdict(set)
    gaps_by_vendor = defaultdict(list)
    for lease in row_model.traceable_leases(entries):
        times_by_mac[lease["mac_key"]].add(lease["lease_time"])
    for mac, lease_times in times_by_mac.items():
        vendor = (
            "Unknown"
            if vendor_by_prefix.get(mac[:8]) is None
            else vendor_by_prefix[mac[:8]]
        )
        for earlier, later in pairwise(sorted(lease_times)):
            gaps_by_vendor[row_model.normalize_key(vendor)].append(
                (later - earlier).total_seconds()
            )

    rows = history.approx_renewal_quantiles(spark, data_dir).collect()
    assert {row.vendor_key: row.gaps for row in rows} == {
        vendor: len(gaps) for vendor, gaps in gaps_by_vendor.items()
    }
    for vendor, count, *estimates in rows:
        sorted_gaps = sorted(gaps_by_vendor[vendor])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(floor((quantile - 0.01) * count), 1)
            max_rank = min(ceil((quantile + 0.01) * count), count)
            assert sorted_gaps[min_rank - 1] <= estimate <= sorted_gaps[max_rank - 1]


def test_heavy_hitter_macs(spark, data_dir, entries):
    counts = Counter(lease["mac_key"] for lease in row_model.valid_leases(entries))
    assert_heavy_hitters(history.approx_chatty_macs(spark, data_dir).collect(), counts)


def test_heavy_hitter_macs_at_thresholds_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = col("id")
    mac = (
        when(row_id % 500 == 0, "steady")
        .when(row_id < 1203, "burst")
        .when((row_id % 1000 == 1) & (row_id > 2000), "too quiet")
        .otherwise(row_id.cast("string"))
    )
    leases = spark.range(600_000).select(mac.alias("mac_key"))
    counts = Counter(
        dict(leases.filter(col("mac_key") > "a").groupBy("mac_key").count().collect())
    )
    counts.update(range(600_000 - counts.total()))
    assert (counts["steady"], counts["burst"], counts["too quiet"]) == (1200, 1200, 598)
    assert_heavy_hitters(sketches.approx_heavy_hitter_macs(leases).collect(), counts)
