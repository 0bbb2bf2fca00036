"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import pytest

from leaselens.operators.leases import (
    aggregate_leases_by_mac,
    join_latest_leases,
    merge_leases,
)
from leaselens.plans import firewalls, groups, history, identity, leases
from leaselens.plans.workspace import read_lease_history
from leaselens.sources.tables import read_table


@pytest.fixture
def explain(capsys, scattered):
    def get_physical_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        identity.login_map,
        identity.device_export_status,
        groups.group_candidates,
        groups.group_rosters,
        groups.group_health,
        leases.classify_leases,
        leases.vendor_inventory,
        history.hostname_changes,
        history.approx_renewal_quantiles,
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, odd_dir, explain, plan
):
    physical_plan = explain(plan(spark, odd_dir))
    assert not [
        node
        for node in ("Python", "MapIn", "CartesianProduct", "Broadcast")
        if node in physical_plan
    ]


def test_interface_filter_is_pushed_down_to_scan(spark, odd_dir, explain):
    assert "EqualTo(interface,ethernet1/2)" in explain(
        leases.filter_interface(spark, odd_dir)
    )


def test_unused_columns_are_pruned(spark, odd_dir, explain):
    physical_plan = explain(history.approx_active_devices(spark, odd_dir))
    [read_schema] = [
        line for line in physical_plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert "hostname" not in read_schema
    assert "polled_at" not in read_schema


def test_filters_do_not_duplicate_timestamp_parsing(spark, odd_dir, explain):
    assert (
        explain(history.hostname_changes(spark, odd_dir)).count("make_timestamp") == 1
    )


def test_documents_are_parsed_once(spark, odd_dir, explain):
    assert (
        explain(firewalls.poll_gaps(spark, odd_dir), "simple").count("ArrowEvalPython")
        == 1
    )


def test_latest_lease_uses_partial_aggregation_before_shuffle(spark, odd_dir, explain):
    physical_plan = explain(leases.newest_lease_per_mac(spark, odd_dir))
    assert "partial_max_by" in physical_plan
    assert "Window" not in physical_plan


def test_merge_scans_and_joins_each_input_once(spark, odd_dir, explain):
    devices = read_table(spark, odd_dir, "devices")
    valid_leases = read_lease_history(spark, odd_dir)
    join_plan = explain(
        join_latest_leases(devices, aggregate_leases_by_mac(valid_leases)), "simple"
    )
    merge_plan = explain(merge_leases(devices, valid_leases), "simple")
    assert [
        (plan.count("FileScan"), plan.count("Join")) for plan in (join_plan, merge_plan)
    ] == [(2, 1), (0, 0)]


def test_login_map_scans_devices_twice_and_pushes_filter_to_wide_scan(
    spark, odd_dir, explain
):
    physical_plan = explain(identity.login_map(spark, odd_dir))
    assert physical_plan.count("ReadSchema") == 2
    assert "ReadSchema: struct<ip_num:bigint,lease_time:timestamp_ntz>" in physical_plan
    assert "GreaterThan(lease_time,2024-01-24T00:00)" in physical_plan
