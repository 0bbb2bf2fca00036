"""Plans that report on groups and their members."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselens.analytics import groups as group_reports
from leaselens.operators import groups, listings
from leaselens.plans.workspace import AS_OF
from leaselens.sources.tables import read_table, read_tables

_REGISTRY_TABLES = ("devices", "device_groups", "memberships")


def list_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups, sorted by key."""
    return listings.list_groups(read_table(spark, data_dir, "device_groups"))


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's member devices with their names and IP addresses."""
    return groups.group_members(*read_tables(spark, data_dir, "devices", "memberships"))


def group_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's distinct member names, one per row."""
    return groups.get_group_member_names(
        *read_tables(spark, data_dir, "devices", "memberships")
    )


def group_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's list of distinct member names, as sent to the firewall."""
    return groups.build_group_rosters(*read_tables(spark, data_dir, *_REGISTRY_TABLES))


def group_candidates(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("staff", "guests", "quarantine"),
) -> DataFrame:
    """Return the named devices that could still be added to each group in ``names``."""
    devices, all_groups, memberships = read_tables(spark, data_dir, *_REGISTRY_TABLES)
    return groups.group_candidates(
        devices, memberships, groups.filter_groups_by_name(all_groups, names)
    )


def group_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count each group's logged-in members and the members that the retention policy would delete."""
    return group_reports.group_health(
        *read_tables(spark, data_dir, *_REGISTRY_TABLES), as_of
    )


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of groups that share at least half of their devices."""
    return group_reports.group_overlap(*read_tables(spark, data_dir, *_REGISTRY_TABLES))


def redundant_group_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of near-duplicate groups that could be merged."""
    return group_reports.redundant_group_sets(
        *read_tables(spark, data_dir, *_REGISTRY_TABLES)
    )
