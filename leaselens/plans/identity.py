"""Plans that resolve IP addresses to identities and explain the mapping."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselens.analytics import access
from leaselens.operators import identity, listings
from leaselens.plans.workspace import AS_OF, read_lease_history
from leaselens.sources.tables import read_table, read_tables


def login_map(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The name behind each address now: the mapping that is exported to the firewall."""
    return identity.build_login_map(read_table(spark, data_dir, "devices"), as_of)


def login_map_per_ip(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the login mapping deduplicated to at most one name per IP address."""
    return identity.build_login_map(
        read_table(spark, data_dir, "devices"), as_of, per_ip=True
    )


def firewall_list(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return an overview of recent named leases plus all static devices and reservations."""
    return identity.firewall_list(read_table(spark, data_dir, "devices"), as_of)


def force_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what a forced update would send: all named devices among the latest leases, regardless of lease age."""
    return identity.preview_forced_update(read_table(spark, data_dir, "devices"))


def named_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices that have a login name."""
    return identity.get_named_devices(read_table(spark, data_dir, "devices"))


def active_leases(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the devices that have a reservation or obtained a lease within the last week."""
    return identity.filter_active_leases(read_table(spark, data_dir, "devices"), as_of)


def max_lease_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lease time for each IP address."""
    return identity.max_lease_per_ip(read_table(spark, data_dir, "devices"))


def latest_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices whose lease time equals the latest lease time of any IP address."""
    return identity.get_latest_leases(read_table(spark, data_dir, "devices"))


def current_holder_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single device that currently holds each IP address, whether or not it has a name."""
    return identity.get_current_device_per_ip(read_table(spark, data_dir, "devices"))


def device_export_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report why each device is or isn't exported to the firewall."""
    return identity.get_device_export_status(
        read_table(spark, data_dir, "devices"), as_of
    )


def static_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the static (manually entered) devices, sorted by IP address."""
    return listings.static_devices(read_table(spark, data_dir, "devices"))


def dhcp_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices collected from DHCP, sorted by IP address."""
    return listings.dhcp_devices(read_table(spark, data_dir, "devices"))


def login_map_delta(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the IP addresses whose user would be added, removed or changed by merging the pending leases."""
    return access.login_mapping_diff(
        read_table(spark, data_dir, "devices"),
        read_lease_history(spark, data_dir),
        as_of,
    )


def lapsing_logins(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find logins that will expire from the export within a day unless renewed."""
    return access.expiring_logins(read_table(spark, data_dir, "devices"), as_of)


def ip_conflicts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find IP addresses that the export would map to more than one user."""
    return access.ip_conflicts(read_table(spark, data_dir, "devices"), as_of)


def inherited_group_access(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find logins that inherit a group's permissions only because they share a name with one of its members."""
    tables = read_tables(spark, data_dir, "devices", "device_groups", "memberships")
    return access.inherited_group_access(*tables, as_of)


def missed_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations that are not reflected in the registry."""
    return access.unapplied_reservations(
        read_lease_history(spark, data_dir), read_table(spark, data_dir, "devices")
    )
