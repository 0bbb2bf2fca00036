"""Device and group listings for administrators, and bulk lookups of the rows that forms reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaselens.distributed.joins import lookup_join, with_exists_flag
from leaselens.functions.addresses import format_address
from leaselens.functions.devices import (
    SOURCE_COLLECTED,
    SOURCE_MANUAL,
    device_name,
    has_source,
)
from leaselens.functions.text import folded
from leaselens.operators.groups import group_members


def _list_devices_by_source(devices: DataFrame, source: str) -> DataFrame:
    ordered = devices.filter(has_source(source)).orderBy("ip_num", "uid")
    return ordered.select(
        "uid",
        "mac",
        format_address().alias("ip"),
        "hostname",
        "display_name",
        "lease_time",
        "source",
    )


def static_devices(devices: DataFrame) -> DataFrame:
    """Return the manually entered devices, sorted by IP address."""
    return _list_devices_by_source(devices, SOURCE_MANUAL)


def dhcp_devices(devices: DataFrame) -> DataFrame:
    """Return the devices collected from DHCP leases, sorted by IP address."""
    return _list_devices_by_source(devices, SOURCE_COLLECTED)


def list_groups(groups: DataFrame) -> DataFrame:
    """Return the groups sorted by ``uid``. Keys below 1 mean "no group" and are excluded."""
    return groups.filter(col("uid") >= 1).orderBy("uid")


def lookup_devices(devices: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each row of ``keys`` to its stored device on ``uid``. Unmatched keys are dropped."""
    details = devices.select(
        "uid",
        "mac",
        "vendor",
        format_address().alias("ip"),
        "hostname",
        "display_name",
        device_name().alias("name"),
        "lease_time",
        "source",
    )
    return lookup_join(keys, details, "uid")


def lookup_groups(groups: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the groups that match ``keys`` on ``uid`` or ``group_name``, with ``by_uid`` and ``by_name`` flags."""
    name_key = folded("group_name").alias("name_key")
    flagged = with_exists_flag(
        groups.select("*", name_key), keys.select("uid").distinct(), "by_uid"
    )
    flagged = with_exists_flag(flagged, keys.select(name_key).distinct(), "by_name")
    return flagged.filter(col("by_uid") | col("by_name")).drop("name_key")


def lookup_memberships(
    devices: DataFrame, memberships: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the device for each membership whose ``uid`` is in ``keys``, in membership order."""
    matched_memberships = memberships.join(
        keys.select("uid").distinct(), "uid", "left_semi"
    )
    return group_members(devices, matched_memberships).drop("group_uid")
