"""Identity resolution: mapping IP addresses to devices.

DHCP reuses addresses, so several devices may have the same one. There are two ways to resolve conflicts:

* By default a device is *latest* if its lease time equals the latest lease time of **any** address. This
  matches existing installations, but a superseded device is also included when its lease time happens
  to equal the latest of another address.
* With ``per_ip``, each address resolves to exactly one device. Prefer this on large networks, where
  identical lease times are common.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leaselens.distributed.joins import lookup_join, with_exists_flag
from leaselens.distributed.ordering import best_per_key
from leaselens.functions.addresses import format_address, is_valid_address
from leaselens.functions.columns import descending
from leaselens.functions.devices import (
    SOURCE_COLLECTED,
    FRESH_DAYS,
    SOURCE_MANUAL,
    device_name,
    has_source,
    is_active,
    is_fresh,
    is_named,
    name_and_ip,
)
from leaselens.functions.times import is_reserved


def get_named_devices(devices: DataFrame) -> DataFrame:
    """Return the ``uid``, ``name`` and ``ip`` of every device that has a usable name."""
    return devices.filter(is_named()).select("uid", *name_and_ip())


def filter_active_leases(
    devices: DataFrame, as_of: datetime, days: int = FRESH_DAYS
) -> DataFrame:
    """Return the devices that have a reservation or a lease within the last ``days`` days."""
    return devices.filter(is_active(as_of, days))


def max_lease_per_ip(devices: DataFrame) -> DataFrame:
    """Return the latest ``lease_time`` per ``ip_num``. Devices with a null ``ip_num`` form one group."""
    return devices.groupBy("ip_num").agg(F.max("lease_time").alias("lease_time"))


def _get_latest_lease_times(devices: DataFrame) -> DataFrame:
    return max_lease_per_ip(devices).select("lease_time").distinct()


def get_latest_leases(devices: DataFrame) -> DataFrame:
    """Return the devices whose lease time equals the latest lease time of any IP address."""
    return lookup_join(
        devices, _get_latest_lease_times(devices), "lease_time", "left_semi"
    )


def _get_latest_device_per_ip(devices: DataFrame) -> DataFrame:
    return best_per_key(
        devices.filter(is_valid_address()), ["ip_num"], "lease_time", descending("uid")
    )


def get_current_device_per_ip(devices: DataFrame) -> DataFrame:
    """Return the device with the latest lease per IP address, named or not, breaking ties by lowest ``uid``."""
    return _get_latest_device_per_ip(devices).select(
        "ip_num",
        format_address().alias("ip"),
        "uid",
        "mac",
        device_name().alias("name"),
        "lease_time",
    )


def get_exported_devices(
    devices: DataFrame, as_of: datetime, per_ip: bool = False
) -> DataFrame:
    """Return the logged-in devices: those that are named, active and the latest on their IP address.

    The latest lease is determined before filtering, so an older named device never replaces a newer
    unnamed one.
    """
    latest_devices = (
        _get_latest_device_per_ip(devices) if per_ip else get_latest_leases(devices)
    )
    return filter_active_leases(latest_devices, as_of).filter(is_named())


def _sort_by_ip(devices: DataFrame) -> DataFrame:
    return devices.orderBy("ip_num", "uid").select(*name_and_ip())


def build_login_map(
    devices: DataFrame, as_of: datetime, per_ip: bool = False
) -> DataFrame:
    """Build the current ``ip`` to ``name`` mapping that is sent to the firewall, ordered by IP address."""
    return _sort_by_ip(get_exported_devices(devices, as_of, per_ip))


def preview_forced_update(devices: DataFrame) -> DataFrame:
    """Return the rows a forced update would send: every named latest device, regardless of lease age."""
    return _sort_by_ip(get_latest_leases(devices).filter(is_named()))


def get_overview_devices(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the fresh, named, latest leases plus all manual devices and reservations."""
    flagged = with_exists_flag(
        devices, _get_latest_lease_times(devices.filter(is_fresh(as_of))), "current"
    )
    is_current_lease = col("current") & is_named() & has_source(SOURCE_COLLECTED)
    return flagged.filter(
        is_current_lease | has_source(SOURCE_MANUAL) | is_reserved()
    ).drop("current")


def firewall_list(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``name`` and ``ip`` of each device from ``get_overview_devices``, ordered by IP address."""
    return _sort_by_ip(get_overview_devices(devices, as_of))


def with_export_flags(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Add the flags ``named``, ``active`` and ``latest``, plus ``exported`` when all three are true."""
    flagged = with_exists_flag(devices, _get_latest_lease_times(devices), "latest")
    named, active = is_named(), is_active(as_of)
    return flagged.withColumns(
        {"named": named, "active": active, "exported": named & active & col("latest")}
    )


def with_ip_latest_time(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``ip_latest_time``: the latest lease time among the devices with the row's ``ip_num``."""
    latest_times = max_lease_per_ip(devices).withColumnRenamed(
        "lease_time", "ip_latest_time"
    )
    return lookup_join(df, latest_times, "ip_num", "left", match_nulls=True)


def get_device_export_status(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the flags that explain why each device is or isn't exported to the firewall."""
    export_status = with_ip_latest_time(with_export_flags(devices, as_of), devices)
    return export_status.select(
        "uid", "ip_latest_time", "named", "active", "latest", "exported"
    )
