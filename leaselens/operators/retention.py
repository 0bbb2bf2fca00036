"""Find and purge inactive devices and their memberships according to a retention policy."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_ym_interval,
    when,
)

from leaselens.distributed.joins import lookup_join
from leaselens.functions.times import is_reserved, timestamp_ntz_literal
from leaselens.operators.groups import select_device_keys


@dataclass(frozen=True)
class RetentionPolicy:
    """Inactivity limits in calendar months: ``named_months`` for devices with a display name, otherwise ``months``.

    Every expired device loses its memberships. A device with a display name is deleted only if
    ``purge_named`` is set. Reservations and devices without a lease time never expire.
    """

    months: int = 1
    named_months: int = 6
    purge_named: bool = False

    def __post_init__(self) -> None:
        if min(self.months, self.named_months) < 1:
            raise ValueError("retention limits must be at least one month")

    def limit(self) -> Column:
        """Return the retention limit in months that applies to a device."""
        return when(isnull("display_name"), self.months).otherwise(self.named_months)

    def is_expired(self, as_of: datetime) -> Column:
        """Return whether a device's last lease is strictly older than its retention limit. Never null."""

        def is_older_than(months: int) -> Column:
            return col("lease_time") < timestamp_ntz_literal(as_of) - make_ym_interval(
                months=lit(months)
            )

        is_unnamed = isnull("display_name")
        exceeds_limit = (is_unnamed & is_older_than(self.months)) | (
            ~is_unnamed & is_older_than(self.named_months)
        )
        return isnotnull("lease_time") & exceeds_limit & ~is_reserved()

    def is_purged(self, as_of: datetime) -> Column:
        """Return whether a device has expired and is eligible for deletion. Never null."""
        return self.is_expired(as_of) & (isnull("display_name") | lit(self.purge_named))


DEFAULT_RETENTION = RetentionPolicy()


def find_expired_devices(
    devices: DataFrame,
    memberships: DataFrame,
    as_of: datetime,
    retention: RetentionPolicy = DEFAULT_RETENTION,
) -> DataFrame:
    """Preview a purge: return each expired device, its retention limit and how many memberships it would lose."""
    membership_counts = memberships.groupBy(col("device_uid").alias("uid")).count()
    expired = devices.filter(retention.is_expired(as_of)).join(
        membership_counts, "uid", "left"
    )
    return expired.select(
        "uid",
        "mac",
        "display_name",
        "lease_time",
        retention.limit().alias("limit_months"),
        coalesce("count", lit(0)).alias("memberships"),
    )


def purge_memberships(
    devices: DataFrame,
    memberships: DataFrame,
    as_of: datetime,
    retention: RetentionPolicy = DEFAULT_RETENTION,
) -> DataFrame:
    """Return the memberships that don't belong to an expired device."""
    return lookup_join(
        memberships,
        select_device_keys(devices.filter(retention.is_expired(as_of))),
        "device_uid",
        "left_anti",
    )


def purge_devices(
    devices: DataFrame, as_of: datetime, retention: RetentionPolicy = DEFAULT_RETENTION
) -> DataFrame:
    """Return the devices that remain after applying the retention policy."""
    return devices.filter(~retention.is_purged(as_of))
