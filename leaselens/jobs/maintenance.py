"""Apply the retention policy to the registry, and write historical reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from leaselens.analytics.history import ip_holder_history
from leaselens.analytics.reservations import withdrawn_reservations
from leaselens.functions.devices import FRESH_DAYS
from leaselens.operators.retention import (
    DEFAULT_RETENTION,
    RetentionPolicy,
    purge_memberships,
)
from leaselens.sources.device_buckets import retain_devices
from leaselens.sources.registry import get_key_high_water_marks, save_registry
from leaselens.sources.store import Store

HOLDER_HISTORY = "ip_holder_history"
WITHDRAWN_RESERVATIONS = "withdrawn_reservations"


def retention_sweep(
    registry: Store, as_of: datetime, retention: RetentionPolicy = DEFAULT_RETENTION
) -> None:
    """Delete the memberships of all expired devices, and the expired devices that are eligible for purging.

    The devices table is written only if a device is purged. Nothing is written if no device has expired.
    """
    with registry.transaction():
        devices = registry.read("devices")
        memberships = registry.read("memberships")
        expired_devices = devices.filter(retention.is_expired(as_of))
        expired_count, purge_count = expired_devices.agg(
            count("*"), count_if(retention.is_purged(as_of))
        ).first()
        if expired_count:
            get_key_high_water_marks(registry, "devices", "memberships")
            save_registry(
                registry,
                {
                    "memberships": purge_memberships(
                        devices, memberships, as_of, retention
                    )
                },
            )
        if purge_count:
            retain_devices(registry, ~retention.is_purged(as_of))


def write_holder_history(store: Store, leases: DataFrame) -> None:
    """Write the IP assignment history. Files are sorted, so a lookup by IP address skips most row groups."""
    store.replace(
        HOLDER_HISTORY,
        ip_holder_history(leases).sortWithinPartitions("ip", "valid_from"),
    )


def write_withdrawn_reservations(
    store: Store,
    registry: Store,
    leases: DataFrame,
    traffic: DataFrame,
    as_of: datetime,
    days: int = FRESH_DAYS,
) -> None:
    """Write a report of the reservations that no poll has confirmed in the last ``days`` days. Nothing is deleted."""
    with store.step():
        report = withdrawn_reservations(
            registry.read("devices"), leases, traffic, as_of, days
        )
        store.replace(WITHDRAWN_RESERVATIONS, report)
