"""Live tables maintained from a stream of raw lease entries.

Each table is an aggregation whose result is independent of entry order and micro-batch
boundaries. Partial aggregation reduces hot keys within each task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from leaselens.analytics.feed import hourly_activity
from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ordering import best_per_key
from leaselens.functions.addresses import format_address
from leaselens.functions.columns import descending, null_as_false
from leaselens.functions.devices import device_name
from leaselens.functions.text import folded
from leaselens.operators.leases import (
    accepted_leases,
    has_mac,
    latest_first_order,
    get_latest_lease_per_mac,
)
from leaselens.operators.vendors import with_vendor
from leaselens.sources.store import Store
from leaselens.streaming.live_table import LiveTable
from leaselens.streaming.runner import Schedule

NEWEST_LEASES = LiveTable("newest_leases", ("mac_key",))
IP_HOLDERS = LiveTable("ip_holders", ("ip_num",))
NEW_DEVICES = LiveTable("new_devices", ("mac_key",))
LEASE_ACTIVITY = LiveTable("lease_activity", ("hour_start", "interface"))
LIVE_TABLES = {
    table.name: table
    for table in (NEWEST_LEASES, IP_HOLDERS, NEW_DEVICES, LEASE_ACTIVITY)
}


def stream_newest_lease(
    entries: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``NEWEST_LEASES``, the latest lease per MAC. Older and replayed leases have no effect."""
    return NEWEST_LEASES.follow(
        get_latest_lease_per_mac(accepted_leases(entries)), store, schedule
    )


def stream_lease_activity(
    entries: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``LEASE_ACTIVITY``, the hourly counts per interface. Late entries count toward their event-time hour."""
    return LEASE_ACTIVITY.follow(hourly_activity(entries), store, schedule)


def stream_ip_holders(
    entries: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``IP_HOLDERS``, the latest lease per IP address. Read it with ``read_named_ip_holders``."""
    leases = accepted_leases(entries).select(
        "ip_num", "mac_key", "hostname", "seq", "lease_time"
    )
    return IP_HOLDERS.follow(
        best_per_key(leases, IP_HOLDERS.keys, *latest_first_order()), store, schedule
    )


def read_named_ip_holders(store: Store, devices: DataFrame) -> DataFrame:
    """Return current IP holders with their registered names. Joining on read reflects renames without a new lease."""
    display_names = devices.select(
        folded("mac").alias("mac_key"), "display_name"
    ).dropna()
    holders = lookup_join(IP_HOLDERS.read(store), display_names, "mac_key", "left")
    return holders.select(
        format_address().alias("ip"),
        "mac_key",
        device_name().alias("name"),
        "seq",
        "lease_time",
    )


def stream_new_devices(
    entries: DataFrame,
    store: Store,
    schedule: Schedule,
    devices: DataFrame,
    vendors: DataFrame,
) -> StreamingQuery:
    """Maintain ``NEW_DEVICES``, the first lease and the vendor of each MAC that is not in ``devices``.

    The output table is the only state, so no state is kept for the many known MACs.
    """
    leases = accepted_leases(entries).filter(has_mac())
    lease_events = leases.select(
        "mac_key", "seq", "polled_at", "interface", "ip_num", "hostname"
    )
    known_macs = devices.select(folded("mac").alias("mac_key"))

    def upsert_new_devices(batch: DataFrame, _: int) -> None:
        unknown = best_per_key(batch, NEW_DEVICES.keys, descending("seq")).join(
            known_macs, "mac_key", "left_anti"
        )
        if store.paths(NEW_DEVICES.name):
            reported = NEW_DEVICES.read(store).select(
                "mac_key", col("seq").alias("reported_seq")
            )
            unknown = unknown.join(reported, "mac_key", "left").filter(
                ~null_as_false(col("reported_seq") <= col("seq"))
            )
        updates = unknown.select(
            "mac_key",
            "seq",
            "polled_at",
            "interface",
            format_address().alias("ip"),
            "hostname",
        )
        NEW_DEVICES.upsert(store, with_vendor(updates, vendors, "mac_key", "vendor"))

    return schedule.start(lease_events, upsert_new_devices)
