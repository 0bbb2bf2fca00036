"""Detect stale reservations that the firewall no longer reports.

A stored reservation never expires or ages out of the export. After it is withdrawn on the firewall, the
next device to get its address is therefore logged in under its name until the reservation is deleted.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when, zeroifnull

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ordering import with_preceding_sum
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.addresses import format_address, parse_address
from leaselens.functions.columns import null_as_false
from leaselens.functions.devices import FRESH_DAYS, device_name
from leaselens.functions.text import strip_whitespace
from leaselens.functions.times import is_reserved, timestamp_ntz_literal
from leaselens.operators.identity import with_export_flags
from leaselens.operators.leases import with_mac_key


def withdrawn_reservations(
    devices: DataFrame,
    leases: DataFrame,
    traffic: DataFrame,
    as_of: datetime,
    days: int = FRESH_DAYS,
) -> DataFrame:
    """Return reserved devices not confirmed by any poll in the last ``days``, with later usage of their address.

    A poll confirms a device by reporting a reservation with its MAC and address; ``last_confirmed`` is the
    time of the latest such poll. ``other_macs`` counts the other distinct MACs that later polls reported on
    the address, and ``records`` counts its later traffic records. For a device that was never confirmed,
    both cover the full history. ``exported`` indicates whether the device is still exported to the firewall.
    """
    latest_polls = leases.groupBy("ip_num", "mac_key").agg(
        F.max("polled_at").alias("last_polled"),
        F.max(when(is_reserved(), col("polled_at"))).alias("last_confirmed"),
    )
    latest_polls = scratch_table(latest_polls)
    reserved_devices = with_mac_key(
        with_export_flags(devices, as_of).filter(is_reserved())
    )
    is_confirmed = null_as_false(
        col("last_confirmed") > timestamp_ntz_literal(as_of - timedelta(days=days))
    )
    withdrawn = scratch_table(
        reserved_devices.join(latest_polls, ["ip_num", "mac_key"], "left").filter(
            ~is_confirmed
        )
    )

    parsed_traffic = traffic.withColumn(
        "address", strip_whitespace("src_ip")
    ).withColumn("ip_num", parse_address("address"))
    usage_events = parsed_traffic.selectExpr(
        "ip_num", "seen_at AS time", "0 AS macs", "1 AS records"
    ).union(latest_polls.selectExpr("ip_num", "last_polled", "1", "0"))
    includes_own_mac = isnotnull("last_polled") & ~null_as_false(
        col("last_polled") <= col("last_confirmed")
    )
    return _with_subsequent_usage(withdrawn, usage_events).select(
        "uid",
        "mac",
        device_name().alias("name"),
        format_address().alias("ip"),
        "last_confirmed",
        "exported",
        (col("macs") - includes_own_mac.cast("long")).alias("other_macs"),
        "records",
    )


def _with_subsequent_usage(withdrawn: DataFrame, usage_events: DataFrame) -> DataFrame:
    """Add the sums of ``macs`` and ``records`` on each device's address after its last confirmation.

    Each is the address total minus a running sum over a combined timeline. A direct join would pair every
    reservation on a hot address with all of its traffic.
    """
    matching_events = scratch_table(
        lookup_join(
            usage_events, withdrawn.select("ip_num").distinct(), "ip_num", "left_semi"
        )
    )
    device_events = withdrawn.select(
        "ip_num",
        col("last_confirmed").alias("time"),
        "uid",
        struct("*").alias("device"),
    )
    # Nulls sort first: usage events (null uid) precede devices at the same time, and null-time devices precede all.
    timeline = matching_events.unionByName(device_events, allowMissingColumns=True)
    running_sums = with_preceding_sum(
        timeline, "ip_num", ["time", "uid"], macs=col("macs"), records=col("records")
    )
    totals = matching_events.groupBy("ip_num").agg(
        F.sum("macs").alias("all_macs"), F.sum("records").alias("all_records")
    )
    subsequent_counts = [
        (zeroifnull(f"all_{name}") - col(name)).alias(name)
        for name in ("macs", "records")
    ]
    return lookup_join(
        running_sums.dropna(subset="uid"), totals, "ip_num", "left"
    ).select("device.*", *subsequent_counts)
