"""Reports on addresses and devices over time, derived from the lease history.

Lease times have one-second resolution. Each report first aggregates a key's leases to one row per second,
so a key's daily window partition holds at most 86,400 rows, even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    last,
    least,
    min_by,
    sequence,
    size,
    when,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ordering import best_per_key, collapse_runs, with_lag
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.addresses import format_address, network_address
from leaselens.functions.columns import descending, null_as_false
from leaselens.functions.devices import FRESH_DAYS
from leaselens.functions.text import BLANK, folded
from leaselens.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_day,
    epoch_seconds,
    is_reserved,
    seconds_between,
)
from leaselens.operators.leases import filter_traceable_leases

CONCURRENT_SECONDS = 300


def ip_holder_history(leases: DataFrame) -> DataFrame:
    """Return the validity intervals during which each address was held by one MAC.

    ``valid_to`` is exclusive, and null for the last interval. Leases with the same address and time are
    deduplicated, keeping the first to arrive.
    """
    dynamic_leases = leases.filter(~is_reserved()).select(
        "ip_num", "lease_time", "seq", "mac_key", "hostname"
    )
    deduplicated = best_per_key(
        dynamic_leases, ["ip_num", "lease_time"], descending("seq")
    )
    runs = collapse_runs(
        deduplicated,
        "ip_num",
        ["lease_time", "hostname"],
        truncate_to_day("lease_time"),
        ["mac_key"],
    )
    return runs.select(
        format_address().alias("ip"),
        col("first.lease_time").alias("valid_from"),
        col("next.lease_time").alias("valid_to"),
        "mac_key",
        "first.hostname",
        col("length").alias("leases"),
    )


def hostname_changes(leases: DataFrame) -> DataFrame:
    """Return the leases where a device's hostname changed, ignoring missing hostnames and case differences."""
    named_leases = filter_traceable_leases(leases).filter(folded("hostname") != BLANK)
    hostnames = named_leases.groupBy("lease_time", "mac_key").agg(
        min_by("hostname", "seq").alias("hostname")
    )
    lagged = with_lag(
        hostnames,
        "mac_key",
        "lease_time",
        truncate_to_day("lease_time"),
        "hostname",
        "old_hostname",
    )
    changes = lagged.filter(folded("old_hostname") != folded("hostname"))
    return changes.select(
        "mac_key", "lease_time", "old_hostname", col("hostname").alias("new_hostname")
    )


def renewal_gaps(leases: DataFrame) -> DataFrame:
    """Return the ``gap`` in seconds between each pair of consecutive distinct lease times, per ``mac_key``."""
    lease_times = (
        filter_traceable_leases(leases).select("mac_key", "lease_time").distinct()
    )
    lagged = with_lag(
        lease_times,
        "mac_key",
        "lease_time",
        truncate_to_day("lease_time"),
        "lease_time",
        "before",
    )
    return lagged.select(
        "mac_key", seconds_between("before", "lease_time").alias("gap")
    ).dropna()


def device_sessions(leases: DataFrame, days: int = FRESH_DAYS) -> DataFrame:
    """Sessionize each device's leases, ending a session after an inactivity gap of ``days`` or more.

    Such a gap can't fit inside a time bucket of the same length, so only one summary row per device
    and bucket needs sorting.
    """
    timeout_seconds = days * SECONDS_PER_DAY
    lease_events = filter_traceable_leases(leases).select(
        "mac_key", "lease_time", "ip_num"
    )
    bucketed_events = scratch_table(
        lease_events.withColumn(
            "period", floor(epoch_seconds("lease_time") / timeout_seconds)
        )
    )

    bucket_bounds = bucketed_events.groupBy("mac_key", "period").agg(
        F.min("lease_time").alias("first"), F.max("lease_time").alias("last")
    )
    window = Window.partitionBy("mac_key").orderBy("period")
    is_same_session = null_as_false(
        seconds_between(lag("last").over(window), "first") < timeout_seconds
    )
    session_starts = bucket_bounds.withColumn(
        "start", when(~is_same_session, col("first"))
    )
    bucket_sessions = session_starts.select(
        "mac_key", "period", F.max("start").over(window).alias("first_lease")
    )
    return (
        lookup_join(bucketed_events, bucket_sessions, ["mac_key", "period"])
        .groupBy("mac_key", "first_lease")
        .agg(
            F.max("lease_time").alias("last_lease"),
            count_distinct("lease_time").alias("renewals"),
            count_distinct("ip_num").alias("addresses"),
        )
    )


def multi_subnet_macs(
    leases: DataFrame, max_gap_seconds: int = CONCURRENT_SECONDS
) -> DataFrame:
    """Return MACs seen in different /24s at most ``max_gap_seconds`` apart, such as trunked hosts, docks or clones."""
    if not 0 <= max_gap_seconds < SECONDS_PER_DAY:
        raise ValueError("sightings count as concurrent only within less than a day")
    by_second = filter_traceable_leases(leases).groupBy("mac_key", "lease_time")
    # The set for one MAC and second almost always has a single element, and is bounded by the address space.
    subnet_sets = by_second.agg(collect_set(network_address()).alias("subnets"))
    sightings = _with_concurrent_flag(subnet_sets, max_gap_seconds).withColumn(
        "subnet", explode("subnets")
    )
    per_subnet = sightings.groupBy("mac_key", "subnet").agg(
        count("*").alias("sightings"),
        count_if("concurrent").alias("concurrent"),
        F.min(when(col("concurrent"), col("lease_time"))).alias("first"),
    )
    per_mac = per_subnet.groupBy("mac_key").agg(
        F.sum("sightings").alias("sightings"),
        F.sum("concurrent").alias("concurrent"),
        count("first").alias("subnets"),
        F.min("first").alias("first_concurrent"),
    )
    return per_mac.filter(col("concurrent") > 0)


def _with_concurrent_flag(subnet_sets: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Add ``concurrent``, which is true if the MAC was also seen in another subnet within ``max_gap_seconds``.

    The closest such row is just across the nearest subnet change, so one window pass in each direction
    finds it without a self-join. Rows near midnight are replicated into the adjacent day's partition.
    """

    def to_epoch_day(epoch_second: Column) -> Column:
        return floor(epoch_second / SECONDS_PER_DAY)

    second = col("second")
    bucketed = subnet_sets.withColumn("second", epoch_seconds("lease_time"))
    bucketed = bucketed.withColumn(
        "day",
        explode(
            sequence(
                to_epoch_day(second - max_gap_seconds),
                to_epoch_day(second + max_gap_seconds),
            )
        ),
    )
    for col_name, sort_order in (("before", second.asc()), ("after", second.desc())):
        window = Window.partitionBy("mac_key", "day").orderBy(sort_order)
        subnet_changed = lag("subnets").over(window) != col("subnets")
        bucketed = bucketed.withColumn(
            col_name, when(subnet_changed, lag(second).over(window))
        )
        bucketed = bucketed.withColumn(
            col_name, F.abs(second - last(col_name, ignorenulls=True).over(window))
        )
    is_concurrent = (size("subnets") > 1) | null_as_false(
        least("before", "after") <= max_gap_seconds
    )
    return bucketed.filter(col("day") == to_epoch_day(second)).select(
        *subnet_sets.columns, is_concurrent.alias("concurrent")
    )
