"""Address planning reports: subnet utilization, free ranges and static address conflicts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    col,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from leaselens.distributed.joins import lookup_join, with_exists_flag
from leaselens.distributed.ordering import with_preceding_max
from leaselens.distributed.scratch import materialize
from leaselens.functions.addresses import (
    format_address,
    is_valid_address,
    network_address,
    parse_address,
)
from leaselens.functions.columns import descending
from leaselens.functions.devices import FRESH_DAYS, SOURCE_MANUAL, has_source, is_active
from leaselens.functions.times import is_reserved
from leaselens.operators.forms import ADD_STATIC, EDIT_STATIC, accepted_forms

PREFIX_LENGTHS = (24, 16, 8)

# Last octets of a /24's network and broadcast addresses, which can't be assigned to hosts.
_NETWORK_HOST, _BROADCAST_HOST = 0, 255


def subnet_utilization(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Return device counts, address counts and the fraction of addresses in active use for every /24, /16 and /8."""
    count_cols = ("devices", "addresses", "active_addresses")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    per_address = (
        devices.filter(is_valid_address())
        .groupBy("ip_num")
        .agg(
            count("*").alias("devices"),
            lit(1).alias("addresses"),
            F.max(is_active(as_of)).cast("int").alias("active_addresses"),
        )
    )
    per_subnet = per_address.groupBy(network_address().alias("subnet")).agg(*sum_exprs)
    rollup_levels = [
        struct(
            network_address("subnet", length).alias("first"),
            lit(length).alias("prefix_length"),
        )
        for length in PREFIX_LENGTHS
    ]
    networks = (
        per_subnet.select(inline(array(*rollup_levels)), *count_cols)
        .groupBy("first", "prefix_length")
        .agg(*sum_exprs)
    )
    utilization = col("active_addresses") / F.pow(lit(2), 32 - col("prefix_length"))
    return networks.select(
        format_address("first").alias("network"),
        "prefix_length",
        *count_cols,
        utilization.alias("utilization")
    )


def free_address_ranges(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the contiguous host ranges in each known /24 that no active or manual device uses."""
    used_host = when(
        is_active(as_of) | has_source(SOURCE_MANUAL), col("ip_num") - network_address()
    )
    # The collected set is bounded at 256 hosts per subnet, regardless of the number of devices.
    by_subnet = devices.filter(is_valid_address()).groupBy(
        network_address().alias("base")
    )
    sentinels = array(lit(_NETWORK_HOST), lit(_BROADCAST_HOST))
    boundaries = by_subnet.agg(
        sort_array(array_union(collect_set(used_host.cast("int")), sentinels)).alias(
            "fences"
        )
    )
    adjacent_pairs = arrays_zip(
        col("fences").alias("below"),
        F.slice("fences", 2, _BROADCAST_HOST).alias("above"),
    )
    gaps = boundaries.select("base", inline(adjacent_pairs)).selectExpr(
        "base",
        "base + below + 1 AS low",
        "base + above - 1 AS high",
        "above - below - 1 AS addresses",
    )
    return gaps.filter(col("addresses") > 0).select(
        format_address("base").alias("subnet"),
        format_address("low").alias("first_ip"),
        format_address("high").alias("last_ip"),
        "addresses",
    )


def static_address_conflicts(
    forms: DataFrame, leases: DataFrame, days: int = FRESH_DAYS
) -> DataFrame:
    """For each valid static address request, return the address's holder at submission and whether it is reserved.

    This is an as-of join. Forms and leases are unioned into one timeline per address, where each form
    takes the latest preceding lease. This avoids a many-to-many join on hot addresses.
    """
    requests = accepted_forms(forms, ADD_STATIC, EDIT_STATIC).select(
        "seq",
        parse_address("ip").alias("ip_num"),
        col("submitted_at").alias("time"),
        lit(True).alias("is_form"),
    )
    leases = leases.select("ip_num", "seq", "lease_time", "mac_key", "hostname")
    matching_leases = materialize(
        lookup_join(leases, requests.select("ip_num").distinct(), "ip_num", "left_semi")
    )
    lease_events = matching_leases.filter(~is_reserved()).select(
        "seq",
        "ip_num",
        col("lease_time").alias("time"),
        lit(False).alias("is_form"),
        struct(
            "lease_time", descending("seq").alias("precedence"), "mac_key", "hostname"
        ).alias("lease"),
    )
    timeline = lease_events.unionByName(requests, allowMissingColumns=True)
    requests_with_lease = with_preceding_max(
        timeline, "ip_num", ["time", "is_form", "seq"], lease=col("lease")
    ).filter("is_form")
    holder = when(
        col("lease.lease_time") > col("time") - lit(timedelta(days=days)), col("lease")
    )
    return with_exists_flag(
        requests_with_lease,
        matching_leases.filter(is_reserved()).select("ip_num").distinct(),
        "reserved",
    ).select(
        "seq",
        col("time").alias("submitted_at"),
        format_address().alias("ip"),
        holder["mac_key"].alias("holder_mac"),
        holder["hostname"].alias("holder_hostname"),
        holder["lease_time"].alias("lease_time"),
        "reserved",
    )
