"""Admin listings, read from the registry tables that the jobs write."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ordering import rank_within_key
from leaselens.functions.devices import (
    SOURCE_COLLECTED,
    SOURCE_MANUAL,
    has_source,
    is_named,
    name_and_ip,
)
from leaselens.operators.groups import filter_groups_by_name
from leaselens.operators.identity import get_overview_devices
from leaselens.operators.listings import list_groups
from leaselens.sources.registry import load_groups
from leaselens.sources.store import Store

LISTINGS = (
    "firewall_list",
    "static_devices",
    "dhcp_devices",
    "list_groups",
    "group_members",
    "group_candidates",
)


def browse(
    registry: Store,
    as_of: datetime,
    listings: Sequence[str] = LISTINGS,
    group: str | None = None,
) -> DataFrame:
    """Return the rows of each ``listing``, with a 1-based ``position``. Reads one registry version and writes nothing.

    Devices are sorted by IP address, groups by key and members by when they joined. Members and
    candidates refer to the first group named ``group``; if there is none, both listings are empty.
    ``uid`` is the key that a form uses to reference the row: the device, group or membership key.
    """
    devices, groups, memberships = load_groups(registry)
    group_uid = filter_groups_by_name(groups, [group]).agg(F.min("uid")).first()[0]
    members = memberships.filter(col("group_uid") == group_uid).selectExpr(
        "device_uid AS uid", "uid AS link"
    )
    non_members = devices.join(
        members.select("uid").distinct(), "uid", "left_anti"
    ).filter(lit(group_uid is not None))
    listing_dfs = {
        "firewall_list": _select_listing_columns(
            get_overview_devices(devices, as_of), "ip_num"
        ),
        "static_devices": _select_listing_columns(
            devices.filter(has_source(SOURCE_MANUAL)), "ip_num"
        ),
        "dhcp_devices": _select_listing_columns(
            devices.filter(has_source(SOURCE_COLLECTED)), "ip_num"
        ),
        "list_groups": list_groups(groups).withColumnRenamed("group_name", "name"),
        "group_members": _select_listing_columns(
            lookup_join(members, devices, "uid"), "link"
        ).withColumn("uid", col("order")),
        "group_candidates": _select_listing_columns(
            non_members.filter(is_named()), "ip_num"
        ),
    }
    # Listings that weren't requested contribute only their schema to the union.
    labelled = [
        df.withColumn("listing", lit(name)).filter(lit(name in listings))
        for name, df in listing_dfs.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
    ranked = rank_within_key(combined, "listing", ["order", "uid"])
    return ranked.select(
        "listing", "position", "uid", "name", "ip", "mac", "lease_time", "description"
    )


def _select_listing_columns(devices: DataFrame, order_col: str) -> DataFrame:
    return devices.select(
        col(order_col).alias("order"), "uid", *name_and_ip(), "mac", "lease_time"
    )
