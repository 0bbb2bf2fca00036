"""Group and membership queries. Memberships have no foreign key constraints, so either key may be null or orphaned."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, sort_array

from leaselens.distributed.joins import lookup_join, repeat_rows
from leaselens.functions.devices import device_name, is_named, name_and_ip
from leaselens.functions.text import folded

# Number of hash buckets (tiles) per core used to cross join devices with the requested groups.
_TILES_PER_CORE = 8


def select_device_keys(devices: DataFrame) -> DataFrame:
    """Select the device keys as ``device_uid``, the join key used by memberships."""
    return devices.select(col("uid").alias("device_uid"))


def select_group_keys(groups: DataFrame) -> DataFrame:
    """Select the group keys as ``group_uid``, the join key used by memberships."""
    return groups.select(col("uid").alias("group_uid"))


def get_valid_memberships(
    devices: DataFrame, groups: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the memberships whose device and group both exist."""
    with_device = lookup_join(
        memberships, select_device_keys(devices), "device_uid", "left_semi"
    )
    return lookup_join(with_device, select_group_keys(groups), "group_uid", "left_semi")


def filter_groups_by_name(groups: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the groups whose normalized name matches one of ``names``."""
    return groups.filter(
        folded("group_name").isin([folded(lit(name)) for name in names])
    )


def group_members(
    devices: DataFrame, memberships: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Return each member's name and IP address, ordered by membership key and optionally limited to ``groups``."""
    if groups is not None:
        memberships = lookup_join(
            memberships, select_group_keys(groups), "group_uid", "left_semi"
        )
    members = lookup_join(
        memberships, devices.withColumnRenamed("uid", "device_uid"), "device_uid"
    )
    return members.orderBy("uid").select(
        "group_uid", col("uid").alias("membership_uid"), *name_and_ip()
    )


def group_candidates(
    devices: DataFrame, memberships: DataFrame, groups: DataFrame
) -> DataFrame:
    """For each of ``groups``, return the named devices that aren't members yet, ordered by IP address.

    The result is nearly a cross product of devices and groups, so pass only the groups you need.
    Joining on hash buckets of devices keeps partitions balanced regardless of the size of either side.
    """
    num_tiles = lit(
        _TILES_PER_CORE * devices.sparkSession.sparkContext.defaultParallelism
    )
    tile = pmod(F.hash("uid"), num_tiles) + 1
    named_devices = devices.filter(is_named()).select(
        "uid", "ip_num", *name_and_ip(), tile.alias("tile")
    )
    all_pairs = named_devices.join(
        repeat_rows(select_group_keys(groups), num_tiles, "tile"), "tile"
    )
    existing_pairs = lookup_join(
        memberships, select_group_keys(groups), "group_uid", "left_semi"
    )
    existing_pairs = existing_pairs.select(
        "group_uid", col("device_uid").alias("uid")
    ).distinct()
    candidates = all_pairs.join(existing_pairs, ["group_uid", "uid"], "left_anti")
    return candidates.orderBy("group_uid", "ip_num", "uid").select(
        "group_uid", "uid", "name", "ip"
    )


def _deduplicate_member_names(
    devices: DataFrame, memberships: DataFrame, group_col: str
) -> DataFrame:
    """Return one ``name`` per ``group_col`` and normalized member name, keeping the variant that sorts first."""
    device_names = devices.select(
        col("uid").alias("device_uid"), device_name().alias("name")
    ).dropna()
    name_variants = lookup_join(memberships, device_names, "device_uid").groupBy(
        group_col, folded("name").alias("name_key")
    )
    return name_variants.agg(F.min("name").alias("name")).drop("name_key")


def get_group_member_names(devices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per ``group_uid`` and distinct member name. Stale and ``blank`` devices are included."""
    return _deduplicate_member_names(
        devices, memberships.dropna(subset="group_uid"), "group_uid"
    )


def get_roster_memberships(groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``(group_key, device_uid)`` per membership. The firewall keys groups by name, so same-name groups merge."""
    group_keys = groups.select(
        col("uid").alias("group_uid"), folded("group_name").alias("group_key")
    ).dropna()
    return lookup_join(memberships, group_keys, "group_uid").select(
        "group_key", "device_uid"
    )


def get_roster_member_names(
    devices: DataFrame, groups: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return one row per ``group_key`` from ``get_roster_memberships`` and distinct member name."""
    return _deduplicate_member_names(
        devices, get_roster_memberships(groups, memberships), "group_key"
    )


def build_group_rosters(
    devices: DataFrame, groups: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each ``group_name`` with its sorted, distinct ``members``, as sent to the firewall. Empty groups are kept.

    The join and deduplication are partitioned by member; each group is collected only in the final aggregation.
    The member array must fit in a single row; ``get_roster_member_names`` has no such limit.
    """
    group_names = groups.select(
        folded("group_name").alias("group_key"), "group_name"
    ).dropna()
    combined = group_names.unionByName(
        get_roster_member_names(devices, groups, memberships), allowMissingColumns=True
    )
    members = sort_array(collect_list("name")).alias("members")
    return (
        combined.groupBy("group_key")
        .agg(F.min("group_name").alias("group_name"), members)
        .drop("group_key")
    )
