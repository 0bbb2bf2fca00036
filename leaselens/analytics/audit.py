"""Registry reports: data integrity checks and hardware inventory."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from leaselens.distributed.joins import lookup_join, with_exists_flag
from leaselens.functions.addresses import is_valid_address
from leaselens.functions.devices import (
    SOURCE_COLLECTED,
    SOURCE_MANUAL,
    has_source,
    is_active,
    is_named,
)
from leaselens.functions.text import folded
from leaselens.functions.times import timestamp_ntz_literal
from leaselens.operators.groups import select_device_keys, select_group_keys
from leaselens.operators.vendors import enrich_vendors


def _explode_findings(df: DataFrame, table_name: str, **checks: Column) -> DataFrame:
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return df.select(
        lit(table_name).alias("table_name"), "uid", explode(findings).alias("problem")
    )


def _with_first_uid(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``first_uid``, the lowest ``uid`` per key, to rows with duplicate keys."""
    key_stats = df.groupBy(*keys).agg(
        F.min("uid").alias("first_uid"), count("*").alias("uses")
    )
    return lookup_join(df, key_stats.filter(col("uses") > 1).drop("uses"), keys, "left")


def registry_integrity_audit(
    devices: DataFrame, groups: DataFrame, memberships: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per stored row and ``problem``, covering dangling foreign keys, duplicates and unusable rows."""
    is_duplicate = col("uid") > col("first_uid")

    flagged_memberships = _with_first_uid(memberships, "device_uid", "group_uid")
    flagged_memberships = with_exists_flag(
        with_exists_flag(
            flagged_memberships, select_device_keys(devices), "has_device"
        ),
        select_group_keys(groups),
        "has_group",
    )
    membership_findings = _explode_findings(
        flagged_memberships,
        "memberships",
        no_device=~col("has_device"),
        no_group=~col("has_group"),
        repeated_pair=is_duplicate,
    )

    memberships_with_device = lookup_join(
        memberships, select_device_keys(devices), "device_uid", "left_semi"
    )
    keyed_groups = _with_first_uid(
        groups.withColumn("name_key", folded("group_name")), "name_key"
    )
    group_findings = _explode_findings(
        with_exists_flag(
            keyed_groups,
            memberships_with_device.select(col("group_uid").alias("uid")).distinct(),
            "occupied",
        ),
        "device_groups",
        no_name=isnull("group_name"),
        repeated_name=is_duplicate,
        empty=~col("occupied"),
    )

    device_findings = _explode_findings(
        devices,
        "devices",
        no_address=~is_valid_address(),
        no_time=isnull("lease_time"),
        future_time=col("lease_time") > timestamp_ntz_literal(as_of),
        unknown_source=~has_source(SOURCE_COLLECTED) & ~has_source(SOURCE_MANUAL),
    )
    return membership_findings.union(group_findings).union(device_findings)


def vendor_inventory(
    devices: DataFrame, vendors: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each vendor's count and ``share`` of collected devices, after filling in missing vendors."""
    collected_devices = devices.filter(has_source(SOURCE_COLLECTED))
    by_vendor = enrich_vendors(collected_devices, vendors).groupBy(
        folded("vendor").alias("vendor_key")
    )
    vendor_counts = by_vendor.agg(
        count("*").alias("devices"),
        count_if(is_named()).alias("named"),
        count_if(is_active(as_of)).alias("active"),
    )
    return vendor_counts.withColumn(
        "share", col("devices") / collected_devices.select(count("*")).scalar()
    )
