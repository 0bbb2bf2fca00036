"""Reports on group activity, overlap and near-duplicate groups."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import materialize
from leaselens.distributed.similarity import similar_pairs, similarity_components
from leaselens.operators.groups import get_valid_memberships
from leaselens.operators.identity import with_export_flags
from leaselens.operators.retention import DEFAULT_RETENTION, RetentionPolicy

OVERLAP_THRESHOLD = Fraction(1, 2)
REDUNDANCY_THRESHOLD = Fraction(4, 5)


def group_health(
    devices: DataFrame,
    groups: DataFrame,
    memberships: DataFrame,
    as_of: datetime,
    retention: RetentionPolicy = DEFAULT_RETENTION,
) -> DataFrame:
    """Count each group's memberships, orphaned memberships, devices, logged-in devices and devices about to expire."""
    device_states = with_export_flags(devices, as_of).select(
        col("uid").alias("device_uid"),
        "exported",
        retention.is_expired(as_of).alias("expired"),
    )
    member_states = lookup_join(
        memberships.groupBy("group_uid", "device_uid").count(),
        device_states,
        "device_uid",
        "left",
    )
    group_counts = member_states.groupBy(col("group_uid").alias("uid")).agg(
        F.sum("count").alias("memberships"),
        F.sum(when(isnull("exported"), col("count"))).alias("orphans"),
        count("exported").alias("devices"),
        count_if("exported").alias("logged_in"),
        count_if("expired").alias("expiring"),
    )
    return (
        groups.select("uid", "group_name").join(group_counts, "uid", "left").fillna(0)
    )


def _member_sets(
    devices: DataFrame, groups: DataFrame, memberships: DataFrame
) -> DataFrame:
    valid_memberships = get_valid_memberships(devices, groups, memberships)
    return materialize(
        valid_memberships.select(
            col("group_uid").alias("set_id"), col("device_uid").alias("item")
        ).distinct()
    )


def group_overlap(
    devices: DataFrame,
    groups: DataFrame,
    memberships: DataFrame,
    threshold: Fraction = OVERLAP_THRESHOLD,
) -> DataFrame:
    """Return every pair of groups whose device sets have a Jaccard similarity of at least ``threshold``."""
    union_size = col("size_a") + col("size_b") - col("shared")
    pairs = similar_pairs(_member_sets(devices, groups, memberships), threshold)
    return pairs.withColumnsRenamed({"a": "group_a", "b": "group_b"}).withColumn(
        "jaccard", col("shared") / union_size
    )


def redundant_group_sets(
    devices: DataFrame,
    groups: DataFrame,
    memberships: DataFrame,
    threshold: Fraction = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicate groups into connected components.

    Return each clustered group with its component's lowest group key, group count and distinct device count.
    """
    members = _member_sets(devices, groups, memberships)
    components = materialize(similarity_components(members, threshold))
    component_sizes = (
        components.groupBy("component")
        .agg(count("*").alias("set_groups"))
        .filter(col("set_groups") > 1)
    )
    redundant_groups = lookup_join(components, component_sizes, "component")
    device_counts = (
        lookup_join(members, redundant_groups, "set_id")
        .groupBy("component")
        .agg(count_distinct("item").alias("set_devices"))
    )
    return lookup_join(redundant_groups, device_counts, "component").select(
        col("set_id").alias("group_uid"),
        col("component").alias("set_uid"),
        "set_groups",
        "set_devices",
    )
