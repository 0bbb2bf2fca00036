"""Approximate reports built on small mergeable sketches, for cases that don't need exact results."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from leaselens.analytics.history import renewal_gaps
from leaselens.functions.text import folded, null_as_empty
from leaselens.functions.times import truncate_to_day
from leaselens.operators.leases import filter_traceable_leases
from leaselens.operators.vendors import with_vendor

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Number of intermediate groups that per-task frequent-items sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def approx_active_devices(leases: DataFrame) -> DataFrame:
    """Estimate distinct MACs per interface for each day and its trailing 7-day window, to within about 1%.

    Each day's HyperLogLog sketch is merged into the seven windows that contain it, so raw MACs are never shuffled.
    """
    by_day = filter_traceable_leases(leases).groupBy(
        null_as_empty("interface").alias("interface"),
        truncate_to_day("lease_time").alias("day"),
    )
    daily_sketches = by_day.agg(hll_sketch_agg("mac_key", _HLL_BITS).alias("sketch"))
    exploded = daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    rolling_counts = exploded.groupBy(
        "interface", date_add("day", "age").alias("day")
    ).agg(
        F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
            "day_devices"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("week_devices"),
    )
    return rolling_counts.dropna(subset="day_devices").withColumn(
        "week_devices", greatest("day_devices", "week_devices")
    )


def approx_renewal_quantiles(leases: DataFrame, vendors: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of the seconds between a device's consecutive leases, per vendor."""
    gaps = with_vendor(renewal_gaps(leases), vendors, "mac_key", "vendor")
    by_vendor = gaps.groupBy(folded("vendor").alias("vendor_key"))
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("gap", list(percentiles.values()), _QUANTILE_ACCURACY)
    return by_vendor.agg(
        count("*").alias("gaps"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles))
    )


def approx_heavy_hitter_macs(leases: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return heavy-hitter MACs: all with at least ``min_share`` of the leases, and none with less than half of that.

    Uses a single pass with a frequent-items sketch, whose count error is less than ``min_share / 4`` of
    the total. Only fixed-size sketches are shuffled, never raw MACs.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("the share must lie between 0.0001 and 1")
    max_items_tracked = lit(ceil(16 / min_share))
    top_k = lit(ceil(2 / min_share))
    bucketed = leases.select(
        "mac_key", (spark_partition_id() % _MERGE_GROUPS).alias("group")
    )
    partial_sketches = bucketed.groupBy("group").agg(
        call_function(
            "approx_top_k_accumulate", col("mac_key"), max_items_tracked
        ).alias("sketch"),
        count("*").alias("total"),
    )
    # Without a grouping key, a task with no rows would emit an empty combined sketch, which Spark can't serialise.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_macs = merged_sketch.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), top_k)), "total"
    )
    return top_macs.toDF("mac_key", "leases", "total").filter(
        col("leases") >= col("total") * (0.75 * min_share)
    )
