"""Data quality metrics for the lease feed, computed from its raw text entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
)

from leaselens.distributed.ordering import with_preceding_max
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.text import BLANK, folded, null_as_empty
from leaselens.functions.times import truncate_to_day, truncate_to_hour, is_reserved
from leaselens.operators.leases import has_mac, normalize_leases

_REJECT_REASONS = ("missing_ip", "bad_ip", "bad_time")


def hourly_activity(entries: DataFrame) -> DataFrame:
    """Count entries, rejects, reservations and unnamed leases per polling hour and interface. Supports streaming."""
    is_accepted = isnull("reject_reason")
    by_hour = normalize_leases(entries).groupBy(
        truncate_to_hour("polled_at").alias("hour_start"),
        null_as_empty("interface").alias("interface"),
    )
    return by_hour.agg(
        count("*").alias("entries"),
        count_if(~is_accepted).alias("rejected"),
        count_if(is_accepted & is_reserved()).alias("reserved"),
        count_if(is_accepted & (folded("hostname") == BLANK)).alias("unnamed"),
    )


def ingest_quality_report(entries: DataFrame) -> DataFrame:
    """Count rejected, missing-MAC, reserved, duplicate and late entries per polling day and interface.

    A lease is ``repeated`` if one with the same MAC, address and time arrived earlier, and ``late`` if a
    newer lease for its MAC arrived earlier.
    """
    normalized = normalize_leases(entries).select(
        struct(
            truncate_to_day("polled_at").alias("day"),
            null_as_empty("interface").alias("interface"),
        ).alias("slot"),
        folded("mac").alias("mac_key"),
        *("seq", "ip_num", "lease_time", "reject_reason"),
    )
    normalized = scratch_table(normalized)
    leases = normalized.filter(isnull("reject_reason")).drop("reject_reason")
    leases_with_prior_max = with_preceding_max(
        leases, "mac_key", ["seq"], newest_before=col("lease_time")
    )
    first_occurrences = leases.groupBy("lease_time", "ip_num", "mac_key").agg(
        min_by("slot", "seq").alias("slot")
    )

    # Count every accepted lease as repeated, then subtract one for each first occurrence.
    metrics = leases_with_prior_max.select(
        "slot",
        lit(1).alias("accepted"),
        (~has_mac()).cast("int").alias("no_mac"),
        is_reserved().cast("int").alias("reserved"),
        lit(1).alias("repeated"),
        (~is_reserved() & (col("newest_before") > col("lease_time")))
        .cast("int")
        .alias("late"),
    )
    metric_cols = metrics.drop("slot").columns
    for extra_rows in (
        first_occurrences.selectExpr("slot", "-1 AS repeated"),
        normalized.select("slot", "reject_reason").dropna(),
    ):
        metrics = metrics.unionByName(extra_rows, allowMissingColumns=True)
    return metrics.groupBy("slot.day", "slot.interface").agg(
        (count("reject_reason") + count("accepted")).alias("entries"),
        *(
            count_if(col("reject_reason") == reason).alias(reason)
            for reason in _REJECT_REASONS
        ),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols),
    )
