"""Firewall fleet reports: version history, content staleness and polling gaps."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    datediff,
    floor,
    inline,
    lag,
    lit,
    struct,
)

from leaselens.distributed.ordering import (
    collapse_runs,
    with_range_blocks,
    rank_within_key,
)
from leaselens.distributed.scratch import materialize, scratch_table
from leaselens.functions.times import epoch_seconds, parse_release_date, seconds_between
from leaselens.operators.status import accepted_snapshots
from leaselens.schemas import CONTENT_TYPES, VERSION_FIELDS

# Mappings expire on the firewall after 45 minutes, so they should be refreshed within half that time.
MAPPING_TTL_SECONDS = 45 * 60


def firewall_version_history(snapshots: DataFrame) -> DataFrame:
    """Return the numbered periods during which each firewall reported the same software and content versions."""
    order_cols = ["polled_at", "doc_id", "entry_no"]
    # Write to scratch first: range partitioning samples its input, which would parse every response twice.
    versions = scratch_table(
        accepted_snapshots(snapshots).select("serial", *order_cols, *VERSION_FIELDS)
    )
    runs = collapse_runs(
        with_range_blocks(versions, "serial", order_cols),
        "serial",
        order_cols,
        col("_block"),
        VERSION_FIELDS,
    )
    return rank_within_key(runs.drop("next"), "serial", ["first"]).select(
        "serial",
        col("position").cast("int").alias("run_no"),
        *VERSION_FIELDS,
        col("first.polled_at").alias("first_polled"),
        col("last.polled_at").alias("last_polled"),
        col("length").alias("snapshots"),
    )


def firewall_content_lag(status: DataFrame, as_of: datetime) -> DataFrame:
    """Return, per firewall and content type, the content's age and its lag in days behind the newest in the fleet."""
    content_structs = [
        struct(
            lit(content_type).alias("content"),
            col(f"{content_type}_version").alias("version"),
            parse_release_date(f"{content_type}_date").alias("released"),
        )
        for content_type in CONTENT_TYPES
    ]
    installed = materialize(status.select("serial", inline(array(*content_structs))))
    latest_releases = installed.groupBy("content").agg(
        F.max("released").alias("newest")
    )
    return installed.join(broadcast(latest_releases), "content").select(
        *installed.columns,
        datediff(lit(as_of.date()), "released").alias("age_days"),
        datediff("newest", "released").alias("days_behind"),
    )


def poll_gaps(
    snapshots: DataFrame, mapping_ttl_seconds: int = MAPPING_TTL_SECONDS
) -> DataFrame:
    """Return polling gaps longer than half the mapping TTL, flagged ``lapsed`` if they exceed the full TTL.

    Such a gap can't fit inside a time bucket of half the TTL, so only each bucket's first and last poll
    need sorting: 64 rows per firewall per day at the default TTL, regardless of polling frequency.
    """
    refresh_interval = mapping_ttl_seconds // 2
    bucket = floor(epoch_seconds("polled_at") / refresh_interval).alias("period")
    by_bucket = accepted_snapshots(snapshots).groupBy("serial", bucket)
    bucket_bounds = by_bucket.agg(
        F.min("polled_at").alias("gap_end"), F.max("polled_at").alias("last")
    )
    gaps = bucket_bounds.withColumn(
        "gap_start", lag("last").over(Window.partitionBy("serial").orderBy("period"))
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return gaps.filter(gap_seconds > refresh_interval).select(
        "serial",
        "gap_start",
        "gap_end",
        gap_seconds.alias("gap_seconds"),
        (gap_seconds > mapping_ttl_seconds).alias("lapsed"),
    )
