"""Traffic attribution: match each logged connection to the device that held its IP address at the time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when

from leaselens.distributed.crowds import find_hot_keys, running_max
from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    scratch_table,
)
from leaselens.functions.addresses import (
    format_address,
    is_valid_address,
    parse_address,
)
from leaselens.functions.columns import descending, null_as_false
from leaselens.functions.devices import FRESH_DAYS, device_name
from leaselens.functions.text import BLANK, folded, strip_whitespace
from leaselens.functions.times import RESERVATION_TIMESTAMP, timestamp_ntz_literal
from leaselens.operators.groups import get_roster_member_names


def attribute_traffic(
    traffic: DataFrame, leases: DataFrame, devices: DataFrame, days: int = FRESH_DAYS
) -> DataFrame:
    """Return each traffic record with its address ``status`` at ``seen_at`` and, if ``held``, the holder.

    Every lease and stored device claims its address from its lease time onward. The latest claim at or
    before ``seen_at`` is used; ties prefer leases over devices, then the earliest arrival. The status is
    ``held`` if that claim is a reservation or less than ``days`` old, and ``lapsed`` otherwise. It is
    ``unclaimed`` if there is no claim and ``bad_ip`` if the address cannot be parsed. The holder's ``name``
    is the registry display name for its MAC, falling back to the claim's hostname.

    This is an as-of join. Records and claims are unioned into one timeline, where hot addresses are split
    into evenly sized ranges. This avoids both single-task skew and a per-address cross join.
    """
    records = scratch_table(parse_traffic_records(traffic), COMPACT_PARQUET_OPTIONS)
    # Claims are not materialized: writing their strings costs more than parsing them again for hot addresses.
    claims = lease_claims(leases).union(device_claims(devices))
    ip_rows = records.selectExpr("ip_num", "record_id AS number").union(
        claims.select("ip_num", "claim.precedence")
    )
    hot_keys = find_hot_keys(ip_rows, "ip_num", drawn_by="number")
    return with_holder(
        with_best_claim(records, claims, crowded=hot_keys), devices, days
    ).drop("ip_num", "claim")


def parse_traffic_records(traffic: DataFrame) -> DataFrame:
    """Select ``record_id``, ``seen_at`` and ``bytes``, and parse the source IP into ``ip_num`` (null if invalid)."""
    trimmed = traffic.withColumn("address", strip_whitespace("src_ip"))
    return trimmed.select(
        "record_id", "seen_at", "bytes", parse_address("address").alias("ip_num")
    )


def lease_claims(leases: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert each lease to a ``claim`` struct for its ``ip_num``. Higher-priority claims compare greater."""
    return leases.select(
        "ip_num", _build_claim("seq", is_lease=True), *passthrough_cols
    )


def device_claims(devices: DataFrame) -> DataFrame:
    """Build claims as in ``lease_claims`` for stored devices that have a valid address and a lease time."""
    return (
        devices.filter(is_valid_address())
        .dropna(subset="lease_time")
        .select("ip_num", _build_claim("uid", is_lease=False))
    )


def _build_claim(tiebreak_col: str, is_lease: bool) -> Column:
    sort_fields = [
        col("lease_time"),
        lit(is_lease).alias("is_lease"),
        descending(tiebreak_col).alias("precedence"),
    ]
    return struct(*sort_fields, folded("mac").alias("mac_key"), "hostname").alias(
        "claim"
    )


def with_best_claim(
    records: DataFrame,
    claims: DataFrame,
    attributed: DataFrame | None = None,
    crowded: Sequence | None = None,
) -> DataFrame:
    """Add to each parsed record the highest-priority ``claim`` on its address as of ``seen_at``.

    ``attributed`` records already have a claim and are deduplicated by highest ``_version``. They are
    returned only if a lease supersedes that claim. All inputs are scanned more than once unless
    ``crowded``, the list of hot addresses, is given and empty.
    """
    record_rows = records
    order_by = ["time", "asks", "number"]
    # Flatten claims for the shuffle and rebuild them afterwards, so time and number aren't shuffled twice.
    claim = expr(
        "struct(time AS lease_time, is_lease, number AS precedence, mac_key, hostname)"
    )
    max_exprs = {"claim": when(~col("asks"), claim)}
    if attributed is not None:
        versions = attributed.select(
            *records.columns,
            col("claim").alias("before"),
            descending("_version").alias("age"),
        )
        record_rows = records.unionByName(versions, allowMissingColumns=True)
        order_by = [*order_by, "age"]
        max_exprs |= {
            "lease": when(col("is_lease"), claim),
            "asked": expr("IF(asks, struct(time, number), NULL)"),
        }

    record_rows = record_rows.withColumnsRenamed(
        {"seen_at": "time", "record_id": "number"}
    ).withColumn("asks", lit(True))
    flat_claims = claims.select("ip_num", "claim.*", lit(False).alias("asks"))
    claim_rows = flat_claims.withColumnsRenamed(
        {"lease_time": "time", "precedence": "number"}
    )
    timeline = record_rows.unionByName(claim_rows, allowMissingColumns=True)
    matched = running_max(timeline, "ip_num", order_by, crowded, **max_exprs).filter(
        "asks"
    )
    if attributed is not None:
        is_superseded = "NOT asked <=> struct(time, number) AND NOT greatest(lease, before) <=> before"
        best_claim = when(isnull("age"), col("claim")).otherwise(col("lease"))
        matched = matched.filter(f"age IS NULL OR {is_superseded}").withColumn(
            "claim", best_claim
        )
    return matched.withColumnsRenamed(
        {"time": "seen_at", "number": "record_id"}
    ).select(*records.columns, "claim")


def with_holder(
    records: DataFrame, devices: DataFrame, days: int = FRESH_DAYS
) -> DataFrame:
    """Derive the ``attribute_traffic`` columns from each record's best claim, followed by ``ip_num`` and ``claim``."""
    claimed_at = col("claim.lease_time")
    is_held = (claimed_at == timestamp_ntz_literal(RESERVATION_TIMESTAMP)) | (
        claimed_at > col("seen_at") - lit(timedelta(days=days))
    )
    status = (
        when(isnull("ip_num"), "bad_ip")
        .when(isnull("claim"), "unclaimed")
        .when(is_held, "held")
        .otherwise("lapsed")
    )
    holder_cols = {
        name: when(is_held, col("claim")[name])
        for name in ("lease_time", "mac_key", "hostname")
    }
    device_lookup = devices.select(
        folded("mac").alias("mac_key"), col("uid").alias("device_uid"), "display_name"
    )
    joined = lookup_join(
        records.withColumn("mac_key", holder_cols["mac_key"]),
        device_lookup,
        "mac_key",
        "left",
    )
    return joined.withColumns({"status": status, **holder_cols}).select(
        "record_id",
        "seen_at",
        format_address().alias("ip"),
        "bytes",
        "status",
        "lease_time",
        "mac_key",
        "device_uid",
        device_name().alias("name"),
        "ip_num",
        "claim",
    )


def traffic_usage_report(
    attributed: DataFrame, devices: DataFrame, groups: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Aggregate attributed traffic into ``records``, ``bytes`` and distinct ``users`` per ``day`` and ``subject``.

    For ``kind`` ``user``, the subject is the normalized name. A ``group`` totals the traffic of all users named
    in its roster, matching the firewall's view. Traffic without a user is ``unidentified`` and keyed by address,
    or by ``invalid`` if it has none. Records are pre-aggregated, so only daily totals are joined to the rosters.
    """
    has_user = null_as_false(folded("name") != BLANK)
    by_subject = attributed.groupBy(
        col("seen_at").cast("date").alias("day"),
        when(has_user, "user").otherwise("unidentified").alias("kind"),
        when(has_user, folded("name"))
        .otherwise(coalesce("ip", lit("invalid")))
        .alias("subject"),
    )
    aggregated = by_subject.agg(
        count("*").alias("records"), coalesce(F.sum("bytes"), lit(0)).alias("bytes")
    )
    totals = materialize(
        aggregated.withColumn("users", (col("kind") == "user").cast("long"))
    )

    members = get_roster_member_names(devices, groups, memberships).select(
        "group_key", folded("name").alias("subject")
    )
    member_totals = totals.filter("kind = 'user'").join(members, "subject")
    by_group = member_totals.groupBy(
        "day", lit("group").alias("kind"), col("group_key").alias("subject")
    )
    return totals.unionByName(
        by_group.agg(
            *(F.sum(name).alias(name) for name in ("records", "bytes", "users"))
        )
    )
