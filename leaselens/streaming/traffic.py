"""Attribute streaming traffic to devices, and correct the attribution when leases arrive late.

Leases can arrive days late and reservations are dated 1970, so no watermark can bound a stream-stream
join. State is kept in two tables instead: the IP address claims seen so far, and the traffic records, each
with its best matching claim. A record's claim can only be replaced by a higher-ranked one, so corrections
need only the new claims, and the result is independent of micro-batch order and boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from leaselens.analytics.traffic import (
    device_claims,
    lease_claims,
    parse_traffic_records,
    with_holder,
    with_best_claim,
)
from leaselens.distributed.crowds import (
    best_per_subkey,
    find_hot_keys,
    estimate_hot_keys_and_count,
    is_hot_key,
)
from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import COMPACT_PARQUET_OPTIONS, scratch_table
from leaselens.functions.addresses import parse_address
from leaselens.functions.devices import FRESH_DAYS
from leaselens.functions.text import strip_whitespace
from leaselens.functions.times import timestamp_ntz_literal
from leaselens.operators.leases import sift_entries
from leaselens.operators.rejects import extract_rejected_rows
from leaselens.schemas import FEED_SCHEMAS
from leaselens.session import run_concurrently
from leaselens.sources.quarantine import quarantine
from leaselens.sources.store import Store
from leaselens.streaming.live_table import LiveTable
from leaselens.streaming.runner import Schedule, make_idempotent_handler

LIVE_TRAFFIC = LiveTable("live_traffic", ("record_id",))

_CLAIMS_TABLE = "address_claims"

# Prefiltering the stored claims costs a join, which pays off once they outnumber the batch's rows by this factor.
_LARGE_HISTORY_RATIO = 4

# Maximum number of IP buckets in the broadcast of new claim times. A prime spreads subnets evenly across buckets.
_NUM_ADDRESS_BUCKETS = 1_048_573


def stream_traffic_attribution(
    traffic: DataFrame,
    entries: DataFrame,
    store: Store,
    schedule: Schedule,
    registry: Store,
    days: int = FRESH_DAYS,
) -> StreamingQuery:
    """Incrementally maintain ``LIVE_TRAFFIC`` as ``attribute_traffic`` over all ingested records and lease entries.

    Either stream may run ahead of the other. A batch writes only its own records and those affected by its
    leases. Device names come from the registry at processing time; a later registry change does not by
    itself trigger a correction. Invalid entries are quarantined under ``raw_leases``.
    """
    records = traffic.withColumn("feed", lit("traffic"))
    leases = entries.withColumn("feed", lit("raw_leases"))

    def process_batch(batch: DataFrame) -> None:
        feeds = (
            batch.filter(col("feed") == name).select(*FEED_SCHEMAS[name].names)
            for name in ("traffic", "raw_leases")
        )
        attribute_batch(store, *feeds, registry.read("devices"), days)

    combined = records.unionByName(leases, allowMissingColumns=True)
    return schedule.start(
        combined, make_idempotent_handler(store, "attribute", process_batch)
    )


def read_live_traffic(store: Store) -> DataFrame:
    """Return the latest version of each traffic record, with the same columns as ``attribute_traffic``."""
    with store.transaction():
        df, parts = store.read(LIVE_TRAFFIC.name).drop("claim"), store.paths(
            LIVE_TRAFFIC.name
        )
    if len(parts) > 1:
        # Each record has few versions, so partitioning hot IPs by record_id removes skew without a separate hot-key scan.
        is_hot_ip = is_hot_key("ip_num", find_hot_keys(df, "ip_num"))
        partition_key = when(is_hot_ip, col("record_id")).otherwise(col("ip_num"))
        df = best_per_subkey(
            df.withColumn("place", partition_key),
            "place",
            [],
            ["ip_num", "record_id"],
            "_version",
        )
    return df.drop("place", "ip_num", "_version")


def attribute_batch(
    store: Store,
    traffic: DataFrame,
    entries: DataFrame,
    devices: DataFrame,
    days: int = FRESH_DAYS,
) -> None:
    """Process one batch of traffic records and raw lease entries. Reprocessing a batch is idempotent."""
    with store.step():
        history_count = (
            store.read(_CLAIMS_TABLE).count() if store.paths(_CLAIMS_TABLE) else 0
        )
        (records, record_count, in_id_range), new_claims = run_concurrently(
            store.spark,
            lambda: _deduplicate_records(traffic),
            lambda: _ingest_new_claims(store, entries, history_count),
        )
        claims = (
            new_claims.union(
                _load_existing_claims(
                    store, devices, history_count, records, record_count
                )
            )
            if record_count
            else new_claims
        )
        affected, needs_compaction = None, False
        if store.paths(LIVE_TRAFFIC.name):
            stored = store.read(LIVE_TRAFFIC.name)
            affected = _find_affected_records(stored, new_claims)
            if (
                record_count
                and not (overlapping := stored.filter(in_id_range)).isEmpty()
            ):
                needs_compaction = _has_address_or_time_changed(overlapping, records)
                affected = affected and scratch_table(
                    affected.join(records, "record_id", "left_anti"),
                    COMPACT_PARQUET_OPTIONS,
                )

        updates = with_holder(with_best_claim(records, claims, affected), devices, days)
        LIVE_TRAFFIC.create(store, updates.schema, **COMPACT_PARQUET_OPTIONS)
        # Versions of a record are matched by IP and timestamp, so compact away stale versions if either changed.
        LIVE_TRAFFIC.upsert(store, updates, fold=needs_compaction)


def _deduplicate_records(traffic: DataFrame) -> tuple[DataFrame, int, Column]:
    """Return parsed, deduplicated records, their count and an ID range predicate. Without duplicates, only IDs are shuffled."""
    records = scratch_table(parse_traffic_records(traffic), COMPACT_PARQUET_OPTIONS)
    agg_exprs = (
        count("*"),
        count_if(col("count") > 1),
        F.min("record_id"),
        F.max("record_id"),
    )
    record_count, duplicate_count, min_id, max_id = (
        records.groupBy("record_id").count().agg(*agg_exprs).first()
    )
    if duplicate_count:
        records = scratch_table(
            records.dropDuplicates(["record_id"]), COMPACT_PARQUET_OPTIONS
        )
    return (
        records,
        record_count,
        col("record_id").between(min_id, max_id) | isnull("record_id"),
    )


def _ingest_new_claims(
    store: Store, entries: DataFrame, history_count: int
) -> DataFrame:
    """Store and return the entries' claims that can affect attribution. ``history_count`` is the stored claim count.

    Most entries are duplicates of a lease from an earlier poll.
    """
    # Parse the IP up front so that each entry is fully parsed only in the ``best_per_subkey`` branch it is routed to.
    entries_with_ip = entries.withColumn("address", strip_whitespace("ip")).withColumn(
        "address", parse_address("address")
    )
    validated = sift_entries(entries_with_ip).withColumn("ip_num", col("address"))
    candidates = (
        lease_claims(validated, "rejected")
        .select("ip_num", "claim.*", "rejected")
        .drop("is_lease")
    )
    candidates = candidates.withColumn("is_known", lit(False))
    hot_keys, entry_count = estimate_hot_keys_and_count(entries_with_ip, "address")
    if history_count:
        existing = store.read(_CLAIMS_TABLE).selectExpr(
            "ip_num", "claim.lease_time", "claim.precedence", "true AS is_known"
        )
        if history_count > _LARGE_HISTORY_RATIO * entry_count:
            batch_keys = scratch_table(
                candidates.select("ip_num", "lease_time"), COMPACT_PARQUET_OPTIONS
            )
            existing = scratch_table(
                existing.join(batch_keys, batch_keys.columns, "left_semi"),
                COMPACT_PARQUET_OPTIONS,
            )
        candidates = candidates.unionByName(existing, allowMissingColumns=True)

    order_cols = "precedence", "is_known", "mac_key", "hostname"
    top_ranked = best_per_subkey(
        candidates, "ip_num", hot_keys, ["lease_time", "rejected"], *order_cols
    )
    new_rows = scratch_table(top_ranked.filter("NOT is_known"), COMPACT_PARQUET_OPTIONS)
    # Materialize the rejected rows: they are a small fraction of the claims, and quarantine scans its input repeatedly.
    quarantine(
        store,
        "raw_leases",
        scratch_table(extract_rejected_rows(new_rows).drop("address")),
    )
    claim_expr = (
        "struct(lease_time, true AS is_lease, precedence, mac_key, hostname) AS claim"
    )
    claims = new_rows.filter(isnull("rejected")).selectExpr("ip_num", claim_expr)
    store.create(_CLAIMS_TABLE, claims.schema, **COMPACT_PARQUET_OPTIONS)
    store.log(_CLAIMS_TABLE, claims)
    return claims


def _load_existing_claims(
    store: Store,
    devices: DataFrame,
    history_count: int,
    records: DataFrame,
    record_count: int,
) -> DataFrame:
    """Return claims from the devices and earlier batches, including at least all that can match one of ``records``."""
    claims = device_claims(devices)
    should_prefilter = (
        history_count > _LARGE_HISTORY_RATIO * record_count
        or history_count + claims.count() > _LARGE_HISTORY_RATIO * record_count
    )
    if history_count:
        claims = claims.union(store.read(_CLAIMS_TABLE))
    return (
        scratch_table(
            _filter_candidate_claims(records, claims), COMPACT_PARQUET_OPTIONS
        )
        if should_prefilter
        else claims
    )


def _filter_candidate_claims(records: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the claims that can match a record: per IP, those within its records' time range and the latest before it."""
    time_ranges = records.groupBy("ip_num").agg(
        F.min("seen_at").alias("first"), F.max("seen_at").alias("last")
    )
    eligible = lookup_join(claims, time_ranges, "ip_num").filter(
        col("claim.lease_time") <= col("last")
    )
    grouped = eligible.groupBy("ip_num", greatest("claim.lease_time", "first"))
    return grouped.agg(F.max("claim").alias("claim")).select("ip_num", "claim")


def _find_affected_records(
    stored: DataFrame, new_claims: DataFrame
) -> DataFrame | None:
    """Return all stored versions of records a new claim may match, without shuffling them, or None if no claim is new."""
    bucket = pmod("ip_num", lit(_NUM_ADDRESS_BUCKETS))
    bucket_min_times = scratch_table(
        new_claims.groupBy(bucket.alias("group")).agg(
            F.min("claim.lease_time").alias("first")
        )
    )
    min_lease_time = bucket_min_times.agg(F.min("first")).first()[0]
    if min_lease_time is None:
        return None
    # A literal timestamp enables predicate pushdown, so the scan skips parts that contain only older records.
    recent = stored.filter(
        col("seen_at") >= timestamp_ntz_literal(min_lease_time)
    ).withColumn("group", bucket)
    return (
        recent.join(broadcast(bucket_min_times), "group")
        .filter(col("seen_at") >= col("first"))
        .select(*stored.columns)
    )


def _has_address_or_time_changed(stored: DataFrame, incoming: DataFrame) -> bool:
    """Return whether any stored record was redelivered with a different IP address or timestamp."""
    ip_and_time = struct("ip_num", "seen_at")
    joined = stored.select("record_id", ip_and_time.alias("was")).join(
        incoming, "record_id"
    )
    return not joined.filter(~col("was").eqNullSafe(ip_and_time)).isEmpty()
