"""Ingest firewall lease and status responses into the registry.

Both upserts select one record per key, so duplicate documents can't change the result. Documents are
not deduplicated first, which avoids shuffling the XML.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from leaselens.distributed.ranges import compute_range_boundaries, range_conditions
from leaselens.distributed.scratch import materialize
from leaselens.jobs import intake
from leaselens.operators.leases import (
    ALL_INTERFACES,
    DOCUMENT_ORDER,
    SEQ_ORDER,
    filter_interface,
    is_changed,
    aggregate_leases_by_mac,
    join_latest_leases,
    merge_matched,
    apply_lease_renewals,
    sift_entries,
)
from leaselens.operators.status import (
    get_last_arrivals,
    merge_status,
    filter_new_snapshots,
)
from leaselens.operators.vendors import needs_vendor_lookup, enrich_vendors
from leaselens.session import run_concurrently
from leaselens.sources.device_buckets import (
    read_devices_for_mac_join,
    hint_hash_join_if_small,
    upsert_devices,
)
from leaselens.sources.registry import create_registry, get_free_keys, save_registry
from leaselens.sources.store import Store

# Tracks the source snapshot of each firewall's stored status: serial, doc_id and entry_no.
_STATUS_ARRIVALS = "status_arrivals"


def _upsert_devices(
    registry: Store,
    feed: str,
    entries: DataFrame,
    order_cols: Sequence[str],
    vendors: DataFrame | None,
) -> None:
    """Upsert changed devices, if any. Only the latest lease per MAC and the changes are shuffled and checkpointed."""
    with registry.step():
        latest_leases, stored_count, free_keys = run_concurrently(
            registry.spark,
            lambda: intake.quarantine_rejected(
                registry,
                feed,
                aggregate_leases_by_mac(sift_entries(entries), order_cols),
            ),
            registry.read("devices").count,
            lambda: get_free_keys(registry, "devices")["devices"],
        )
        needs_upsert = (
            is_changed() if vendors is None else is_changed() | needs_vendor_lookup()
        )
        lease_count = latest_leases.count()
        matched = join_latest_leases(
            read_devices_for_mac_join(registry, lease_count),
            hint_hash_join_if_small(registry, latest_leases, lease_count),
        )
        pending = materialize(matched.filter(needs_upsert))
        upsert_count, insert_count = pending.agg(
            count("*"), count_if(isnull("uid"))
        ).first()
        if upsert_count:
            changes = (
                merge_matched(pending, free_keys)
                if insert_count
                else apply_lease_renewals(pending)
            )
            changes = changes if vendors is None else enrich_vendors(changes, vendors)
            upsert_devices(registry, changes, upsert_count, stored_count + insert_count)


def collect_leases(
    registry: Store,
    documents: DataFrame,
    vendors: DataFrame,
    interface: str = ALL_INTERFACES,
) -> None:
    """Upsert devices from the lease responses of one or all interfaces, and enrich them with vendors."""
    entries = intake.split_feed("lease_docs", filter_interface(documents, interface))
    _upsert_devices(registry, "lease_docs", entries, DOCUMENT_ORDER, vendors)


def collect_new_responses(
    registry: Store,
    landed_docs: DataFrame,
    vendors: DataFrame,
    interface: str = ALL_INTERFACES,
) -> None:
    """Run ``collect_leases`` on unprocessed documents, and mark them as processed in the same transaction.

    Even if the landing zone retains every document, none is parsed twice or restores a deleted device.
    """
    with registry.transaction():
        documents = intake.filter_new_documents(
            registry, "lease_docs", filter_interface(landed_docs, interface)
        )
        collect_leases(registry, documents, vendors)


def collect_firewall_status(registry: Store, documents: DataFrame) -> None:
    """Upsert each firewall's status from system responses. A late-arriving response never overwrites a newer one."""
    with registry.transaction():
        snapshots = intake.ingest_latest_snapshots(registry, documents)
        if snapshots.isEmpty():
            return
        free_keys = get_free_keys(registry, "firewall_status")["firewall_status"]
        last_arrivals = (
            registry.read(_STATUS_ARRIVALS)
            if registry.paths(_STATUS_ARRIVALS)
            else snapshots.limit(0)
        )
        merged = merge_status(
            registry.read("firewall_status"),
            filter_new_snapshots(snapshots, last_arrivals),
            free_keys,
        )
        registry.replace("firewall_status", merged)
        registry.replace(_STATUS_ARRIVALS, get_last_arrivals(snapshots, last_arrivals))


def merge_history(
    registry: Store, entries: DataFrame, vendors: DataFrame | None = None
) -> None:
    """Upsert devices from a table of raw lease entries, and enrich them with ``vendors`` if given."""
    _upsert_devices(registry, "raw_leases", entries, SEQ_ORDER, vendors)


def fill_vendors(registry: Store, vendors: DataFrame) -> None:
    """Look up the vendor of every collected device that is missing one."""
    with registry.transaction():
        save_registry(
            registry, {"devices": enrich_vendors(registry.read("devices"), vendors)}
        )


def backfill_registry(
    registry: Store,
    entries: DataFrame,
    vendors: DataFrame,
    num_batches: int,
    stop_after: int | None = None,
) -> int:
    """Rebuild a registry from the full lease archive, in batches of consecutive ``seq`` ranges.

    The ranges are fixed on the first run, and each batch is committed together with the progress, so a
    later run resumes at the first unfinished one. ``stop_after`` limits the number of batches in this
    run, to fit a maintenance window. Returns the number of remaining batches.
    """
    with registry.transaction():
        create_registry(registry)
        if registry.recall("backfill.cuts") is None:
            registry.note(
                "backfill.cuts", compute_range_boundaries(entries, "seq", num_batches)
            )
    range_filters = range_conditions("seq", registry.recall("backfill.cuts"))
    pending_batches = range(registry.recall("backfill.done", 0), len(range_filters))
    for index in pending_batches[:stop_after]:
        with registry.step():
            merge_history(registry, entries.filter(range_filters[index]), vendors)
            registry.note("backfill.done", index + 1)
    return len(range_filters) - registry.recall("backfill.done", 0)
