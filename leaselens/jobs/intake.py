"""Ingest feeds without modifying the registry tables. Invalid input goes to the quarantine of its feed."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ranges import batch_range_filter
from leaselens.distributed.scratch import materialize, scratch_table
from leaselens.functions.times import truncate_to_day
from leaselens.operators.leases import sift_entries
from leaselens.operators.rejects import extract_rejected_rows
from leaselens.operators.status import get_latest_and_rejected_snapshots
from leaselens.schemas import FEED_SCHEMAS
from leaselens.sources.quarantine import quarantine
from leaselens.sources.responses import (
    LEASE_ENTRY_LAYOUT,
    SYSTEM_INFO_LAYOUT,
    with_xml_content,
    filter_parsed_rows,
    explode_responses,
)
from leaselens.sources.store import Store

LEASE_ARCHIVE = "leases"

_FEED_SCHEMAS = {"lease_docs": LEASE_ENTRY_LAYOUT, "system_docs": SYSTEM_INFO_LAYOUT}

# The archive's partition column: the poll date.
_DAY_COLUMN = "polled_on"


def filter_new_documents(store: Store, feed: str, documents: DataFrame) -> DataFrame:
    """Return unprocessed documents, including duplicates. They count as processed once the transaction commits.

    Processed IDs are stored in a table, so they work for both batch and streaming runs and survive a lost
    checkpoint. IDs are compared before any XML is read, and the scan is then pruned to the new ones.
    """
    ledger_table = f"seen_{feed}"
    doc_ids = documents.select("doc_id").distinct()
    if store.paths(ledger_table):
        processed_ids = store.read(ledger_table).filter(
            batch_range_filter(documents, "doc_id")
        )
        doc_ids = scratch_table(doc_ids.join(processed_ids, "doc_id", "left_anti"))
        in_range = documents.filter(batch_range_filter(doc_ids, "doc_id"))
        documents = lookup_join(
            in_range, doc_ids, "doc_id", "left_semi", match_nulls=True
        )
    if not store.paths(ledger_table) or not doc_ids.dropna().isEmpty():
        store.log(ledger_table, doc_ids.dropna())
    return documents


def split_feed(feed: str, documents: DataFrame) -> DataFrame:
    """Apply ``explode_responses`` to documents from the ``lease_docs`` or ``system_docs`` feed."""
    return explode_responses(
        with_xml_content(documents).select(*FEED_SCHEMAS[feed].names),
        _FEED_SCHEMAS[feed],
    )


def extract_rows(store: Store, feed: str, documents: DataFrame) -> DataFrame:
    """Return the raw, unvalidated rows in a feed's responses. Invalid documents are quarantined."""
    exploded = scratch_table(split_feed(feed, documents))
    quarantine(store, feed, exploded.filter(isnotnull("reject_reason")))
    return filter_parsed_rows(exploded)


def quarantine_rejected(store: Store, feed: str, validated: DataFrame) -> DataFrame:
    """Quarantine the non-null ``rejected`` structs in ``validated``, and return the valid rows.

    Both come from one checkpoint, so the feed is read and parsed once. Callers aggregate the rows
    first where possible, which keeps the checkpoint small.
    """
    validated = materialize(validated)
    quarantine(store, feed, extract_rejected_rows(validated))
    return validated.filter("rejected IS NULL").drop("rejected")


def ingest_latest_snapshots(store: Store, documents: DataFrame) -> DataFrame:
    """Return each firewall's latest snapshot from system responses. Invalid documents and snapshots are quarantined."""
    return quarantine_rejected(
        store,
        "system_docs",
        get_latest_and_rejected_snapshots(split_feed("system_docs", documents)),
    )


def archive_entries(archive: Store, entries: DataFrame) -> None:
    """Overwrite the typed ``leases`` table from a history of raw entries. It is much cheaper to scan than the text.

    The entries are parsed and written once. Invalid ones go to the null-date partition and are quarantined from there.
    """
    validated = sift_entries(entries).withColumn(
        _DAY_COLUMN, when(isnull("rejected"), truncate_to_day("polled_at"))
    )
    with archive.transaction():
        archive.create(LEASE_ARCHIVE, validated.schema, partition_by=_DAY_COLUMN)
        archive.replace(LEASE_ARCHIVE, validated)
    quarantine(
        archive,
        "raw_leases",
        extract_rejected_rows(archive.read(LEASE_ARCHIVE).filter(isnull(_DAY_COLUMN))),
    )


def append_to_archive(archive: Store, leases: DataFrame) -> None:
    """Append typed leases to the ``leases`` table."""
    leases_with_date = leases.withColumn(_DAY_COLUMN, truncate_to_day("polled_at"))
    with archive.transaction():
        archive.create(LEASE_ARCHIVE, leases_with_date.schema, partition_by=_DAY_COLUMN)
        archive.log(LEASE_ARCHIVE, leases_with_date)


def read_archive(archive: Store, days: Iterable[date] | None = None) -> DataFrame:
    """Read the archived leases, optionally only those polled on ``days``. Other partitions are pruned."""
    df = archive.read(LEASE_ARCHIVE)
    if "rejected" in df.columns:
        df = df.filter(isnull("rejected"))
    if days is not None:
        df = df.filter(col(_DAY_COLUMN).isin(list(days)))
    return df.drop("rejected", _DAY_COLUMN)
