"""Streaming jobs that ingest XML responses into the lease archive and the status board."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leaselens.jobs.intake import (
    quarantine_rejected,
    ingest_latest_snapshots,
    append_to_archive,
    filter_new_documents,
    split_feed,
)
from leaselens.operators.leases import sift_entries
from leaselens.operators.status import get_latest_firewall_status
from leaselens.sources.responses import deduplicate_documents
from leaselens.sources.store import Store
from leaselens.streaming.runner import Schedule, make_idempotent_handler

STATUS_BOARD_TABLE = "status_board"


def stream_lease_ingest(
    documents: DataFrame, archive: Store, schedule: Schedule
) -> StreamingQuery:
    """Append the valid entries of each lease response to the archive exactly once (see ``read_archive``)."""

    def ingest_batch(batch: DataFrame) -> None:
        entries = split_feed(
            "lease_docs",
            deduplicate_documents(filter_new_documents(archive, "lease_docs", batch)),
        )
        append_to_archive(
            archive, quarantine_rejected(archive, "lease_docs", sift_entries(entries))
        )

    return schedule.start(
        documents, make_idempotent_handler(archive, "ingest", ingest_batch)
    )


def stream_firewall_status(
    documents: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``status_board``, the most recently received snapshot per firewall, regardless of ingestion order."""

    def update_status_board(batch: DataFrame) -> None:
        snapshots = ingest_latest_snapshots(store, batch)
        if store.paths(STATUS_BOARD_TABLE):
            snapshots = snapshots.unionByName(store.read(STATUS_BOARD_TABLE))
        store.replace(STATUS_BOARD_TABLE, get_latest_firewall_status(snapshots))

    return schedule.start(
        documents, make_idempotent_handler(store, "board", update_status_board)
    )
