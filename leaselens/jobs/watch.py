"""Run the polling cycle on a schedule, for landing folders with too many files to list on one machine.

A Structured Streaming file source keeps every file name on the driver, skips empty files, and runs no
batch while no files arrive. Instead, this job lists the folders on the executors at every trigger and
detects new files with the registry's table of ingested responses. There is no checkpoint to lose, and
the export runs even when the feed is idle.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from leaselens.distributed.scratch import scratch_scope
from leaselens.jobs.cycles import collect_responses
from leaselens.jobs.export import DEFAULT_EXPORT, ExportSettings, fill_outbox
from leaselens.operators.leases import ALL_INTERFACES
from leaselens.sources.responses import list_response_files
from leaselens.sources.store import Store, retry_on_conflict

# Minimum file age. A newer file may be partially written, and ingesting it would permanently mark it as malformed.
SETTLING_TIME = timedelta(seconds=60)


def watch_folders(
    registry: Store,
    outbox: Store,
    trigger_times: Iterable[datetime],
    *,
    lease_folder: str,
    system_folder: str,
    vendors: DataFrame,
    interface: str = ALL_INTERFACES,
    settings: ExportSettings = DEFAULT_EXPORT,
    settling_time: timedelta = SETTLING_TIME,
) -> None:
    """At every trigger, ingest the XML files that have not been ingested yet and export the full mapping.

    Each file is opened once, and scratch data is deleted at the end of each trigger. If another job
    modifies the registry concurrently, ingestion is retried against the updated registry.
    """

    def ingest() -> None:
        listings = (
            list_response_files(registry.spark, path, settling_time)
            for path in (lease_folder, system_folder)
        )
        collect_responses(registry, *listings, vendors, interface)

    for trigger_time in trigger_times:
        with scratch_scope(registry.spark):
            retry_on_conflict(ingest)
            fill_outbox(registry, outbox, trigger_time, settings)
