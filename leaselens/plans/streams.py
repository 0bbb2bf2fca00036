"""Plans that replay stored feeds through the streaming jobs and return their output tables.

Each feed is delivered in batches, and the job is stopped and restarted from its checkpoint between them.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leaselens.jobs.admin import rows_with_origin
from leaselens.jobs.intake import read_archive
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.operators.messages import message_entries
from leaselens.plans.workspace import AS_OF, create_temp_registry, trial_store
from leaselens.schemas import REGISTRY_SCHEMAS
from leaselens.sources.outbox import read_outbox
from leaselens.sources.store import Store
from leaselens.sources.tables import read_forms, read_table, read_tables
from leaselens.streaming import leases, registry, responses, traffic
from leaselens.streaming.replay import ReplayFeed, replay
from leaselens.streaming.runner import Schedule

_StreamJob = Callable[[DataFrame, Store, Schedule], StreamingQuery]


def _replay_job(
    job: _StreamJob, df: DataFrame, order_col: str, store: Store, instalments: int
) -> Store:
    replay(
        [ReplayFeed(df, order_col, instalments)],
        lambda stream, schedule: job(stream, store, schedule),
    )
    return store


def _replay_lease_entries(
    job: _StreamJob, spark: SparkSession, data_dir: str, instalments: int, *unused: str
) -> Store:
    entries = read_table(spark, data_dir, "raw_leases").drop(*unused)
    return _replay_job(job, entries, "seq", trial_store(spark), instalments)


def stream_newest_lease(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Maintain the latest lease per MAC as entries arrive and return the final table."""
    store = _replay_lease_entries(
        leases.stream_newest_lease, spark, data_dir, instalments, "polled_at"
    )
    return leases.NEWEST_LEASES.read(store)


def stream_lease_activity(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Aggregate hourly counts of entries, rejects and reservations per interface and return the final table."""
    return leases.LEASE_ACTIVITY.read(
        _replay_lease_entries(
            leases.stream_lease_activity, spark, data_dir, instalments
        )
    )


def stream_ip_holders(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Track the latest device to lease each IP address and return the final holders with their registered names."""
    store = _replay_lease_entries(
        leases.stream_ip_holders, spark, data_dir, instalments, "polled_at", "interface"
    )
    return leases.read_named_ip_holders(store, read_table(spark, data_dir, "devices"))


def stream_new_devices(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Detect MACs that appear on the network but aren't in the registry and return the final reports."""
    devices, vendors = read_tables(spark, data_dir, "devices", "mac_vendors")
    job = partial(leases.stream_new_devices, devices=devices, vendors=vendors)
    return leases.NEW_DEVICES.read(
        _replay_lease_entries(job, spark, data_dir, instalments)
    )


def stream_lease_ingest(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Ingest lease responses into a typed archive that stores each entry exactly once and return the archive."""
    documents = read_table(spark, data_dir, "lease_docs")
    archive = _replay_job(
        responses.stream_lease_ingest,
        documents,
        "doc_id",
        trial_store(spark),
        instalments,
    )
    return read_archive(archive).drop("mac_key")


def stream_firewall_status(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Maintain the latest reported status per firewall and return the final table."""
    documents = read_table(spark, data_dir, "system_docs")
    store = _replay_job(
        responses.stream_firewall_status,
        documents,
        "doc_id",
        trial_store(spark),
        instalments,
    )
    return store.read(responses.STATUS_BOARD_TABLE).drop("entry_no")


def stream_admin_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, instalments: int = 2
) -> DataFrame:
    """Apply forms as they arrive and return the final devices, groups and memberships with their origin."""
    store = create_temp_registry(spark, data_dir, *EDITED_TABLES)
    job = partial(registry.stream_admin_changes, clock=lambda: as_of)
    return rows_with_origin(
        _replay_job(job, read_forms(spark, data_dir), "seq", store, instalments)
    )


def stream_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, instalments: int = 2
) -> DataFrame:
    """Run the polling cycle on each micro-batch of responses and return the entries of the last export."""
    store = create_temp_registry(spark, data_dir, *REGISTRY_SCHEMAS)
    outbox = trial_store(spark)
    vendors = read_table(spark, data_dir, "mac_vendors")

    def start_query(
        lease_docs: DataFrame, system_docs: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        inputs = {
            "lease_docs": lease_docs,
            "system_docs": system_docs,
            "vendors": vendors,
        }
        return registry.stream_refresh(
            store, outbox, schedule, **inputs, clock=lambda: as_of
        )

    feeds = read_tables(spark, data_dir, "lease_docs", "system_docs")
    replay(
        [ReplayFeed(documents, "doc_id", instalments) for documents in feeds],
        start_query,
    )
    return message_entries(read_outbox(outbox))


def stream_traffic_attribution(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Attribute streaming traffic to its senders and return the records after correction for late-arriving leases.

    The last batch of leases arrives after all of the traffic.
    """
    store = trial_store(spark)
    device_registry = create_temp_registry(spark, data_dir, "devices")

    def start_query(
        records: DataFrame, entries: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        return traffic.stream_traffic_attribution(
            records, entries, store, schedule, device_registry
        )

    records, entries = read_tables(spark, data_dir, "traffic", "raw_leases")
    replay(
        [
            ReplayFeed(records, "record_id", instalments),
            ReplayFeed(entries, "seq", instalments + 1),
        ],
        start_query,
    )
    return traffic.read_live_traffic(store)
