"""Streaming jobs that keep their state in the registry, so that edits and retention apply to it."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from leaselens.jobs.admin import apply_admin_changes
from leaselens.jobs.cycles import collect_responses
from leaselens.jobs.export import DEFAULT_EXPORT, ExportSettings, fill_outbox
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.operators.leases import ALL_INTERFACES, filter_interface
from leaselens.sources.registry import get_key_high_water_marks
from leaselens.sources.store import Store
from leaselens.streaming.runner import Schedule, make_idempotent_handler, get_stream_id


def stream_refresh(
    registry: Store,
    outbox: Store,
    schedule: Schedule,
    *,
    lease_docs: DataFrame,
    system_docs: DataFrame,
    vendors: DataFrame,
    clock: Callable[[], datetime] = datetime.now,
    interface: str = ALL_INTERFACES,
    settings: ExportSettings = DEFAULT_EXPORT,
) -> StreamingQuery:
    """Run the polling cycle on the lease and system response streams, exporting the full mapping in every batch.

    The registry and the outbox each track their last committed batch, so a failure between the two commits
    reruns only the export. No batch is triggered without new input, so run ``export_on_timer`` alongside this job.
    """
    leases = filter_interface(lease_docs, interface).withColumn(
        "feed", lit("lease_docs")
    )
    responses = leases.unionByName(
        system_docs.withColumn("feed", lit("system_docs")), allowMissingColumns=True
    )

    def ingest_responses(batch: DataFrame) -> None:
        documents = (
            batch.filter(col("feed") == feed) for feed in ("lease_docs", "system_docs")
        )
        collect_responses(registry, *documents, vendors)

    ingest_once = make_idempotent_handler(registry, "collect", ingest_responses)
    export_once = make_idempotent_handler(
        outbox, "export", lambda _: fill_outbox(registry, outbox, clock(), settings)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_once(batch, batch_id)
        export_once(batch, batch_id)

    return schedule.start(responses, process_batch)


def stream_admin_changes(
    forms: DataFrame,
    registry: Store,
    schedule: Schedule,
    clock: Callable[[], datetime] = datetime.now,
    reach_new_rows: bool = False,
) -> StreamingQuery:
    """Apply a stream of forms to the registry exactly once. Forms must arrive in ``seq`` order.

    By default, keys in forms resolve only to rows that existed before the stream first started, so the
    result is independent of micro-batch boundaries. Set ``reach_new_rows`` if users fill in forms against
    the live registry, so that a form can also reference rows inserted by earlier batches.
    """

    def apply_forms(batch: DataFrame) -> None:
        high_water_key = f"first_marks.{get_stream_id(registry.spark)}"
        if registry.recall(high_water_key) is None:
            registry.note(
                high_water_key, get_key_high_water_marks(registry, *EDITED_TABLES)
            )
        apply_admin_changes(
            registry,
            batch,
            clock(),
            None if reach_new_rows else registry.recall(high_water_key),
        )

    return schedule.start(
        forms, make_idempotent_handler(registry, "forms", apply_forms)
    )
