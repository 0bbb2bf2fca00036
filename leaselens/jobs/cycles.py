"""End-to-end pipelines that orchestrate the individual jobs."""

from datetime import datetime

from pyspark.sql import DataFrame

from leaselens.jobs.admin import apply_admin_changes
from leaselens.jobs.collect import collect_firewall_status, collect_new_responses
from leaselens.jobs.export import (
    DEFAULT_EXPORT,
    ExportSettings,
    export_update_messages,
    fill_outbox,
)
from leaselens.jobs.intake import filter_new_documents
from leaselens.jobs.maintenance import retention_sweep
from leaselens.operators.leases import ALL_INTERFACES
from leaselens.operators.retention import DEFAULT_RETENTION, RetentionPolicy
from leaselens.session import run_concurrently
from leaselens.sources.store import Store


def collect_responses(
    registry: Store,
    lease_docs: DataFrame,
    system_docs: DataFrame,
    vendors: DataFrame,
    interface: str = ALL_INTERFACES,
) -> None:
    """Ingest unprocessed lease and system responses, and commit both as one version.

    No table is written when there are no new documents, so an idle feed doesn't grow the registry.
    """
    with registry.step():
        run_concurrently(
            registry.spark,
            lambda: collect_new_responses(registry, lease_docs, vendors, interface),
            lambda: collect_firewall_status(
                registry, filter_new_documents(registry, "system_docs", system_docs)
            ),
        )


def refresh(
    registry: Store,
    outbox: Store,
    as_of: datetime,
    *,
    lease_docs: DataFrame,
    system_docs: DataFrame,
    vendors: DataFrame,
    interface: str = ALL_INTERFACES,
    settings: ExportSettings = DEFAULT_EXPORT,
) -> None:
    """Run one polling cycle: ingest responses, commit the registry, then fill the outbox from the committed state."""
    collect_responses(registry, lease_docs, system_docs, vendors, interface)
    fill_outbox(registry, outbox, as_of, settings)


def nightly_cycle(
    registry: Store,
    export_folder: Store,
    as_of: datetime,
    *,
    forms: DataFrame,
    lease_docs: DataFrame,
    vendors: DataFrame,
    interface: str = ALL_INTERFACES,
    retention: RetentionPolicy = DEFAULT_RETENTION,
    settings: ExportSettings = DEFAULT_EXPORT,
) -> list[str]:
    """Run the forms, leases, retention and export jobs in order, each on the registry state left by the previous one.

    A run is identified by its ``as_of``. Each job is committed together with its completion marker, so a
    rerun with the same ``as_of`` resumes at the first unfinished job. Returns the names of the jobs it ran.
    """
    jobs = {
        "forms": lambda: apply_admin_changes(registry, forms, as_of),
        "leases": lambda: collect_new_responses(
            registry, lease_docs, vendors, interface
        ),
        "retention": lambda: retention_sweep(registry, as_of, retention),
        "export": lambda: export_update_messages(
            registry, export_folder, as_of, settings
        ),
    }
    run_id = as_of.isoformat()
    pending_jobs = [
        name for name in jobs if registry.recall(f"nightly.{name}") != run_id
    ]
    for name in pending_jobs:
        with registry.step():
            jobs[name]()
            registry.note(f"nightly.{name}", run_id)
    return pending_jobs
