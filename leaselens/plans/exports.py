"""Plans that produce update messages. Most read the written messages back and return their entries."""

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from leaselens.jobs import admin, cycles, export
from leaselens.operators.leases import ALL_INTERFACES
from leaselens.operators.messages import message_entries
from leaselens.plans.workspace import AS_OF, create_temp_registry, trial_store
from leaselens.schemas import REGISTRY_SCHEMAS
from leaselens.sources.outbox import (
    read_latest_export,
    read_outbox,
    read_timed_outbox,
    read_xml_messages,
)
from leaselens.sources.store import Store
from leaselens.sources.tables import read_forms, read_table

_REGISTRY_TABLES = ("devices", "device_groups", "memberships")


def export_update_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the current logins and group rosters as XML messages and return their entries."""
    output_store = trial_store(spark)
    export.export_update_messages(
        create_temp_registry(spark, data_dir, *_REGISTRY_TABLES), output_store, as_of
    )
    return message_entries(read_xml_messages(output_store))


def build_update_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the XML messages an export would write, each with a bounded batch of logins or one complete group."""
    return export.build_current_messages(
        create_temp_registry(spark, data_dir, *_REGISTRY_TABLES), as_of
    )


def write_outbox(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write one outbox message per /24 subnet and one per group, and return them with their encoded payloads."""
    registry = create_temp_registry(spark, data_dir, *_REGISTRY_TABLES)
    outbox = trial_store(spark)
    export.fill_outbox(registry, outbox, as_of, export.ExportSettings(max_logins=None))
    return read_outbox(outbox)


def export_on_timer(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export at three simulated timer ticks starting at ``as_of`` and return each tick's message entries.

    The forms are applied after the first tick. The job restarts after the second tick and receives it again.
    """
    registry = create_temp_registry(spark, data_dir, *_REGISTRY_TABLES)
    outbox = trial_store(spark)
    first_tick, second_tick, third_tick = (
        as_of + i * export.EXPORT_INTERVAL for i in range(3)
    )

    def ticks_before_restart() -> Iterator[datetime]:
        yield first_tick
        admin.apply_admin_changes(registry, read_forms(spark, data_dir), as_of)
        yield second_tick

    for ticks in (ticks_before_restart(), [second_tick, third_tick]):
        export.export_on_timer(
            Store(spark, registry.location), Store(spark, outbox.location), ticks
        )
    return message_entries(read_timed_outbox(outbox), "tick")


def latest_timed_export(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export a day before ``as_of`` and at ``as_of``, and return the entries a sender reads from the latest partition."""
    registry = create_temp_registry(spark, data_dir, *_REGISTRY_TABLES)
    outbox = trial_store(spark)
    export.export_on_timer(registry, outbox, [as_of - timedelta(days=1), as_of])
    return message_entries(read_latest_export(outbox))


def refresh_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    interface: str = ALL_INTERFACES,
) -> DataFrame:
    """Collect leases and firewall status, save the registry, write the outbox and return its message entries."""
    outbox = trial_store(spark)
    cycles.refresh(
        create_temp_registry(spark, data_dir, *REGISTRY_SCHEMAS),
        outbox,
        as_of,
        lease_docs=read_table(spark, data_dir, "lease_docs"),
        system_docs=read_table(spark, data_dir, "system_docs"),
        vendors=read_table(spark, data_dir, "mac_vendors"),
        interface=interface,
    )
    return message_entries(read_outbox(outbox))


def nightly_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply the forms, collect leases, purge stale devices, run the export and return the message entries."""
    output_store = trial_store(spark)
    cycles.nightly_cycle(
        create_temp_registry(spark, data_dir, *_REGISTRY_TABLES),
        output_store,
        as_of,
        forms=read_forms(spark, data_dir),
        lease_docs=read_table(spark, data_dir, "lease_docs"),
        vendors=read_table(spark, data_dir, "mac_vendors"),
    )
    return message_entries(read_xml_messages(output_store))
