"""CLI command handlers. Each function's name becomes the command name, and its docstring the help text."""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from inspect import signature
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame

from leaselens.cli.options import Invocation
from leaselens.jobs import (
    admin,
    collect,
    cycles,
    export,
    intake,
    learning,
    maintenance,
    migration,
    setup,
    traffic,
)
from leaselens.jobs.browse import browse as browse_registry
from leaselens.jobs.compaction import COMPACT_LEASES, compact_leases
from leaselens.jobs.installation_edits import import_installation_edits
from leaselens.jobs.installation_sync import sync_installation
from leaselens.jobs.provisioning import provision_installation
from leaselens.jobs.watch import watch_folders
from leaselens.operators.leases import accepted_leases
from leaselens.plans.catalog import all_plans
from leaselens.schemas import REGISTRY_SCHEMAS
from leaselens.sources.database import get_configured_database
from leaselens.sources.outbox import read_latest_export
from leaselens.sources.registry import describe_registry, load_registry
from leaselens.sources.tables import read_forms, read_table
from leaselens.streaming import leases as lease_streams
from leaselens.streaming import registry as registry_streams
from leaselens.streaming import responses as response_streams
from leaselens.streaming import traffic as traffic_streams

_CommandHandler = Callable[[Invocation], None]


class Command(NamedTuple):
    """A command's handler (``run``) and the ``options`` it accepts."""

    run: _CommandHandler
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}

_LEASE_OPTIONS = ("--lease-docs", "--xml-files", "--mac-vendors", "--interface")
_FOLDER_OPTIONS = ("--lease-docs", "--system-docs", "--settle")
_EXPORT_OPTIONS = ("--as-of", "--per-ip", "--max-logins")
_RETENTION_OPTIONS = ("--months", "--named-months", "--purge-named")
_STREAM_OPTIONS = ("--checkpoint", "--interval", "--max-files", "--keep-versions")
_TIMER_OPTIONS = (
    "--every",
    "--stop-after",
    "--keep-versions",
    "--per-ip",
    "--max-logins",
)

# Custom readers for tables whose stored rows need post-processing on read.
_READERS = {
    **{
        table.name: table.read
        for table in (*lease_streams.LIVE_TABLES.values(), COMPACT_LEASES)
    },
    intake.LEASE_ARCHIVE: intake.read_archive,
    traffic_streams.LIVE_TRAFFIC.name: traffic_streams.read_live_traffic,
}


def _register_command(*options: str) -> Callable[[_CommandHandler], _CommandHandler]:
    def register(handler: _CommandHandler) -> _CommandHandler:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(handler, options)
        return handler

    return register


def _write_or_show(call: Invocation, df: DataFrame) -> None:
    if call.options.output:
        df.write.parquet(call.options.output)
    else:
        df.show(truncate=60)


def _schedule_ticks(call: Invocation) -> Iterator[datetime]:
    return islice(
        export.clock_ticks(timedelta(seconds=call.options.every)),
        call.options.stop_after,
    )


@_register_command("--registry", "--load-from")
def setup_registry(call: Invocation) -> None:
    """Create any missing registry tables and optionally load existing data."""
    source_dir = call.options.load_from
    registry = call.store("registry")
    setup.setup_registry(
        registry,
        {
            name: read_table(call.spark, source_dir, name)
            for name in REGISTRY_SCHEMAS
            if source_dir
        },
    )
    describe_registry(registry).show()


@_register_command("--registry", "--overwrite")
def to_database(call: Invocation) -> None:
    """Copy the registry to the database configured by the spark.leaselens.jdbc.* settings."""
    setup.copy_to_database(
        call.store("registry"),
        get_configured_database(call.spark),
        call.options.overwrite,
    )


@_register_command("--registry")
def from_database(call: Invocation) -> None:
    """Overwrite the registry from the database configured by the spark.leaselens.jdbc.* settings."""
    setup.copy_from_database(
        call.store("registry"), get_configured_database(call.spark)
    )


@_register_command("--registry", "--dumps")
def import_installation(call: Invocation) -> None:
    """Initialize a registry from the four tables of an existing single-server installation."""
    migration.import_installation(call.store("registry"), call.installation())
    describe_registry(call.store("registry")).show()


@_register_command("--registry", "--dumps")
def take_edits(call: Invocation) -> None:
    """Import user edits made in an installation since the last import or write-back."""
    import_installation_edits(call.store("registry"), call.installation())


@_register_command("--registry", "--dumps", "--overwrite", "--take-edits")
def write_back(call: Invocation) -> None:
    """Write the registry to an existing installation in its native schema. Incompatible rows are quarantined."""
    if call.options.take_edits:
        take_edits(call)
    report = migration.write_back(
        call.store("registry"), call.installation(), call.options.overwrite
    )
    report.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()


@_register_command("--registry", "--dumps", "--store", "--follow")
def provision(call: Invocation) -> None:
    """Provision a new installation with 32-bit keys, saving the key mapping and excluded rows to the store."""
    report = provision_installation(
        call.store("registry"), call.installation(), call.store(), call.options.follow
    )
    report.groupBy("table_name", "status", "next_uid").count().orderBy(
        "table_name", "status"
    ).show()


@_register_command("--registry", "--dumps")
def sync(call: Invocation) -> None:
    """Import an installation's edits and write registry changes back to it, using the installation's own keys."""
    report = sync_installation(call.store("registry"), call.installation())
    report.groupBy("table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()


@_register_command("listing", "--registry", "--group", "--as-of", "--output")
def browse(call: Invocation) -> None:
    """List the registry's devices or groups, or one group's members or candidates."""
    listing_df = browse_registry(
        call.store("registry"), call.as_of(), [call.options.listing], call.options.group
    )
    _write_or_show(call, listing_df.drop("listing").orderBy("position"))


@_register_command("--registry", *_LEASE_OPTIONS)
def collect_leases(call: Invocation) -> None:
    """Upsert devices from unprocessed lease responses and enrich them with vendors."""
    lease_docs = call.feed("lease_docs")
    vendors = call.feed("mac_vendors")
    collect.collect_new_responses(
        call.store("registry"), lease_docs, vendors, call.options.interface
    )


@_register_command("--registry", "--system-docs", "--xml-files")
def collect_status(call: Invocation) -> None:
    """Upsert the status of each firewall from landed system responses."""
    collect.collect_firewall_status(call.store("registry"), call.feed("system_docs"))


@_register_command("--registry", "--raw-leases", "--mac-vendors")
def merge_history(call: Invocation) -> None:
    """Upsert devices from a table of lease entries and enrich them with vendors."""
    collect.merge_history(
        call.store("registry"), call.feed("raw_leases"), call.feed("mac_vendors")
    )


@_register_command(
    "--registry", "--raw-leases", "--mac-vendors", "--instalments", "--stop-after"
)
def backfill(call: Invocation) -> None:
    """Rebuild a lost registry from the lease archive, resuming where the previous run stopped."""
    inputs = call.store("registry"), call.feed("raw_leases"), call.feed("mac_vendors")
    remaining_ranges = collect.backfill_registry(
        *inputs, call.options.instalments, call.options.stop_after
    )
    print(f"{remaining_ranges} ranges left")


@_register_command("--registry", "--forms", "--action", "--as-of")
def apply_forms(call: Invocation) -> None:
    """Apply pending admin forms to the registry."""
    registry = call.store("registry")
    forms = read_forms(call.spark, call.options.forms)
    if call.options.action:
        admin.apply_bulk_change(registry, forms, call.options.action, call.as_of())
    else:
        admin.apply_admin_changes(registry, forms, call.as_of())


@_register_command("--registry", "--as-of", *_RETENTION_OPTIONS)
def sweep(call: Invocation) -> None:
    """Delete stale devices and their memberships."""
    maintenance.retention_sweep(call.store("registry"), call.as_of(), call.retention())


@_register_command("--registry", "--export", *_EXPORT_OPTIONS)
def export_messages(call: Invocation) -> None:
    """Write the current logins and rosters as XML update messages."""
    export.export_update_messages(
        call.store("registry"),
        call.store("export"),
        call.as_of(),
        call.export_settings(),
    )


@_register_command("--registry", "--outbox", *_EXPORT_OPTIONS)
def fill_outbox(call: Invocation) -> None:
    """Write update messages and their URL-encoded payloads to the outbox, ready to send."""
    export.fill_outbox(
        call.store("registry"),
        call.store("outbox"),
        call.as_of(),
        call.export_settings(),
    )


@_register_command("--registry", "--outbox", "--keep-ticks", *_TIMER_OPTIONS)
def export_on_timer(call: Invocation) -> None:
    """Append the full mapping to the timed outbox at a fixed interval, even if no new data has arrived."""
    stores = call.store("registry"), call.store("outbox")
    export.export_on_timer(
        *stores, _schedule_ticks(call), call.export_settings(), call.options.keep_ticks
    )


@_register_command("--outbox", "--output")
def latest_export(call: Invocation) -> None:
    """Show or save the messages from the timed outbox's latest tick."""
    _write_or_show(call, read_latest_export(call.store("outbox")))


@_register_command(
    "--registry", "--outbox", "--system-docs", *_LEASE_OPTIONS, *_EXPORT_OPTIONS
)
def refresh(call: Invocation) -> None:
    """Run one polling cycle: collect leases and status, then populate the outbox."""
    cycles.refresh(
        call.store("registry"),
        call.store("outbox"),
        call.as_of(),
        lease_docs=call.feed("lease_docs"),
        system_docs=call.feed("system_docs"),
        vendors=call.feed("mac_vendors"),
        interface=call.options.interface,
        settings=call.export_settings(),
    )


@_register_command(
    "--registry",
    "--outbox",
    *_FOLDER_OPTIONS,
    "--mac-vendors",
    "--interface",
    *_TIMER_OPTIONS,
)
def watch(call: Invocation) -> None:
    """Run the polling cycle at a fixed interval on folders of XML files, listing and reading them on executors."""
    watch_folders(
        call.store("registry"),
        call.store("outbox"),
        _schedule_ticks(call),
        lease_folder=call.options.lease_docs,
        system_folder=call.options.system_docs,
        vendors=call.feed("mac_vendors"),
        interface=call.options.interface,
        settings=call.export_settings(),
        settling_time=timedelta(seconds=call.options.settle),
    )


@_register_command(
    "--registry",
    "--export",
    "--forms",
    *_LEASE_OPTIONS,
    *_RETENTION_OPTIONS,
    *_EXPORT_OPTIONS,
)
def nightly(call: Invocation) -> None:
    """Apply forms, collect leases, delete stale devices and export. Reuse --as-of to resume an interrupted run."""
    completed_jobs = cycles.nightly_cycle(
        call.store("registry"),
        call.store("export"),
        call.as_of(),
        forms=read_forms(call.spark, call.options.forms),
        lease_docs=call.feed("lease_docs"),
        vendors=call.feed("mac_vendors"),
        interface=call.options.interface,
        retention=call.retention(),
        settings=call.export_settings(),
    )
    print(f"jobs run: {', '.join(completed_jobs) or 'none'}")


@_register_command(
    "--registry",
    "--outbox",
    "--system-docs",
    *_LEASE_OPTIONS,
    *_EXPORT_OPTIONS,
    *_STREAM_OPTIONS,
)
def stream_refresh(call: Invocation) -> None:
    """Run the polling cycle on newly landed responses, at an interval or until caught up."""
    registry_streams.stream_refresh(
        call.store("registry"),
        call.store("outbox"),
        call.schedule(),
        lease_docs=call.stream("lease_docs"),
        system_docs=call.stream("system_docs"),
        vendors=call.feed("mac_vendors"),
        clock=call.as_of,
        interface=call.options.interface,
        settings=call.export_settings(),
    ).awaitTermination()


@_register_command(
    "--registry", "--form-landing", "--reach-new-rows", "--as-of", *_STREAM_OPTIONS
)
def stream_forms(call: Invocation) -> None:
    """Apply incoming forms to the registry exactly once."""
    inputs = call.form_stream(), call.store("registry"), call.schedule()
    registry_streams.stream_admin_changes(
        *inputs, call.as_of, call.options.reach_new_rows
    ).awaitTermination()


@_register_command("--store", "--lease-docs", "--xml-files", *_STREAM_OPTIONS)
def stream_ingest(call: Invocation) -> None:
    """Ingest incoming lease responses into a typed, deduplicated archive."""
    response_streams.stream_lease_ingest(
        call.stream("lease_docs"), call.store(), call.schedule()
    ).awaitTermination()


@_register_command("--store", "--system-docs", "--xml-files", *_STREAM_OPTIONS)
def stream_status(call: Invocation) -> None:
    """Maintain a table of the latest reported status of each firewall."""
    system_docs = call.stream("system_docs")
    response_streams.stream_firewall_status(
        system_docs, call.store(), call.schedule()
    ).awaitTermination()


@_register_command("--store", "--raw-leases", *_STREAM_OPTIONS)
def stream_newest(call: Invocation) -> None:
    """Maintain the latest lease for each MAC."""
    lease_streams.stream_newest_lease(
        call.stream("raw_leases"), call.store(), call.schedule()
    ).awaitTermination()


@_register_command("--store", "--raw-leases", *_STREAM_OPTIONS)
def stream_holders(call: Invocation) -> None:
    """Maintain the latest lease for each IP address."""
    lease_streams.stream_ip_holders(
        call.stream("raw_leases"), call.store(), call.schedule()
    ).awaitTermination()


@_register_command("--store", "--raw-leases", *_STREAM_OPTIONS)
def stream_activity(call: Invocation) -> None:
    """Maintain hourly counts of entries, rejects and reservations for each interface."""
    lease_streams.stream_lease_activity(
        call.stream("raw_leases"), call.store(), call.schedule()
    ).awaitTermination()


@_register_command(
    "--store", "--raw-leases", "--registry", "--mac-vendors", *_STREAM_OPTIONS
)
def stream_new_devices(call: Invocation) -> None:
    """Report each MAC that was not in the registry when the stream started."""
    inputs = call.stream("raw_leases"), call.store(), call.schedule()
    devices = call.store("registry").read("devices")
    lease_streams.stream_new_devices(
        *inputs, devices, call.feed("mac_vendors")
    ).awaitTermination()


@_register_command(
    "--store", "--registry", "--traffic", "--raw-leases", *_STREAM_OPTIONS
)
def stream_traffic(call: Invocation) -> None:
    """Attribute incoming traffic records to their senders, and correct them when leases arrive late."""
    inputs = (
        call.stream("traffic"),
        call.stream("raw_leases"),
        call.store(),
        call.schedule(),
    )
    traffic_streams.stream_traffic_attribution(
        *inputs, call.store("registry")
    ).awaitTermination()


@_register_command("--store", "--raw-leases")
def archive(call: Invocation) -> None:
    """Save lease entries as a typed table and derive the holder history of each address from it."""
    store = call.store()
    intake.archive_entries(store, call.feed("raw_leases"))
    maintenance.write_holder_history(store, intake.read_archive(store))


@_register_command("--store", "--raw-leases", "--instalments", "--stop-after")
def compact_archive(call: Invocation) -> None:
    """Merge unprocessed lease entries into a compacted archive with one row per lease."""
    entry_count = compact_leases(
        call.store(),
        call.feed("raw_leases"),
        call.options.instalments,
        call.options.stop_after,
    )
    print(f"{entry_count} entries taken")


@_register_command("--store", "--registry", "--traffic", "--raw-leases")
def attribute_traffic(call: Invocation) -> None:
    """Attribute each traffic record to a device and user, and save the results with daily user and group usage."""
    store = call.store()
    registry = call.store("registry")
    traffic.write_attributed_traffic(
        store, registry, call.feed("traffic"), call.feed("raw_leases")
    )
    traffic.write_usage_report(store, registry, store.read(traffic.ATTRIBUTED_TRAFFIC))


@_register_command(
    "--store", "--registry", "--traffic", "--raw-leases", "--as-of", "--days"
)
def withdrawn_reservations(call: Invocation) -> None:
    """Save the stored reservations that the firewall no longer reports, with later usage of their addresses."""
    inputs = (
        call.store(),
        call.store("registry"),
        accepted_leases(call.feed("raw_leases")),
        call.feed("traffic"),
    )
    maintenance.write_withdrawn_reservations(*inputs, call.as_of(), call.options.days)


@_register_command("--store", "--registry", "--raw-leases", "--hide-every")
def learn(call: Invocation) -> None:
    """Train and save the models for vendors, behaviour classes, group suggestions and anomalous devices."""
    store = call.store()
    leases = accepted_leases(call.feed("raw_leases"))
    devices, groups, memberships, _ = load_registry(call.store("registry")).values()
    learning.learn_vendors(store, devices)
    learning.learn_behaviour_classes(store, leases)
    learning.learn_group_suggestions(
        store, devices, groups, memberships, call.options.hide_every
    )
    learning.learn_unusual_devices(store, leases, devices)


@_register_command()
def list_plans(_: Invocation) -> None:
    """List the predefined queries."""
    for name, plan_fn in all_plans().items():
        print(f"{name}: {plan_fn.__doc__.splitlines()[0]}")


@_register_command("name", "--data-dir", "--as-of", "--output")
def plan(call: Invocation) -> None:
    """Run a predefined read-only query on a folder of tables."""
    plan_fn = all_plans()[call.options.name]
    plan_kwargs = (
        {"as_of": call.as_of()} if "as_of" in signature(plan_fn).parameters else {}
    )
    _write_or_show(call, plan_fn(call.spark, call.options.data_dir, **plan_kwargs))


@_register_command("table", "--store", "--output")
def show(call: Invocation) -> None:
    """Show or save a table from a registry, outbox or other store, including quarantine tables."""
    store = call.store()
    table_name = call.options.table
    if table_name is None:
        print("\n".join(store.tables()))
    else:
        _write_or_show(
            call,
            (
                _READERS[table_name](store)
                if table_name in _READERS
                else store.read(table_name)
            ),
        )


@_register_command("--store")
def list_unused(call: Invocation) -> None:
    """List the folders of older versions, which can be removed while no job is running."""
    print("\n".join(call.store().unused_folders()))
