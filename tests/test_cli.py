"""End-to-end tests for every CLI command."""

import shutil

import pytest

from leaselens.cli import main
from leaselens.operators.messages import message_entries
from leaselens.sources.database import SETTINGS_PREFIX, embedded_database
from leaselens.sources.outbox import read_outbox, read_timed_outbox, read_xml_messages
from leaselens.sources.store import Store
from leaselens.sources.tables import read_forms
from tests.helpers import AS_OF, entry, settings, values, write_tables

LEASE_XML = "<entry><ip>10.0.0.5</ip><mac>02:00:0a:00:00:01</mac><hostname>printer</hostname></entry>"
SYSTEM_XML = "<system><hostname>gate</hostname><serial>007</serial></system>"
TABLES = {
    "devices": [
        {
            "uid": 1,
            "mac": "old",
            "hostname": "old",
            "ip_num": 9,
            "lease_time": AS_OF.replace(year=2020),
        }
    ],
    "mac_vendors": [{"prefix": "02:00:0a", "vendor": "Acme"}],
    "raw_leases": [entry(1, "02:00:0b:00:00:02", "10.0.0.6", AS_OF, "laptop")],
    "group_changes": [{"seq": 1, "action": "add_group", "group_name": "lab"}],
    "traffic": [{"record_id": 1, "seen_at": AS_OF, "src_ip": "10.0.0.6", "bytes": 5}],
}

REGISTRY_ARGS = "--registry @/registry"
VENDOR_ARGS = "--mac-vendors @/mac_vendors.parquet"
LEASE_ARGS = f"--lease-docs @/leases --xml-files {VENDOR_ARGS}"
AS_OF_ARGS = "--as-of 2024-01-31"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout.

    In the command, @ expands to a temporary directory containing the input data and a registry.
    """
    write_tables(tmp_path, TABLES)
    for folder, xml in (("leases", LEASE_XML), ("systems", SYSTEM_XML)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "1.xml").write_text(xml)

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()], spark)
        return capsys.readouterr().out

    run_command(f"setup-registry {REGISTRY_ARGS} --load-from @")
    return run_command


@pytest.fixture
def opened(spark, tmp_path):
    return lambda name: Store(spark, tmp_path / name)


def names(messages):
    return sorted(
        row.name or row.group_name for row in message_entries(messages).collect()
    )


def test_individual_job_commands(run, opened):
    run(f"collect-leases {REGISTRY_ARGS} {LEASE_ARGS}")
    run(f"collect-status {REGISTRY_ARGS} --system-docs @/systems --xml-files")
    run(
        f"merge-history {REGISTRY_ARGS} --raw-leases @/raw_leases.parquet {VENDOR_ARGS}"
    )
    run(f"apply-forms {REGISTRY_ARGS} --forms @ --action add_group")
    run(f"sweep {REGISTRY_ARGS} {AS_OF_ARGS} --months 2")
    run(f"export-messages {REGISTRY_ARGS} --export @/export {AS_OF_ARGS} --per-ip")
    run(f"fill-outbox {REGISTRY_ARGS} --outbox @/outbox {AS_OF_ARGS} --max-logins 0")

    assert sorted(values(opened("registry").read("devices"), "vendor")) == [
        "Acme",
        "Unknown",
    ]
    assert names(read_xml_messages(opened("export"))) == ["lab", "laptop", "printer"]
    assert sorted(values(read_outbox(opened("outbox")), "chunk")) == ["10.0.0.0", "lab"]
    assert "007" in run("show firewall_status --store @/registry")
    assert "quarantine_forms" in run("show --store @/registry")
    assert "/devices/write=00000001-" in run("list-unused --store @/registry")


@pytest.mark.parametrize(
    "command", ["refresh", "stream-refresh --checkpoint @/checkpoint --max-files 5"]
)
def test_polling_cycle(run, opened, command):
    run(
        f"{command} {REGISTRY_ARGS} --outbox @/outbox --system-docs @/systems {LEASE_ARGS}"
    )
    assert names(read_outbox(opened("outbox"))) == ["printer"]


def test_nightly_skips_completed_jobs_on_rerun(run, opened):
    command = (
        f"nightly {REGISTRY_ARGS} --export @/export --forms @ {LEASE_ARGS} {AS_OF_ARGS}"
    )
    assert [run(command), run(command)] == [
        "jobs run: forms, leases, retention, export\n",
        "jobs run: none\n",
    ]
    assert names(read_xml_messages(opened("export"))) == ["lab", "printer"]


def test_streaming_commands(spark, run, opened, tmp_path):
    (tmp_path / "entries").mkdir()
    shutil.copy(tmp_path / "raw_leases.parquet", tmp_path / "entries")
    for name, command in {
        "leases": "stream-ingest --lease-docs @/leases --xml-files",
        "status_board": "stream-status --system-docs @/systems --xml-files",
        "newest_leases": "stream-newest --raw-leases @/entries",
        "ip_holders": "stream-holders --raw-leases @/entries",
        "lease_activity": "stream-activity --raw-leases @/entries",
        "new_devices": f"stream-new-devices --raw-leases @/entries {REGISTRY_ARGS} {VENDOR_ARGS}",
    }.items():
        run(f"{command} --store @/live --checkpoint @/checkpoints/{name}")
        run(f"show {name} --store @/live --output @/copies/{name}")
        assert spark.read.parquet(f"{tmp_path}/copies/{name}").count() == 1

    read_forms(spark, str(tmp_path)).write.parquet(f"{tmp_path}/forms")
    run(
        f"stream-forms {REGISTRY_ARGS} --form-landing @/forms --checkpoint @/checkpoints/forms"
    )
    assert values(opened("registry").read("device_groups"), "group_name") == ["lab"]


def test_lease_history_commands(run, opened):
    history = "--raw-leases @/raw_leases.parquet"
    assert (
        run(
            f"backfill --registry @/new {history} {VENDOR_ARGS} --instalments 2 --stop-after 1"
        )
        == "1 ranges left\n"
    )
    run(f"archive --store @/results {history}")
    run(f"learn --store @/results {REGISTRY_ARGS} {history}")
    assert values(opened("results").read("ip_holder_history"), "hostname") == ["laptop"]
    assert values(opened("results").read("unusual_devices"), "rank") == [1]


def test_database_commands(spark, run, opened):
    with embedded_database(spark) as database, settings(
        spark, {f"{SETTINGS_PREFIX}url": database.url}
    ):
        run(f"to-database {REGISTRY_ARGS}")
        run("from-database --registry @/copy")
    assert values(opened("copy").read("devices"), "mac") == ["old"]


def test_installation_commands(run, opened):
    assert "insert" in run(f"write-back {REGISTRY_ARGS} --dumps @ --overwrite")
    run("import-installation --registry @/copy --dumps @")
    assert values(opened("copy").read("devices"), "mac") == ["old"]
    assert "keep" in run(
        f"write-back {REGISTRY_ARGS} --dumps @ --overwrite --take-edits"
    )
    assert "written" in run(
        f"provision {REGISTRY_ARGS} --dumps @/fresh --store @/records --follow"
    )
    assert "keep" in run(f"sync {REGISTRY_ARGS} --dumps @/fresh")


def test_watch_command(run, opened):
    watch_args = "--lease-docs @/leases --system-docs @/systems --settle 0"
    run(
        f"watch {REGISTRY_ARGS} --outbox @/outbox {watch_args} {VENDOR_ARGS} --stop-after 1 --keep-versions 1"
    )
    assert names(read_outbox(opened("outbox"))) == ["printer"]


def test_compact_archive_stream_traffic_and_withdrawn_reservations_commands(
    run, tmp_path
):
    for source in ("traffic", "raw_leases"):
        (tmp_path / source).mkdir()
        shutil.copy(tmp_path / f"{source}.parquet", tmp_path / source)
    common_args = f"--store @/results {REGISTRY_ARGS} --traffic @/traffic --raw-leases @/raw_leases"
    assert (
        run(
            "compact-archive --store @/results --raw-leases @/raw_leases --instalments 1"
        )
        == "1 entries taken\n"
    )
    run(f"stream-traffic {common_args} --checkpoint @/checkpoint")
    run(f"withdrawn-reservations {common_args} {AS_OF_ARGS} --days 3")
    assert all(
        "laptop" in run(f"show {name} --store @/results")
        for name in ("compact_leases", "live_traffic")
    )
    assert "other_macs" in run("show withdrawn_reservations --store @/results")


def test_browse_scheduled_export_and_traffic_attribution_commands(run, opened):
    run(f"apply-forms {REGISTRY_ARGS} --forms @ --action add_group")
    assert "0.0.0.9" in run(
        f"browse group_candidates {REGISTRY_ARGS} --group LAB {AS_OF_ARGS}"
    )
    run(f"export-on-timer {REGISTRY_ARGS} --outbox @/outbox --every 1 --stop-after 2")
    assert names(read_timed_outbox(opened("outbox"))) == ["lab", "lab"]
    assert run("latest-export --outbox @/outbox").count("|group|") == 1
    run(
        f"attribute-traffic --store @/results {REGISTRY_ARGS} --traffic @/traffic.parquet --raw-leases @/raw_leases.parquet"
    )
    assert values(opened("results").read("traffic_usage"), "subject") == ["laptop"]


def test_plan_commands(run):
    assert "login_map: The name behind each address" in run("list-plans")
    assert "0.0.0.9" in run("plan login_map --data-dir @ --as-of 2020-02-01")
    assert "0.0.0.9" not in run("plan login_map --data-dir @")
