"""Test that the folder watcher ingests each file once and that version retention bounds store growth."""

import os
from pathlib import Path

import pytest

from leaselens.distributed.scratch import get_shared_folder
from leaselens.jobs.watch import watch_folders
from leaselens.operators.messages import message_entries
from leaselens.sources.outbox import read_outbox
from leaselens.sources.quarantine import read_quarantine
from leaselens.sources.store import Store, WriteConflict
from tests.helpers import AS_OF, populate_registry, table, values


def land(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    os.utime(path, (AS_OF.timestamp(),) * 2)


def response(host_id):
    return f"<entry><ip>10.0.0.{host_id}</ip><mac>m{host_id}</mac><hostname>host-{host_id}</hostname></entry>"


def folders(store, table_name):
    return set(Path(store.location, table_name).glob("write=*"))


def test_ingests_stable_files_once_and_exports_on_every_tick(spark, tmp_path):
    registry, outbox = (
        Store(spark, tmp_path / name, keep_versions=1)
        for name in ("registry", "outbox")
    )
    lease_dir = tmp_path / "leases"
    system_dir = tmp_path / "systems"
    shared_dir = Path(get_shared_folder(spark))
    populate_registry(registry)

    def get_exported_names():
        return sorted(values(message_entries(read_outbox(outbox)), "name"))

    def generate_ticks():
        land(lease_dir / "1.xml", response(1))
        land(lease_dir / "2.xml", "")
        (lease_dir / "3.xml").write_text(response(3)[:20])
        land(
            system_dir / "1.xml",
            "<system><hostname>edge</hostname><serial>007</serial></system>",
        )
        yield AS_OF
        assert get_exported_names() == ["host-1"]
        land(lease_dir / "3.xml", response(3))
        land(lease_dir / "1.xml", response(9))
        yield AS_OF
        assert get_exported_names() == ["host-1", "host-3"]
        table_paths = {name: registry.paths(name) for name in registry.tables()}
        yield AS_OF
        assert {name: registry.paths(name) for name in registry.tables()} == table_paths
        version = registry.version
        yield AS_OF
        assert registry.version == version

    initial_scratch_paths = {
        *shared_dir.glob("leaselens-*"),
        *shared_dir.glob("*/rdd-*"),
    }
    folder_kwargs = {"lease_folder": str(lease_dir), "system_folder": str(system_dir)}
    watch_folders(
        registry,
        outbox,
        generate_ticks(),
        **folder_kwargs,
        vendors=table(spark, "mac_vendors"),
    )

    assert {
        *shared_dir.glob("leaselens-*"),
        *shared_dir.glob("*/rdd-*"),
    } <= initial_scratch_paths
    assert (outbox.version, len(folders(outbox, "outbox")), get_exported_names()) == (
        4,
        2,
        ["host-1", "host-3"],
    )
    assert dict(
        read_quarantine(registry, "lease_docs")
        .select("doc_id", "reject_reason")
        .collect()
    ) == {2: "empty_document"}
    assert values(registry.read("firewall_status"), "serial") == ["007"]


def test_retention_removes_only_superseded_folders_from_current_run(spark, store):
    store.replace("numbers", spark.range(1))
    previous_run_folders = folders(store, "numbers")
    job_store = Store(spark, store.location, keep_versions=2)
    job_store.replace("constant", spark.range(7))
    snapshots = []
    for row_count in range(2, 8):
        job_store.replace("numbers", spark.range(row_count))
        snapshots.append(job_store.read("numbers"))

    assert (
        previous_run_folders < folders(store, "numbers")
        and len(folders(store, "numbers")) == 1 + 3
    )
    assert [df.count() for df in (*snapshots[-3:], job_store.read("constant"))] == [
        5,
        6,
        7,
        7,
    ]


def test_commits_by_other_jobs_do_not_expire_folders_they_reference(spark, store):
    job_store = Store(spark, store.location, keep_versions=1)
    job_store.replace("numbers", spark.range(2))
    with pytest.raises(WriteConflict), job_store.transaction():
        job_store.replace("lost", spark.range(1))
        for i in range(3):
            store.note("progress", i)
    snapshot_df = store.read("numbers")
    job_store.replace("numbers", spark.range(3))
    assert snapshot_df.count() == 2

    job_store.note("progress", "done")
    assert store.unused_folders() == []


def test_keep_versions_must_be_at_least_one(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one"):
        Store(spark, tmp_path, keep_versions=0)
