"""Tests that bidirectional sync propagates edits and preserves the installation's primary keys."""

from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from leaselens.jobs import installation_sync
from leaselens.jobs.installation_sync import sync_installation
from leaselens.jobs.migration import import_installation
from leaselens.jobs.provisioning import provision_installation
from leaselens.schemas import REGISTRY_SCHEMAS
from leaselens.sources.database import embedded_database
from leaselens.sources.installation import InstallationDumpFolder, InstalledDatabase
from leaselens.sources.quarantine import read_quarantine
from leaselens.sources.store import Store, WriteConflict
from tests.helpers import execute, populate_registry, table

LARGE_UID = 2**40
DEVICES = [
    {"uid": 7, "mac": "a"},
    {"uid": 8, "mac": "b", "hostname": "📶"},
    {"uid": LARGE_UID, "mac": "c"},
]
GROUPS = [{"uid": 90, "group_name": "lab"}]
MEMBERSHIPS = [
    {"uid": 20, "device_uid": LARGE_UID, "group_uid": 90},
    {"uid": 21, "device_uid": 8, "group_uid": 90},
]


@pytest.fixture
def registry(spark, tmp_path):
    return populate_registry(
        Store(spark, tmp_path / "registry"),
        devices=DEVICES,
        device_groups=GROUPS,
        memberships=MEMBERSHIPS,
    )


def changes(report):
    return set(
        report.filter("action <> 'keep'")
        .select("table_name", "action", "uid")
        .collect()
    )


def macs_by_uid(devices_df):
    return dict(devices_df.select("uid", "mac").collect())


def test_sync_propagates_edits_in_both_directions_after_write_conflict(
    spark, registry, store, monkeypatch
):
    def insert_concurrently(_):
        monkeypatch.undo()
        execute(
            spark, database, """INSERT INTO "DHCP" ("MacAddr") VALUES ('meanwhile')"""
        )

    with embedded_database(spark) as database:
        installation = InstalledDatabase(spark, database)
        provision_installation(registry, installation, store, follow=True)
        execute(
            spark,
            database,
            """INSERT INTO "DHCP" ("MacAddr") VALUES ('by hand')""",
            """INSERT INTO "Group_User_Map" ("DHCP_UID", "Group_UID") VALUES (3, 1), (5, 1)""",
            """UPDATE "DHCP" SET "DisplayName" = 'printer' WHERE "UID" = 2""",
        )
        populate_registry(
            registry,
            devices=[
                {"uid": 8, "mac": "b"},
                {"uid": LARGE_UID, "mac": "c", "vendor": "Acme"},
            ],
        )

        monkeypatch.setattr(installation_sync, "check_keys", insert_concurrently)
        with pytest.raises(WriteConflict):
            sync_installation(registry, installation)
        assert changes(sync_installation(registry, installation)) == {
            ("devices", "delete", 1),
            ("devices", "update", 2),
            ("devices", "insert", 5),
            ("memberships", "delete", 3),
            ("memberships", "insert", 4),
        }

        installed_tables = installation.read()
        assert macs_by_uid(installed_tables["devices"]) == {
            2: "c",
            3: "by hand",
            4: "meanwhile",
            5: "b",
        }
        assert sorted(installed_tables["memberships"].collect()) == [
            (1, 2, 1),
            (2, 3, 1),
            (4, 5, 1),
        ]
        for devices in (installed_tables["devices"], registry.read("devices")):
            assert devices.filter("mac = 'c'").select(
                "vendor", "display_name"
            ).collect() == [("Acme", "printer")]
    assert macs_by_uid(registry.read("devices")) == {
        8: "b",
        LARGE_UID: "c",
        LARGE_UID + 1: "by hand",
        LARGE_UID + 2: "meanwhile",
    }
    assert sorted(registry.read("memberships").collect()) == [
        (20, LARGE_UID, 90),
        (21, 8, 90),
        (22, LARGE_UID + 1, 90),
    ]


@dataclass(frozen=True)
class FailsAfterWrite(InstallationDumpFolder):
    def write(self, *args):
        super().write(*args)
        raise ConnectionError


def test_retry_after_post_write_failure_does_not_duplicate_rows_or_reuse_keys(
    spark, registry, store, tmp_path
):
    dumps = InstallationDumpFolder(spark, str(tmp_path / "dumps"))
    provision_installation(registry, dumps, store, follow=True)
    devices = [
        {"uid": 7, "mac": "a", "display_name": "x" * 51},
        DEVICES[1],
        {"uid": LARGE_UID + 5, "mac": "new"},
    ]
    populate_registry(registry, devices=devices)

    with pytest.raises(ConnectionError):
        sync_installation(registry, FailsAfterWrite(spark, dumps.folder))
    assert changes(sync_installation(registry, dumps)) == {("devices", "refuse", 1)}

    assert macs_by_uid(dumps.read()["devices"]) == {1: "a", 3: "new"}
    assert (
        str(pq.read_table(f"{dumps.folder}/old_dhcp.parquet").schema.field("UID").type)
        == "int32"
    )
    assert (
        sorted(registry.read("devices").collect())
        == table(spark, "devices", devices).collect()
    )
    rejected = (
        read_quarantine(registry, "sync")
        .select("uid", "device_uid", "reject_reason")
        .orderBy("uid")
        .collect()
    )
    assert rejected == [
        (7, None, "display_name_too_long"),
        (8, None, "hostname_not_latin1"),
        (20, LARGE_UID, "no_device"),
        (21, 8, "no_device"),
    ]


def test_key_overflow_leaves_imported_installation_unchanged(spark, store, tmp_path):
    dumps = InstallationDumpFolder(spark, str(tmp_path / "dumps"))
    last_device = {"uid": 2**31 - 2, "mac": "last"}
    dumps.write(
        {
            name: table(spark, name, [last_device] * (name == "devices"))
            for name in REGISTRY_SCHEMAS
        }
    )
    import_installation(store, dumps)
    populate_registry(
        store, devices=[last_device, {"uid": LARGE_UID, "mac": "one more"}]
    )
    with pytest.raises(OverflowError, match="devices"):
        sync_installation(store, dumps)
    assert macs_by_uid(dumps.read()["devices"]) == {last_device["uid"]: "last"}
