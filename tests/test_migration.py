"""Tests for importing an existing installation and writing the registry back to it."""

from datetime import datetime

import pytest

from leaselens.jobs.migration import import_installation, write_back
from leaselens.sources import files
from leaselens.sources.database import embedded_database
from leaselens.sources.installation import InstallationDumpFolder, InstalledDatabase
from leaselens.sources.quarantine import read_quarantine
from leaselens.sources.registry import DETACHED_MEMBERSHIPS
from leaselens.sources.store import Store
from tests.helpers import (
    to_multiset,
    execute,
    populate_registry,
    load_tables,
    values,
    write_tables,
)

# This local time does not exist in New York because it falls in the DST gap.
TIME = datetime(2024, 3, 10, 2, 30)
INSTALLED_TABLES = {
    "old_dhcp": [
        {"UID": 1, "MacAddr": "same", "LeaseTime": TIME},
        {"UID": 2, "MacAddr": "changed", "Hostname": ""},
        {"UID": 3, "MacAddr": "gone"},
        {"UID": 4, "MacAddr": "stays"},
        {"UID": 5, "MacAddr": "TAKEN "},
    ],
    "old_groups": [{"UID": 1, "GName": "old"}],
    "old_fwdata": [
        {"UID": 1, "hostname": "temp"},
        {"UID": 2, "hostname": "temp", "avdate": ""},
    ],
}
REGISTRY_TABLES = {
    "devices": [
        {"uid": 1, "mac": "same", "lease_time": TIME.replace(microsecond=999_999)},
        {"uid": 2, "mac": "changed"},
        {"uid": 4, "mac": "stays", "display_name": "📶"},
        {"uid": 5, "mac": "x" * 20 + " "},
        {"uid": 6, "mac": "taken", "hostname": "ÿ" * 50, "ip_num": 10**11 - 1},
        {"uid": 7, "mac": "far", "ip_num": -(10**11)},
    ],
    "device_groups": [{"uid": 1, "group_name": "new"}],
    "memberships": [{"uid": 1, "device_uid": 7, "group_uid": 1}],
}


@pytest.fixture
def dumps(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    return InstallationDumpFolder(
        spark, write_tables(tmp_path / "dumps", INSTALLED_TABLES)
    )


def test_import_is_idempotent_and_does_not_overwrite_existing_registry(
    spark, store, dumps, tmp_path
):
    import_installation(store, dumps)
    import_installation(store, dumps)
    assert (
        store.version,
        store.read("devices").count(),
        values(store.read("firewall_status"), "uid"),
    ) == (1, 5, [2])
    with pytest.raises(FileExistsError):
        import_installation(
            populate_registry(Store(spark, tmp_path / "used"), **REGISTRY_TABLES), dumps
        )


def test_import_rejects_installation_with_duplicate_mac(spark, store, tmp_path):
    duplicate_mac_tables = {
        "old_dhcp": [{"UID": 1, "MacAddr": "aa"}, {"UID": 2, "MacAddr": "AA "}]
    }
    with pytest.raises(ValueError, match="devices.mac"):
        import_installation(
            store,
            InstallationDumpFolder(spark, write_tables(tmp_path, duplicate_mac_tables)),
        )
    assert store.version == 0


def test_write_back_applies_and_reports_each_action_type(store, dumps):
    with pytest.raises(FileExistsError):
        write_back(populate_registry(store, **REGISTRY_TABLES), dumps)
    report = write_back(store, dumps, overwrite=True)

    assert report.filter("table_name = 'devices'").orderBy("uid").select(
        "action", "mac"
    ).collect() == [
        ("keep", "same"),
        ("update", "changed"),
        ("delete", None),
        ("refuse", "stays"),
        ("refuse", None),
        ("insert", "taken"),
        ("refuse", None),
    ]
    reasons = dict(
        read_quarantine(store, "write_back").select("uid", "reject_reason").collect()
    )
    assert reasons == {
        4: "display_name_not_latin1",
        5: "mac_too_long",
        7: "ip_num_too_long",
    }
    written_tables = load_tables(dumps.folder)
    assert {row["UID"]: row["LeaseTime"] for row in written_tables["old_dhcp"]} == {
        1: TIME,
        2: None,
        4: None,
        6: None,
    }
    assert (written_tables["old_group_user_map"], written_tables["old_fwdata"]) == (
        [{"UID": 1, "DHCP_UID": 7, "Group_UID": 1}],
        [],
    )
    assert set(values(write_back(store, dumps, overwrite=True), "action")) == {
        "keep",
        "refuse",
    }


def test_write_back_excludes_detached_memberships(spark, store, dumps):
    memberships = [{"uid": uid, "device_uid": uid, "group_uid": 1} for uid in (1, 2)]
    populate_registry(store, **(REGISTRY_TABLES | {"memberships": memberships}))
    with store.transaction():
        store.log(DETACHED_MEMBERSHIPS, spark.range(2, 3).toDF("uid"))
    write_back(store, dumps, overwrite=True)
    assert load_tables(dumps.folder)["old_group_user_map"] == [
        {"UID": 1, "DHCP_UID": 1, "Group_UID": 1}
    ]


@pytest.mark.parametrize(
    ("moves", "expected"), [(0, (5, ["old"])), (2, (0, [])), (3, (0, []))]
)
def test_interrupted_dump_write_is_atomic(dumps, monkeypatch, moves, expected):
    def read_state():
        tables = dumps.read()
        return tables["devices"].count(), values(tables["device_groups"], "group_name")

    empty_tables = {name: df.limit(0) for name, df in dumps.read().items()}
    allowed_moves = [files.move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *paths: allowed_moves.pop()(*paths))
        dumps.write(empty_tables)
    assert read_state() == expected
    dumps.write(dumps.read())
    assert read_state() == expected


def test_database_round_trip_preserves_legacy_schema_and_data(
    spark, store, dumps, tmp_path
):
    import_installation(store, dumps)
    restored = Store(spark, tmp_path / "restored")
    with embedded_database(spark) as database:
        write_back(store, InstalledDatabase(spark, database))
        import_installation(restored, InstalledDatabase(spark, database))
        dtypes = spark.read.jdbc(database.url, '"DHCP"').dtypes

    assert (dtypes[1], dtypes[3], dtypes[6]) == (
        ("MacAddr", "string"),
        ("IPaddr", "decimal(11,0)"),
        ("LeaseTime", "timestamp"),
    )
    assert all(
        to_multiset(restored.read(name).collect())
        == to_multiset(store.read(name).collect())
        for name in restored.tables()
    )


def test_database_write_back_writes_only_changed_rows_and_preserves_auto_increment(
    spark, store
):
    def populate_devices(**uids_by_mac):
        return populate_registry(
            store,
            devices=[{"uid": uid, "mac": mac} for mac, uid in uids_by_mac.items()],
        )

    with embedded_database(spark) as database:
        installation = InstalledDatabase(spark, database)
        write_back(populate_devices(kept=1, left=2, right=3, gone=4), installation)
        execute(
            spark,
            database,
            "CREATE TABLE DELETED (UID BIGINT)",
            'CREATE TRIGGER NOTING AFTER DELETE ON "DHCP" REFERENCING OLD AS GONE FOR EACH ROW '
            "INSERT INTO DELETED VALUES (GONE.UID)",
        )
        write_back(
            populate_devices(kept=1, right=2, left=3, new=9),
            installation,
            overwrite=True,
        )
        execute(
            spark, database, """INSERT INTO "DHCP" ("MacAddr") VALUES ('by hand')"""
        )

        assert sorted(values(spark.read.jdbc(database.url, "DELETED"), "UID")) == [
            2,
            3,
            4,
        ]
        installed_macs = dict(
            installation.read()["devices"].select("uid", "mac").collect()
        )
    assert installed_macs == {1: "kept", 2: "right", 3: "left", 9: "new", 10: "by hand"}
