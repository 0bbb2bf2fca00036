"""Test provisioning: contiguous 32-bit keys, referential integrity, and tables the application can insert into."""

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from leaselens.jobs.provisioning import KEY_MAP, provision_installation
from leaselens.schemas import NEW_INSTALLATION_LAYOUTS, REGISTRY_SCHEMAS
from leaselens.sources.database import Database, embedded_database
from leaselens.sources.installation import InstallationDumpFolder, InstalledDatabase
from leaselens.sources.quarantine import read_quarantine
from leaselens.sources.store import Store
from tests.helpers import execute, populate_registry, table

DEVICE_GROUP_LINKS = [(2**40, 9), (0, 9), (3, 9), (-4, None), (2**40, 9)]
TABLES = {
    "devices": [
        {"uid": 2**40, "mac": "far"},
        {"uid": -4, "mac": "negative"},
        {"uid": 0, "mac": "📶"},
    ],
    "device_groups": [{"uid": 9, "group_name": "lab"}],
    "memberships": [
        {"uid": uid, "device_uid": link[0], "group_uid": link[1]}
        for uid, link in enumerate(DEVICE_GROUP_LINKS, 10)
    ],
    "firewall_status": [{"uid": 5, "hostname": "x" * 41}],
}


@pytest.fixture
def registry(spark, tmp_path):
    return populate_registry(Store(spark, tmp_path / "registry"), **TABLES)


def test_dump_reassigns_keys_and_records_key_mapping(spark, registry, store, tmp_path):
    dumps = InstallationDumpFolder(spark, str(tmp_path / "dumps"))
    report_df = provision_installation(registry, dumps, store)

    next_uids = dict(report_df.select("table_name", "next_uid").collect())
    assert next_uids == {
        "devices": 3,
        "device_groups": 2,
        "memberships": 3,
        "firewall_status": 2,
    }
    memberships = pq.read_table(f"{dumps.folder}/old_group_user_map.parquet").sort_by(
        "UID"
    )
    assert memberships.to_pydict() == {
        "UID": [1, 2],
        "DHCP_UID": [2, 2],
        "Group_UID": [1, 1],
    }
    assert set(map(str, memberships.schema.types)) == {"int32"}
    assert dumps.read()["firewall_status"].select("uid", "hostname").collect() == [
        (1, "temp")
    ]
    assert dict(store.read(KEY_MAP).drop("table_name").collect()) == {
        -4: 1,
        2**40: 2,
        9: 1,
        10: 1,
        14: 2,
    }
    assert dict(
        read_quarantine(store, "provisioning").select("uid", "reject_reason").collect()
    ) == {
        0: "mac_not_latin1",
        5: "hostname_too_long",
        11: "no_device",
        12: "no_device",
        13: "no_group",
    }
    with pytest.raises(FileExistsError):
        provision_installation(registry, dumps, store)
    assert (registry.version, store.version) == (1, 1)


def test_insert_without_key_auto_increments_and_inherits_no_membership(
    spark, registry, store
):
    with embedded_database(spark) as database:
        installation = InstalledDatabase(spark, database)
        provision_installation(registry, installation, store)
        execute(
            spark, database, """INSERT INTO "DHCP" ("MacAddr") VALUES ('by hand')"""
        )

        tables = installation.read()
        assert dict(tables["devices"].select("uid", "mac").collect()) == {
            1: "negative",
            2: "far",
            3: "by hand",
        }
        assert sorted(tables["memberships"].collect()) == [(1, 2, 1), (2, 2, 1)]
        assert spark.read.jdbc(database.url, '"DHCP"').dtypes[0] == ("UID", "int")


def test_failed_database_write_leaves_no_partial_installation(spark):
    duplicate_key_tables = {
        name: table(spark, name, [{"uid": 1}] * 2 * (name == "memberships"))
        for name in REGISTRY_SCHEMAS
    }
    with embedded_database(spark) as database:
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            InstalledDatabase(spark, database).write(
                duplicate_key_tables, NEW_INSTALLATION_LAYOUTS
            )
        assert not InstalledDatabase(spark, database).exists()


def test_mysql_ddl_uses_auto_increment_primary_key():
    ddl = Database("jdbc:mysql:")._creation(
        "device_groups", NEW_INSTALLATION_LAYOUTS["device_groups"]
    )
    assert ddl.startswith(
        "CREATE TABLE `GROUPS` (`UID` INT NOT NULL AUTO_INCREMENT PRIMARY KEY, "
    )
