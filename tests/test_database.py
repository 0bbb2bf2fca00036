"""Test registry migration over JDBC, using an embedded in-process database."""

from datetime import datetime

import pytest

from leaselens.jobs.migration import import_installation
from leaselens.schemas import REGISTRY_SCHEMAS, STATUS_FIELDS
from leaselens.sources.database import (
    SETTINGS_PREFIX,
    get_configured_database,
    embedded_database,
)
from leaselens.sources.installation import InstalledDatabase
from tests.helpers import settings, values


def test_imports_existing_installation(spark, store):
    status_columns = ", ".join(
        f'"{name.replace("_", "")}" VARCHAR(50)' for name in STATUS_FIELDS
    )
    statements = [
        """CREATE TABLE "DHCP" ("UID" INT, "MacAddr" VARCHAR(20), "Vendor" VARCHAR(50), "IPaddr" DECIMAL(11, 0),
           "Hostname" VARCHAR(50), "DisplayName" VARCHAR(50), "LeaseTime" TIMESTAMP, "Source" VARCHAR(20))""",
        'CREATE TABLE "GROUPS" ("UID" INT, "GName" VARCHAR(50), "Desc" VARCHAR(100))',
        'CREATE TABLE "Group_User_Map" ("UID" INT, "DHCP_UID" INT, "Group_UID" INT)',
        f'CREATE TABLE "FWdata" ("UID" INT, {status_columns})',
        """INSERT INTO "DHCP" VALUES (4, 'stnas', NULL, 3232235784, NULL, 'nas', '2024-01-10 08:00:00', 'form')""",
        """INSERT INTO "GROUPS" VALUES (2, 'staff', 'everyone')""",
        'INSERT INTO "Group_User_Map" VALUES (9, 4, 2)',
    ]
    with embedded_database(spark) as database:
        connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.close()
        import_installation(store, InstalledDatabase(spark, database))

    nas = (4, "stnas", None, 3232235784, None, "nas", datetime(2024, 1, 10, 8), "form")
    assert [store.read(name).collect() for name in REGISTRY_SCHEMAS] == [
        [nas],
        [(2, "staff", "everyone")],
        [(9, 4, 2)],
        [],
    ]


def test_reads_connection_from_spark_conf_and_hides_password_in_repr(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        get_configured_database(spark)

    # The host and password are dummy values.
    config = {
        "url": "jdbc:mysql://db.invalid/registry",
        "password": "not-a-secret",
        "numPartitions": "3",
    }
    with settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in config.items()}
    ):
        database = get_configured_database(spark)
    assert (database.url, database.options, database.connections) == (
        config["url"],
        {"password": "not-a-secret"},
        3,
    )
    assert "not-a-secret" not in repr(database)
