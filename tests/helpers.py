"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from ipaddress import IPv4Address

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leaselens.operators.leases import accepted_leases
from leaselens.schemas import TABLE_SCHEMAS
from leaselens.sources.registry import save_registry

AS_OF = datetime(2024, 1, 31)

# Map each column to its XML element in a firewall response.
LEASE_TAGS = {
    "ip": "ip",
    "mac": "mac",
    "hostname": "hostname",
    "leasetime": "leasetime",
}
SYSTEM_TAGS = {
    "hostname": "hostname",
    "uptime": "uptime",
    "model": "model",
    "serial": "serial",
    "sw_version": "sw-version",
    "app_version": "app-version",
    "av_version": "av-version",
    "threat_version": "threat-version",
    "wildfire_version": "wildfire-version",
    "app_date": "app-release-date",
    "av_date": "av-release-date",
    "threat_date": "threat-release-date",
    "wildfire_date": "wildfire-release-date",
}

# Expected output columns shared by several tests.
STATUS_COLUMNS = " ".join(SYSTEM_TAGS)
ENTRY_COLUMNS = "kind group_name name ip"
DEVICE_COLUMNS = "mac vendor ip_num hostname display_name lease_time source"
ARCHIVE_COLUMNS = "doc_id entry_no interface polled_at ip_num mac hostname lease_time"


def ip_to_int(ip):
    return int(IPv4Address(ip))


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark, name, rows=()):
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def write_tables(data_dir, tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def populate_registry(store, **tables):
    save_registry(
        store, {name: table(store.spark, name, rows) for name, rows in tables.items()}
    )
    return store


def entry(seq, mac, ip, lease_time, hostname=None):
    """Build a ``raw_leases`` row."""
    raw_lease_time = lease_time and lease_time.ctime() + "\n"
    return {
        "seq": seq,
        "polled_at": AS_OF,
        "mac": mac,
        "ip": ip,
        "leasetime": raw_lease_time,
        "hostname": hostname,
    }


def leases(spark, rows):
    """Build parsed leases from (mac, ip, lease_time[, hostname]) tuples, assigning ``seq`` in input order."""
    return accepted_leases(
        table(spark, "raw_leases", (entry(seq, *row) for seq, row in enumerate(rows)))
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows):
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows(df, columns, expected):
    """Assert that ``df`` has exactly these columns and that its rows match the expected dicts, ignoring row order."""
    assert df.columns == columns.split()
    assert to_multiset(df.collect()) == to_multiset(
        [row.get(name) for name in df.columns] for row in expected
    )


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def count_files_read(df):
    """Execute ``df`` and return the number of files read by its only scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def tally(df):
    """Return a copy of ``df`` that blocks predicate pushdown, and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count_row), df.schema), rows_read


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def execute(spark, database, *statements):
    """Execute SQL statements directly over JDBC, as an external application would."""
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    try:
        for statement in statements:
            connection.createStatement().execute(statement)
    finally:
        connection.close()
