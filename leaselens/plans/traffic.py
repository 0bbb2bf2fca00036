"""Plans that attribute logged traffic to devices, users and groups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselens.analytics import traffic as tracing
from leaselens.functions.devices import FRESH_DAYS
from leaselens.jobs import maintenance
from leaselens.jobs import traffic as jobs
from leaselens.plans.workspace import (
    AS_OF,
    read_lease_history,
    create_temp_registry,
    trial_store,
)
from leaselens.sources.tables import read_table, read_tables


def attribute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each traffic record to the device and user that held its IP address at event time."""
    store = trial_store(spark)
    registry = create_temp_registry(spark, data_dir, "devices")
    jobs.write_attributed_traffic(
        store, registry, *read_tables(spark, data_dir, "traffic", "raw_leases")
    )
    return store.read(jobs.ATTRIBUTED_TRAFFIC)


def traffic_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic by user and by group, plus the IP addresses whose traffic has no name attributed yet."""
    store = trial_store(spark)
    registry = create_temp_registry(
        spark, data_dir, "devices", "device_groups", "memberships"
    )
    records = read_table(spark, data_dir, "traffic")
    leases = read_lease_history(spark, data_dir)
    jobs.write_usage_report(
        store,
        registry,
        tracing.attribute_traffic(records, leases, registry.read("devices")),
    )
    return store.read(jobs.TRAFFIC_USAGE)


def withdrawn_reservations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = FRESH_DAYS
) -> DataFrame:
    """Return stored reservations that the firewall no longer reports, and who has used their IP addresses since."""
    store = trial_store(spark)
    registry = create_temp_registry(spark, data_dir, "devices")
    records = read_table(spark, data_dir, "traffic")
    leases = read_lease_history(spark, data_dir)
    maintenance.write_withdrawn_reservations(
        store, registry, leases, records, as_of, days
    )
    return store.read(maintenance.WITHDRAWN_RESERVATIONS)
