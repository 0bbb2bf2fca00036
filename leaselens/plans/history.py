"""Plans that report on lease history and IP address allocation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselens.analytics import addresses, feed, history, machines, sketches
from leaselens.jobs import maintenance
from leaselens.plans.workspace import AS_OF, read_lease_history, trial_store
from leaselens.sources.tables import read_forms, read_table


def subnet_utilization(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute address utilization for each /24, /16 and /8 subnet."""
    return addresses.subnet_utilization(read_table(spark, data_dir, "devices"), as_of)


def free_address_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the unused address ranges in each subnet, for assigning static addresses."""
    return addresses.free_address_ranges(read_table(spark, data_dir, "devices"), as_of)


def static_address_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices that held a lease on each requested static address when the form was submitted."""
    requests = read_forms(spark, data_dir, "device_changes")
    return addresses.static_address_conflicts(
        requests, read_lease_history(spark, data_dir)
    )


def ip_holder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the intervals during which each device held each IP address, for attributing past traffic."""
    store = trial_store(spark)
    maintenance.write_holder_history(store, read_lease_history(spark, data_dir))
    return store.read(maintenance.HOLDER_HISTORY)


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's leases into periods during which its lease was recent enough to be exported."""
    return history.device_sessions(read_lease_history(spark, data_dir))


def multi_subnet_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MACs with near-simultaneous leases on multiple subnets."""
    return history.multi_subnet_macs(read_lease_history(spark, data_dir))


def hostname_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events where a device reported a different hostname, which changes its exported identity."""
    return history.hostname_changes(read_lease_history(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster MACs that belong to the same machine, so that each machine only has to be named once."""
    return machines.identity_clusters(read_lease_history(spark, data_dir))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, anonymous, duplicate and late-arriving entries per day and interface."""
    return feed.ingest_quality_report(read_table(spark, data_dir, "raw_leases"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day active device counts per interface, for sizing address pools."""
    return sketches.approx_active_devices(read_lease_history(spark, data_dir))


def approx_renewal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lease renewal interval per vendor, for tuning the age thresholds."""
    return sketches.approx_renewal_quantiles(
        read_lease_history(spark, data_dir), read_table(spark, data_dir, "mac_vendors")
    )


def approx_chatty_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in the lease feed: cloned MACs and clients stuck in a renewal loop."""
    return sketches.approx_heavy_hitter_macs(read_lease_history(spark, data_dir))
