"""Plans that ingest leases and merge them into the devices table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaselens.analytics import audit
from leaselens.distributed.ranges import compute_range_boundaries, range_conditions
from leaselens.functions.times import timestamp_ntz_literal
from leaselens.jobs import admin, collect, compaction, intake, setup
from leaselens.operators import keys, leases, vendors
from leaselens.operators.forms import DELETE_DHCP
from leaselens.plans.workspace import (
    AS_OF,
    read_lease_history,
    create_temp_registry,
    trial_store,
)
from leaselens.sources.quarantine import read_quarantine
from leaselens.sources.registry import get_free_keys, get_key_high_water_marks
from leaselens.sources.responses import deduplicate_documents
from leaselens.sources.store import Store
from leaselens.sources.tables import read_forms, read_table, read_tables


def read_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lease responses into one row of raw strings per entry. Invalid documents are quarantined."""
    documents = deduplicate_documents(read_table(spark, data_dir, "lease_docs"))
    return intake.extract_rows(trial_store(spark), "lease_docs", documents).drop(
        "polled_at"
    )


def filter_interface(
    spark: SparkSession, data_dir: str, interface: str = "ethernet1/2"
) -> DataFrame:
    """Return the raw lease entries that exactly match ``interface``, or every entry if it is ``all``."""
    return leases.filter_interface(read_table(spark, data_dir, "raw_leases"), interface)


def normalize_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid entries, quarantine invalid ones and return all entries with typed columns and a reject reason."""
    archive = trial_store(spark)
    intake.archive_entries(archive, read_table(spark, data_dir, "raw_leases"))
    rejected = leases.normalize_leases(read_quarantine(archive, "raw_leases"))
    return (
        intake.read_archive(archive)
        .drop("mac_key")
        .unionByName(rejected, allowMissingColumns=True)
    )


def compact_lease_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact repeated polls of the same lease into one row and return the archive.

    The first run stops after half of the entries, and a second run processes the rest.
    """
    location = trial_store(spark).location
    raw_leases = read_table(spark, data_dir, "raw_leases")
    compaction.compact_leases(
        Store(spark, location), raw_leases, instalments=2, stop_after=1
    )
    compaction.compact_leases(Store(spark, location), raw_leases)
    return compaction.COMPACT_LEASES.read(Store(spark, location))


def newest_lease_per_mac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lease for each MAC, breaking ties by earliest arrival."""
    return leases.get_latest_lease_per_mac(read_lease_history(spark, data_dir))


def classify_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by classifying each MAC's latest lease as an insert, an update or a no-op."""
    return leases.classify_leases(
        read_lease_history(spark, data_dir), read_table(spark, data_dir, "devices")
    )


def assign_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key each new MAC would get, assigning the lowest available keys in order of first lease."""
    registry = create_temp_registry(spark, data_dir, "devices", "memberships")
    devices = registry.read("devices")
    available_keys = get_free_keys(registry, "devices")["devices"]
    new_devices = leases.build_new_devices(
        leases.join_latest_leases(
            devices, leases.aggregate_leases_by_mac(read_lease_history(spark, data_dir))
        )
    )
    return keys.assign_uids(
        devices, new_devices.select("first.seq", "mac"), ["seq"], available_keys
    ).select("uid", "mac", "seq")


def merge_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lease history, updating a device only for a strictly newer lease, and return the saved devices."""
    registry = create_temp_registry(spark, data_dir, "devices")
    collect.merge_history(registry, read_table(spark, data_dir, "raw_leases"))
    return registry.read("devices")


def merge_poll_by_poll(spark: SparkSession, data_dir: str, polls: int = 3) -> DataFrame:
    """Merge the lease history one poll at a time and return the saved devices.

    The devices are loaded into a bucketed table first, so the merges don't shuffle them.
    """
    registry = trial_store(spark)
    raw_leases = read_table(spark, data_dir, "raw_leases")
    setup.setup_registry(registry, {"devices": read_table(spark, data_dir, "devices")})
    for poll_filter in range_conditions(
        "seq", compute_range_boundaries(raw_leases, "seq", polls)
    ):
        collect.merge_history(registry, raw_leases.filter(poll_filter))
    return registry.read("devices")


def collect_leases(
    spark: SparkSession, data_dir: str, interface: str = leases.ALL_INTERFACES
) -> DataFrame:
    """Parse the lease responses, upsert the devices, fill in their vendors and return the saved devices."""
    registry = create_temp_registry(spark, data_dir, "devices")
    documents = read_table(spark, data_dir, "lease_docs")
    collect.collect_leases(
        registry, documents, read_table(spark, data_dir, "mac_vendors"), interface
    )
    return registry.read("devices")


def collect_new_responses(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2024, 1, 30, 7)
) -> DataFrame:
    """Run three incremental loads from an append-only landing zone and return each device with the run that added it.

    The first run ingests the responses polled before ``first_run``. The forms that delete collected devices
    are then applied, and the second run ingests the remaining responses. The third run finds no new data.
    """
    documents, mac_vendors = read_tables(spark, data_dir, "lease_docs", "mac_vendors")
    registry = create_temp_registry(spark, data_dir, "devices", "memberships")
    landing_zone = trial_store(spark)
    deletions = read_forms(spark, data_dir, "device_changes").join(
        registry.read("devices"), "uid", "left_semi"
    )
    in_first_batch = col("polled_at") < timestamp_ntz_literal(first_run)
    high_water_marks = []

    def run_incremental_load() -> None:
        high_water_marks.append(
            get_key_high_water_marks(registry, "devices")["devices"]
        )
        collect.collect_new_responses(
            registry, landing_zone.read("lease_docs"), mac_vendors
        )

    landing_zone.append("lease_docs", documents.filter(in_first_batch))
    run_incremental_load()
    admin.apply_bulk_change(registry, deletions, DELETE_DHCP, first_run)
    landing_zone.append("lease_docs", documents.filter(~in_first_batch))
    run_incremental_load()
    run_incremental_load()
    return registry.read("devices").withColumn(
        "added_run", sum((col("uid") > mark).cast("int") for mark in high_water_marks)
    )


def backfill_registry(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Rebuild the devices table from the lease history alone, stopping after one batch and resuming in a second run."""
    location = trial_store(spark).location
    raw_leases = read_table(spark, data_dir, "raw_leases")
    mac_vendors = read_table(spark, data_dir, "mac_vendors")
    collect.backfill_registry(
        Store(spark, location), raw_leases, mac_vendors, instalments, stop_after=1
    )
    collect.backfill_registry(
        Store(spark, location), raw_leases, mac_vendors, instalments
    )
    return Store(spark, location).read("devices")


def vendor_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MACs of collected devices whose vendor hasn't been looked up yet."""
    return vendors.get_pending_vendor_macs(read_table(spark, data_dir, "devices"))


def enrich_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the vendors of collected devices by MAC prefix and return the saved devices."""
    registry = create_temp_registry(spark, data_dir, "devices")
    collect.fill_vendors(registry, read_table(spark, data_dir, "mac_vendors"))
    return registry.read("devices")


def vendor_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the collected devices by vendor."""
    return audit.vendor_inventory(
        *read_tables(spark, data_dir, "devices", "mac_vendors"), as_of
    )
