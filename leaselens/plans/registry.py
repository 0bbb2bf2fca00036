"""Plans for registry provisioning, migration, browsing, auditing and retention."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaselens.analytics import audit
from leaselens.distributed.scratch import create_scratch_folder
from leaselens.jobs import (
    admin,
    browse,
    collect,
    installation_edits,
    maintenance,
    migration,
    provisioning,
)
from leaselens.jobs.installation_sync import sync_installation
from leaselens.operators import retention
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.operators.forms import ADD_GROUP, SET_DISPLAY_NAME
from leaselens.operators.retention import RetentionPolicy
from leaselens.plans.workspace import (
    AS_OF,
    get_remaining_keys,
    create_temp_registry,
    trial_store,
)
from leaselens.schemas import REGISTRY_SCHEMAS, STATUS_FIELDS
from leaselens.sources.baseline import save_baselines
from leaselens.sources.database import embedded_database
from leaselens.sources.installation import InstallationDumpFolder
from leaselens.sources.registry import describe_registry, load_registry, union_tables
from leaselens.sources.tables import read_forms, read_table, read_tables


def registry_database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the four registry tables through a relational database and return the restored devices.

    The database is embedded, so this plan only runs on a single machine and touches no real data.
    """
    restored = trial_store(spark)
    return restored.read("devices")


def import_existing_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import an existing installation's dumps into a new registry and return the union of its four tables."""
    registry = trial_store(spark)
    migration.import_installation(registry, InstallationDumpFolder(spark, data_dir))
    return union_tables(load_registry(registry))


def write_back_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry back to a copy of an installation's dumps and return the outcome for each row."""
    dumps_copy = InstallationDumpFolder(spark, create_scratch_folder(spark))
    dumps_copy.write(InstallationDumpFolder(spark, data_dir).read())
    return migration.write_back(
        create_temp_registry(spark, data_dir, *REGISTRY_SCHEMAS),
        dumps_copy,
        overwrite=True,
    )


def resume_after_installation_edits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge an installation's edits into a registry that has also changed and return each row with its origin.

    The stored registry is treated as the last write-back, and the dumps as the result of user edits since then.
    The registry's own changes come from the device and group forms.
    """
    registry = create_temp_registry(spark, data_dir, *EDITED_TABLES)
    with registry.step():
        save_baselines(
            registry, migration.write_back_baselines(load_registry(registry))
        )
        admin.apply_admin_changes(
            registry,
            read_forms(spark, data_dir, "device_changes", "group_changes"),
            as_of,
        )
    installation_edits.import_installation_edits(
        registry, InstallationDumpFolder(spark, data_dir)
    )
    return installation_edits.rows_by_origin(registry)


def provision_installation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry as a new installation with consecutive 32-bit keys and return the outcome for each row."""
    registry = create_temp_registry(spark, data_dir, *REGISTRY_SCHEMAS)
    dumps = InstallationDumpFolder(spark, create_scratch_folder(spark))
    return provisioning.provision_installation(registry, dumps, trial_store(spark))


def sync_provisioned_installation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sync a new installation with the registry and return the outcome for each device, group and membership key.

    Between provisioning and the sync, a retention sweep runs, display names are set and groups are added.
    """
    registry = create_temp_registry(spark, data_dir, *REGISTRY_SCHEMAS)
    dumps = InstallationDumpFolder(spark, create_scratch_folder(spark))
    provisioning.provision_installation(
        registry, dumps, trial_store(spark), follow=True
    )
    maintenance.retention_sweep(registry, as_of)
    for table, action in (
        ("device_changes", SET_DISPLAY_NAME),
        ("group_changes", ADD_GROUP),
    ):
        admin.apply_bulk_change(
            registry, read_forms(spark, data_dir, table), action, as_of
        )
    report = sync_installation(registry, dumps).filter(
        col("table_name").isin(*EDITED_TABLES)
    )
    return report.drop(*(name for name in STATUS_FIELDS if name != "hostname"))


def browse_live_registry(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    interface: str = "ethernet1/2",
    group: str = "staff",
) -> DataFrame:
    """Collect one interface's leases, then list the saved devices, groups and one group's members and candidates."""
    registry = create_temp_registry(
        spark, data_dir, "devices", "device_groups", "memberships"
    )
    collect.collect_leases(
        registry, *read_tables(spark, data_dir, "lease_docs", "mac_vendors"), interface
    )
    return browse.browse(registry, as_of, group=group).drop("uid")


def registry_integrity_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the dangling references, duplicates and invalid rows that accumulate without foreign key constraints."""
    tables = read_tables(spark, data_dir, "devices", "device_groups", "memberships")
    return audit.registry_integrity_audit(*tables, as_of)


def expired_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stale devices and the number of memberships each would lose, as a retention dry run."""
    return retention.find_expired_devices(
        *read_tables(spark, data_dir, "devices", "memberships"), as_of
    )


def purge_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the devices that retention would keep, with all columns."""
    return retention.purge_devices(read_table(spark, data_dir, "devices"), as_of)


def purge_memberships(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the memberships that retention would keep, with all columns."""
    return retention.purge_memberships(
        *read_tables(spark, data_dir, "devices", "memberships"), as_of
    )


def _run_retention_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime, limits: RetentionPolicy
) -> DataFrame:
    registry = create_temp_registry(spark, data_dir, "devices", "memberships")
    maintenance.retention_sweep(registry, as_of, limits)
    return get_remaining_keys(registry, "devices", "memberships")


def retention_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Delete stale devices with no display name and all stale devices' memberships, and return the remaining keys."""
    return _run_retention_sweep(spark, data_dir, as_of, RetentionPolicy())


def retention_sweep_named(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Delete all stale devices, including named ones, with their memberships, and return the remaining keys."""
    return _run_retention_sweep(
        spark, data_dir, as_of, RetentionPolicy(purge_named=True)
    )
