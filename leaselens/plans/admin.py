"""Plans that validate and apply admin change forms and look up the records they reference."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselens.analytics import forms as form_reports
from leaselens.jobs import admin
from leaselens.operators import forms, listings
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.plans.workspace import (
    AS_OF,
    get_remaining_keys,
    create_temp_registry,
    trial_store,
)
from leaselens.sources.quarantine import quarantine
from leaselens.sources.store import Store
from leaselens.sources.tables import read_forms, read_table, read_tables


def validate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the forms, quarantine the invalid ones and return every form with its reject reason."""
    submitted_forms = read_forms(spark, data_dir)
    quarantine(trial_store(spark), "forms", forms.rejected_forms(submitted_forms))
    return forms.validate_changes(submitted_forms).select(
        "form_table", "seq", "action", "reject_reason"
    )


def lookup_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form with the stored details of the device it references."""
    device_refs = forms.with_referenced_device_uid(
        read_forms(spark, data_dir, "device_changes", "member_changes")
    )
    return listings.lookup_devices(read_table(spark, data_dir, "devices"), device_refs)


def lookup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored groups that forms reference by key or by name."""
    return listings.lookup_groups(
        *read_tables(spark, data_dir, "device_groups", "group_changes")
    )


def lookup_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device for each membership removal request."""
    devices, memberships, changes = read_tables(
        spark, data_dir, "devices", "memberships", "member_changes"
    )
    return listings.lookup_memberships(
        devices, memberships, changes.filter(forms.is_action(forms.REMOVE_MEMBER))
    )


def apply_admin_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply all valid forms in arrival order and return every saved device, group and membership with its origin."""
    registry = create_temp_registry(spark, data_dir, *EDITED_TABLES)
    admin.apply_admin_changes(registry, read_forms(spark, data_dir), as_of)
    return admin.rows_with_origin(registry)


def form_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each form takes effect when all are applied in order, with the reason if it doesn't."""
    tables = {name: read_table(spark, data_dir, name) for name in EDITED_TABLES}
    return form_reports.form_outcomes(tables, read_forms(spark, data_dir), as_of)


def _registry_after_action(
    action: str,
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    as_of: datetime = AS_OF
) -> Store:
    """Load ``tables`` into a temporary registry, apply the forms for ``action`` and return the registry."""
    registry = create_temp_registry(spark, data_dir, *tables)
    form_table = next(
        name for name, actions in forms.ACTIONS.items() if action in actions
    )
    admin.apply_bulk_change(
        registry, read_forms(spark, data_dir, form_table), action, as_of
    )
    return registry


def add_static_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add static devices, rejecting invalid forms and duplicate names, and return the saved devices."""
    return _registry_after_action(
        forms.ADD_STATIC, spark, data_dir, "devices", as_of=as_of
    ).read("devices")


def edit_static_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Update device names and IP addresses, which also renews their leases, and return the saved devices."""
    return _registry_after_action(
        forms.EDIT_STATIC, spark, data_dir, "devices", as_of=as_of
    ).read("devices")


def set_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set user-defined display names and return the saved devices."""
    return _registry_after_action(
        forms.SET_DISPLAY_NAME, spark, data_dir, "devices"
    ).read("devices")


def delete_static_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete devices confirmed by name and IP address, cascade to memberships and return the remaining keys."""
    tables = ("devices", "memberships")
    return get_remaining_keys(
        _registry_after_action(forms.DELETE_STATIC, spark, data_dir, *tables), *tables
    )


def delete_dhcp_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete devices confirmed by hostname, cascade to memberships and return the remaining keys."""
    tables = ("devices", "memberships")
    return get_remaining_keys(
        _registry_after_action(forms.DELETE_DHCP, spark, data_dir, *tables), *tables
    )


def add_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create groups and return the saved groups with their origin."""
    return admin.read_with_origin(
        _registry_after_action(forms.ADD_GROUP, spark, data_dir, "device_groups"),
        "device_groups",
    )


def edit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update group descriptions and return the saved groups."""
    return _registry_after_action(
        forms.EDIT_GROUP, spark, data_dir, "device_groups"
    ).read("device_groups")


def delete_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete groups confirmed by name, cascade to memberships and return the remaining keys."""
    tables = ("device_groups", "memberships")
    return get_remaining_keys(
        _registry_after_action(forms.DELETE_GROUP, spark, data_dir, *tables), *tables
    )


def add_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add devices to groups and return the saved memberships with their origin."""
    return admin.read_with_origin(
        _registry_after_action(
            forms.ADD_MEMBER, spark, data_dir, "devices", "memberships"
        ),
        "memberships",
    )


def remove_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove devices from groups by membership key and return the saved memberships."""
    return _registry_after_action(
        forms.REMOVE_MEMBER, spark, data_dir, "memberships"
    ).read("memberships")
