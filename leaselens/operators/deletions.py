"""Bulk deletes. A form must match the row it deletes, and only confirmed deletes cascade to memberships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, when

from leaselens.distributed.joins import lookup_join
from leaselens.functions.addresses import parse_address
from leaselens.functions.columns import null_as_false
from leaselens.functions.text import folded
from leaselens.operators.forms import (
    DELETE_DHCP,
    DELETE_GROUP,
    DELETE_STATIC,
    REMOVE_MEMBER,
    accepted_forms,
    is_action,
)


def _is_key_set(key_col: str) -> Column:
    """Check whether a membership's device or group key is set. Null and 0 both mean unset."""
    return null_as_false(col(key_col) != 0)


def with_current_values(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``current_name``, ``current_ip`` and ``current_hostname`` to each request that matches an existing device."""
    current_values = devices.select(
        "uid",
        col("display_name").alias("current_name"),
        col("ip_num").alias("current_ip"),
        col("hostname").alias("current_hostname"),
    )
    return lookup_join(requests, current_values, "uid")


def confirmed_device_deletions(requests: DataFrame) -> DataFrame:
    """Return the first delete request per ``device_uid`` that matches the current values.

    ``deleted_at`` is the request's ``seq``, and ``as_static`` is true if it matched on name and IP address
    rather than hostname.
    """
    is_static_delete = is_action(DELETE_STATIC)
    same_name = folded("display_name") == folded("current_name")
    same_ip = parse_address("ip") == col("current_ip")
    same_hostname = folded("hostname") == folded("current_hostname")
    confirmed = requests.filter(
        when(is_static_delete, same_name & same_ip).otherwise(same_hostname)
    )
    return confirmed.groupBy(col("uid").alias("device_uid")).agg(
        F.min("seq").alias("deleted_at"),
        min_by(is_static_delete, "seq").alias("as_static"),
    )


def confirmed_group_deletions(groups: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each ``group_uid`` confirmed by name, with the ``seq`` of its first matching form as ``deleted_at``."""
    current_names = groups.select("uid", folded("group_name").alias("current_name"))
    requests = lookup_join(accepted_forms(forms, DELETE_GROUP), current_names, "uid")
    confirmed = requests.filter(folded("group_name") == col("current_name"))
    return confirmed.groupBy(col("uid").alias("group_uid")).agg(
        F.min("seq").alias("deleted_at")
    )


def confirmed_member_removals(memberships: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the ``uid`` and ``deleted_at`` of each removed membership. Those without a device can't be removed."""
    return _with_removal_seq(memberships, forms).select("uid", "deleted_at").dropna()


def _with_removal_seq(memberships: DataFrame, forms: DataFrame) -> DataFrame:
    requests = (
        accepted_forms(forms, REMOVE_MEMBER)
        .groupBy("uid")
        .agg(F.min("seq").alias("deleted_at"))
    )
    joined = memberships.join(requests, "uid", "left")
    return joined.withColumn(
        "deleted_at", when(_is_key_set("device_uid"), col("deleted_at"))
    )


def with_device_cascade(memberships: DataFrame, deletions: DataFrame) -> DataFrame:
    """Add ``device_cascade``, the ``seq`` of the cascading device delete. Deletes by hostname skip rows without a group."""
    cascade_seq = when(
        col("as_static") | _is_key_set("group_uid"), col("deleted_at")
    ).alias("device_cascade")
    return lookup_join(memberships, deletions, "device_uid", "left").select(
        *memberships.columns, cascade_seq
    )


def with_group_cascade(memberships: DataFrame, deletions: DataFrame) -> DataFrame:
    """Add ``group_cascade``, the ``seq`` of the cascading group delete. Memberships without a device are skipped."""
    cascade_seq = when(_is_key_set("device_uid"), col("deleted_at")).alias(
        "group_cascade"
    )
    return lookup_join(memberships, deletions, "group_uid", "left").select(
        *memberships.columns, cascade_seq
    )


def _filter_not_deleted(df: DataFrame, deleted_at_col: str) -> DataFrame:
    return df.filter(isnull(deleted_at_col)).drop(deleted_at_col)


def delete_devices(
    devices: DataFrame, memberships: DataFrame, deletions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply the output of ``confirmed_device_deletions``. Returns the remaining devices and memberships."""
    remaining_devices = devices.join(
        deletions, col("uid") == col("device_uid"), "left_anti"
    )
    return remaining_devices, _filter_not_deleted(
        with_device_cascade(memberships, deletions), "device_cascade"
    )


def _delete_devices_by_action(
    action: str, devices: DataFrame, memberships: DataFrame, forms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    requests = with_current_values(accepted_forms(forms, action), devices)
    return delete_devices(devices, memberships, confirmed_device_deletions(requests))


def delete_static_devices(
    devices: DataFrame, memberships: DataFrame, forms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the devices confirmed by display name and IP address. Returns devices and memberships."""
    return _delete_devices_by_action(DELETE_STATIC, devices, memberships, forms)


def delete_dhcp_devices(
    devices: DataFrame, memberships: DataFrame, forms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the devices confirmed by hostname. Returns devices and memberships."""
    return _delete_devices_by_action(DELETE_DHCP, devices, memberships, forms)


def delete_groups(
    groups: DataFrame,
    memberships: DataFrame,
    forms: DataFrame,
    added_at: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Delete the groups confirmed by name, and their memberships that have a device. Returns both tables.

    ``added_at`` optionally names a column holding the ``seq`` of the form that added each membership.
    Memberships added after their group was deleted are retained.
    """
    deletions = confirmed_group_deletions(groups, forms)
    is_retained = isnull("group_cascade")
    if added_at is not None:
        is_retained |= col(added_at) >= col("group_cascade")
    remaining_memberships = (
        with_group_cascade(memberships, deletions)
        .filter(is_retained)
        .drop("group_cascade")
    )
    return (
        groups.join(deletions, col("uid") == col("group_uid"), "left_anti"),
        remaining_memberships,
    )


def remove_members(memberships: DataFrame, forms: DataFrame) -> DataFrame:
    """Delete memberships by key, except those without a device."""
    return _filter_not_deleted(_with_removal_seq(memberships, forms), "deleted_at")
