"""Bulk updates of devices and groups. Valid forms for the same row are resolved by last-write-wins."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from leaselens.functions.addresses import parse_address
from leaselens.functions.times import timestamp_ntz_literal
from leaselens.operators.forms import (
    EDIT_GROUP,
    EDIT_STATIC,
    SET_DISPLAY_NAME,
    accepted_forms,
    is_action,
)


def column_change(value: Column, *actions: str) -> Column:
    """Return a ``(seq, value)`` struct for forms with one of ``actions``, else null. Its max is the latest change."""
    return when(is_action(*actions), struct("seq", value.alias("value")))


def apply_last_change(current_col: str, change_col: str) -> Column:
    """Return the latest change's value, or the current value if there is no change. A change may write null."""
    return when(isnull(change_col), col(current_col)).otherwise(
        col(change_col)["value"]
    )


def name_change() -> Column:
    """Return the change that a device form makes to ``display_name``."""
    return column_change(col("display_name"), EDIT_STATIC, SET_DISPLAY_NAME)


def address_change() -> Column:
    """Return the change that a device form makes to ``ip_num``."""
    return column_change(parse_address("ip"), EDIT_STATIC)


def _apply_edits(table: DataFrame, forms: DataFrame, **changes: Column) -> DataFrame:
    latest_changes = forms.groupBy("uid").agg(
        *(F.max(change).alias(f"new_{name}") for name, change in changes.items())
    )
    updated = table.join(latest_changes, "uid", "left").withColumns(
        {name: apply_last_change(name, f"new_{name}") for name in changes}
    )
    return updated.select(*table.columns)


def edit_devices(devices: DataFrame, forms: DataFrame, as_of: datetime) -> DataFrame:
    """Apply ``edit_static`` and ``set_display_name`` forms together, since they can be interleaved."""
    return _apply_edits(
        devices,
        accepted_forms(forms, EDIT_STATIC, SET_DISPLAY_NAME),
        display_name=name_change(),
        ip_num=address_change(),
        lease_time=column_change(timestamp_ntz_literal(as_of), EDIT_STATIC),
    )


def edit_static_devices(
    devices: DataFrame, forms: DataFrame, as_of: datetime
) -> DataFrame:
    """Update device names and IP addresses and set ``lease_time`` to ``as_of``. The synthetic MAC keeps the old name."""
    return edit_devices(devices, forms.filter(is_action(EDIT_STATIC)), as_of)


def set_display_names(devices: DataFrame, forms: DataFrame) -> DataFrame:
    """Set display names exactly as submitted: an empty string counts as a name, and null clears it."""
    return _apply_edits(
        devices, accepted_forms(forms, SET_DISPLAY_NAME), display_name=name_change()
    )


def edit_groups(groups: DataFrame, forms: DataFrame) -> DataFrame:
    """Set descriptions exactly as submitted. Group names are immutable."""
    return _apply_edits(
        groups,
        accepted_forms(forms, EDIT_GROUP),
        description=column_change(col("description"), EDIT_GROUP),
    )
