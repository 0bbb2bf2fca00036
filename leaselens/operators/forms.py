"""Admin forms: a common schema for all three form tables, and their validation rules."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from leaselens.functions.addresses import IPV4_PATTERN
from leaselens.schemas import COMBINED_FORM_SCHEMA

ADD_STATIC = "add_static"
EDIT_STATIC = "edit_static"
SET_DISPLAY_NAME = "set_display_name"
DELETE_STATIC = "delete_static"
DELETE_DHCP = "delete_dhcp"
ADD_GROUP = "add_group"
EDIT_GROUP = "edit_group"
DELETE_GROUP = "delete_group"
ADD_MEMBER = "add_member"
REMOVE_MEMBER = "remove_member"

# Allowed actions for each form table.
ACTIONS = {
    "device_changes": (
        ADD_STATIC,
        EDIT_STATIC,
        SET_DISPLAY_NAME,
        DELETE_STATIC,
        DELETE_DHCP,
    ),
    "group_changes": (ADD_GROUP, EDIT_GROUP, DELETE_GROUP),
    "member_changes": (ADD_MEMBER, REMOVE_MEMBER),
}

MAX_NAME_LENGTH = 50

_IS_KNOWN_ACTION_SQL = " OR ".join(
    f"(form_table = '{table}' AND action IN {actions})"
    for table, actions in ACTIONS.items()
)
_IS_STATIC_ACTION_SQL = f"action IN ('{ADD_STATIC}', '{EDIT_STATIC}')"
_REJECT_REASON_SQL = f"""
    CASE
        WHEN ({_IS_KNOWN_ACTION_SQL}) IS NOT TRUE THEN 'unknown_action'
        WHEN action = '{ADD_MEMBER}' AND (group_uid IS NULL OR device_uid IS NULL) THEN 'missing_key'
        WHEN action NOT IN ('{ADD_STATIC}', '{ADD_GROUP}', '{ADD_MEMBER}') AND uid IS NULL THEN 'missing_key'
        WHEN {_IS_STATIC_ACTION_SQL} AND (length(display_name) BETWEEN 1 AND {MAX_NAME_LENGTH}) IS NOT TRUE THEN 'bad_name'
        WHEN action = '{ADD_GROUP}' AND (length(group_name) BETWEEN 1 AND {MAX_NAME_LENGTH}) IS NOT TRUE THEN 'bad_name'
        WHEN {_IS_STATIC_ACTION_SQL} AND (ip RLIKE r'{IPV4_PATTERN}') IS NOT TRUE THEN 'bad_ip'
    END
"""


def union_forms(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union form tables, keyed by name, into the combined schema that the edit operators expect."""

    def align_schema(name: str, table: DataFrame) -> DataFrame:
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in COMBINED_FORM_SCHEMA
            if field.name not in table.columns
        }
        return table.withColumns({**missing_columns, "form_table": lit(name)}).select(
            *COMBINED_FORM_SCHEMA.names
        )

    return reduce(
        DataFrame.unionByName,
        (align_schema(name, table) for name, table in tables.items()),
    )


def is_action(*actions: str) -> Column:
    """Check whether a form's action is one of ``actions``."""
    return col("action").isin(*actions)


def validate_changes(forms: DataFrame) -> DataFrame:
    """Add a ``reject_reason``: ``unknown_action``, ``missing_key``, ``bad_name``, ``bad_ip`` or null.

    Values are validated as submitted, without trimming or registry lookups.
    """
    return forms.withColumn("reject_reason", expr(_REJECT_REASON_SQL))


def rejected_forms(forms: DataFrame) -> DataFrame:
    """Return the invalid forms, with their original values and a ``reject_reason``."""
    return validate_changes(forms).dropna(subset="reject_reason")


def accepted_forms(forms: DataFrame, *actions: str) -> DataFrame:
    """Return the valid forms whose action is one of ``actions``."""
    return forms.filter(is_action(*actions) & expr(_REJECT_REASON_SQL).isNull())


def with_referenced_device_uid(forms: DataFrame) -> DataFrame:
    """Return each device or member form, valid or not, with the ``uid`` of the device it references."""
    form_table = col("form_table")
    device_uid = when(form_table == "device_changes", col("uid")).when(
        form_table == "member_changes", col("device_uid")
    )
    return forms.select(
        "form_table", "seq", "group_uid", device_uid.alias("uid")
    ).dropna(subset="uid")
