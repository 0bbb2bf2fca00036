"""Bulk inserts of manual devices, groups and memberships. Forms come from ``union_forms``.

New rows are assigned keys in form order, from ``available_keys`` if provided (see ``assign_uids``). If the same
batch also deletes devices, ``deletions`` (from ``confirmed_device_deletions``) gives the ``seq`` of each deletion.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, struct, when

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import materialize
from leaselens.functions.addresses import parse_address
from leaselens.functions.devices import SOURCE_MANUAL
from leaselens.functions.text import folded
from leaselens.functions.times import timestamp_ntz_literal
from leaselens.operators.forms import ADD_GROUP, ADD_MEMBER, ADD_STATIC, accepted_forms
from leaselens.operators.keys import AvailableKeys, allocate_keys, get_available_keys
from leaselens.operators.rejects import extract_rejected_rows
from leaselens.schemas import COMBINED_FORM_SCHEMA

# Manual devices have no hardware address, so this prefix plus the name is used as a synthetic MAC.
STATIC_MAC_PREFIX = "st"


class Addition(NamedTuple):
    """Insert result: new ``rows`` with their ``form_seq``, valid but rejected forms (``refused``), and the ``highest`` key."""

    rows: DataFrame
    refused: DataFrame
    highest: int

    def appended_to(self, table: DataFrame) -> DataFrame:
        """Return ``table`` with the new rows appended."""
        return table.unionByName(self.rows.select(*table.columns))


def process_insert_requests(
    tables: Mapping[str, DataFrame],
    requests: Mapping[str, DataFrame],
    available_keys: Mapping[str, AvailableKeys],
) -> dict[str, Addition]:
    """Convert each table's insert requests into new rows. Validation and key allocation run for all tables together."""
    tagged_requests = [
        df.withColumnRenamed("row", name) for name, df in requests.items()
    ]
    all_requests = materialize(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            tagged_requests,
        )
    )
    by_table = {name: all_requests.filter(isnotnull(name)) for name in requests}
    accepted = {
        name: by_table[name]
        .filter(isnull("rejected"))
        .selectExpr(f"{name}.*", "seq AS form_seq")
        for name in by_table
    }
    return {
        name: Addition(
            tables[name].limit(0).unionByName(rows, allowMissingColumns=True),
            extract_rejected_rows(by_table[name]),
            max_key,
        )
        for name, (rows, max_key) in allocate_keys(
            accepted, ["form_seq"], available_keys
        ).items()
    }


def _process_table_inserts(
    name: str,
    table: DataFrame,
    requests: DataFrame,
    available_keys: AvailableKeys | None,
) -> Addition:
    return process_insert_requests(
        {name: table},
        {name: requests},
        {name: available_keys or get_available_keys(table)},
    )[name]


def _build_insert_requests(
    forms: DataFrame, row: Column, reject_reason: Column
) -> DataFrame:
    """Select each form's ``seq``, the ``row`` to insert, and the form itself as ``rejected`` if it has a reject reason."""
    rejected = when(
        reject_reason.isNotNull(),
        struct(*COMBINED_FORM_SCHEMA.names, reject_reason.alias("reject_reason")),
    )
    return forms.select("seq", row.alias("row"), rejected.alias("rejected"))


def _with_deletion_time(devices: DataFrame, deletions: DataFrame | None) -> DataFrame:
    devices = devices.withColumnRenamed("uid", "device_uid")
    if deletions is None:
        return devices.withColumn("deleted_at", lit(None).cast("long"))
    return devices.join(deletions, "device_uid", "left")


def static_mac() -> Column:
    """Return the synthetic MAC for an ``add_static`` form."""
    return concat(lit(STATIC_MAC_PREFIX), "display_name")


def build_static_device_requests(
    devices: DataFrame,
    forms: DataFrame,
    as_of: datetime,
    deletions: DataFrame | None = None,
) -> DataFrame:
    """Build manual device inserts dated ``as_of``. The first form for an available name wins; others are ``name_taken``."""
    mac = static_mac()
    add_forms = accepted_forms(forms, ADD_STATIC).withColumn("mac_key", folded(mac))
    existing_macs = _with_deletion_time(devices, deletions).select(
        folded("mac").alias("mac_key"), col("device_uid").alias("owner"), "deleted_at"
    )
    eligible = lookup_join(add_forms, existing_macs, "mac_key", "left").filter(
        isnull("owner") | (col("deleted_at") < col("seq"))
    )
    resolved = lookup_join(
        add_forms,
        eligible.groupBy("mac_key").agg(F.min("seq").alias("winner")),
        "mac_key",
        "left",
    )
    row = struct(
        mac.alias("mac"),
        "display_name",
        parse_address("ip").alias("ip_num"),
        timestamp_ntz_literal(as_of).alias("lease_time"),
        lit(SOURCE_MANUAL).alias("source"),
    )
    return _build_insert_requests(
        resolved, row, when(~col("winner").eqNullSafe(col("seq")), "name_taken")
    )


def build_group_requests(forms: DataFrame) -> DataFrame:
    """Build insert requests for groups. Duplicate names are allowed, so none is rejected."""
    row = struct("group_name", "description")
    return _build_insert_requests(
        accepted_forms(forms, ADD_GROUP), row, lit(None).cast("string")
    )


def build_member_requests(
    devices: DataFrame, forms: DataFrame, deletions: DataFrame | None = None
) -> DataFrame:
    """Build insert requests for memberships. Only an ``unknown_device`` is rejected; duplicate pairs are allowed."""
    known_devices = _with_deletion_time(devices, deletions).select(
        "device_uid", "deleted_at", lit(True).alias("is_known")
    )
    joined = lookup_join(
        accepted_forms(forms, ADD_MEMBER), known_devices, "device_uid", "left"
    )
    reject_reason = when(
        isnull("is_known") | (col("deleted_at") <= col("seq")), "unknown_device"
    )
    return _build_insert_requests(
        joined, struct("device_uid", "group_uid"), reject_reason
    )


def add_static_devices(
    devices: DataFrame,
    forms: DataFrame,
    as_of: datetime,
    available_keys: AvailableKeys | None = None,
) -> Addition:
    """Insert the manual devices accepted by ``build_static_device_requests``."""
    return _process_table_inserts(
        "devices",
        devices,
        build_static_device_requests(devices, forms, as_of),
        available_keys,
    )


def add_groups(
    groups: DataFrame, forms: DataFrame, available_keys: AvailableKeys | None = None
) -> Addition:
    """Create one group per valid form."""
    return _process_table_inserts(
        "device_groups", groups, build_group_requests(forms), available_keys
    )


def add_members(
    memberships: DataFrame,
    devices: DataFrame,
    forms: DataFrame,
    available_keys: AvailableKeys | None = None,
) -> Addition:
    """Insert the memberships accepted by ``build_member_requests``."""
    return _process_table_inserts(
        "memberships",
        memberships,
        build_member_requests(devices, forms),
        available_keys,
    )
