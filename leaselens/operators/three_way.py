"""Three-way merge of the edits made in an installation into the registry.

Each row has up to three versions: *base* is the installation's last known state (see
``sources.baseline``), *theirs* is its current state, and *ours* is the registry's. Versions are
compared with null-safe equality, with timestamps truncated to whole seconds.

* Rows deleted in the installation are deleted along with their memberships. Rows deleted in the registry stay deleted.
* Fields changed in the installation are applied, except for MACs and membership foreign keys. IP address, hostname
  and lease time are merged as one field, the lease: if both sides changed it, theirs is applied only if it is later.
* Rows added in the installation are inserted with a new key, unless a device with the same MAC already exists.

Most rows are unchanged, so the diff is computed first and only edited rows are checkpointed and joined downstream.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.columns import null_as_false
from leaselens.functions.text import folded
from leaselens.operators.edits import apply_last_change
from leaselens.operators.installation import truncate_lease_time, truncate_to_seconds
from leaselens.operators.keys import AvailableKeys, KeyAllocation, allocate_keys
from leaselens.schemas import FOREIGN_KEYS, REGISTRY_SCHEMAS
from leaselens.session import run_concurrently

# Per table: the fields an installation may change, mapped to their columns, and the columns it may not change.
_MERGE_FIELDS = {
    "devices": {
        "vendor": ("vendor",),
        "display_name": ("display_name",),
        "source": ("source",),
        "lease": ("ip_num", "hostname", "lease_time"),
    },
    "device_groups": {"group_name": ("group_name",), "description": ("description",)},
    "memberships": {},
}
_IMMUTABLE_COLUMNS = {
    "devices": ("mac",),
    "device_groups": (),
    "memberships": ("device_uid", "group_uid"),
}


class MergedTable(NamedTuple):
    """The result of merging one table.

    Attributes:
        rows: The table after the merge.
        baseline: The baseline for the next merge.
        entered: The inserted rows, each with its source ``installed_uid``.
        conflicts: One row per ``field`` that the two sides changed to different values, with both values
            and whether the installation's value was applied (``taken``).
        refused: The installation's rows that were fully or partly rejected, with a ``reject_reason``.
    """

    rows: DataFrame
    baseline: DataFrame
    entered: KeyAllocation
    conflicts: DataFrame
    refused: DataFrame


def merge_installation(
    current: Mapping[str, DataFrame],
    baselines: Mapping[str, DataFrame],
    installed: Mapping[str, DataFrame],
    available_keys: Mapping[str, AvailableKeys],
) -> dict[str, MergedTable]:
    """Merge an installation's devices, groups and memberships into the ``current`` registry tables."""
    theirs = {table: truncate_lease_time(installed[table]) for table in _MERGE_FIELDS}
    tasks = [
        lambda table=table: scratch_table(
            _diff_against_baseline(current[table], baselines[table], theirs[table])
        )
        for table in _MERGE_FIELDS
    ]
    edits = dict(
        zip(
            _MERGE_FIELDS,
            run_concurrently(current["devices"].sparkSession, *tasks),
            strict=True,
        )
    )
    edits["devices"] = scratch_table(
        _match_added_devices_by_mac(edits["devices"], current["devices"])
    )

    def merge_table(
        table: str, df: DataFrame, allocation: KeyAllocation
    ) -> MergedTable:
        df = _apply_edits(table, df, edits[table]).unionByName(
            allocation.rows.drop("installed_uid")
        )
        baseline = _build_next_baseline(baselines[table], edits[table], allocation.rows)
        return MergedTable(
            df,
            baseline,
            allocation,
            _find_conflicts(table, edits[table]),
            _find_rejected_edits(table, edits[table]),
        )

    allocations = allocate_keys(
        {table: _get_added_rows(edits[table]) for table in FOREIGN_KEYS},
        ["installed_uid"],
        available_keys,
    )
    result = {
        table: merge_table(table, current[table], allocation)
        for table, allocation in allocations.items()
    }

    memberships = current["memberships"]
    new_memberships = _get_added_rows(edits["memberships"]).withColumn(
        "theirs", struct("*")
    )
    for table, foreign_key in FOREIGN_KEYS.items():
        memberships = lookup_join(
            memberships,
            _get_deleted_keys(edits[table]).toDF(foreign_key),
            foreign_key,
            "left_anti",
        )
        key_mapping = _get_surviving_keys(result[table], theirs[table]).toDF(
            foreign_key, "target"
        )
        new_memberships = (
            lookup_join(new_memberships, key_mapping, foreign_key, "left")
            .withColumn(foreign_key, col("target"))
            .drop("target")
        )
    reject_reason = when(isnull("device_uid"), "unknown_device").when(
        isnull("group_uid"), "unknown_group"
    )
    new_memberships = scratch_table(
        new_memberships.withColumn("reject_reason", reject_reason)
    )
    valid_memberships = new_memberships.filter(isnull("reject_reason")).drop(
        "theirs", "reject_reason"
    )
    orphans = new_memberships.filter(isnotnull("reject_reason")).select(
        "theirs.*", "reject_reason"
    )

    [allocation] = allocate_keys(
        {"memberships": valid_memberships}, ["installed_uid"], available_keys
    ).values()
    merged = merge_table("memberships", memberships, allocation)
    return result | {
        "memberships": merged._replace(refused=merged.refused.unionByName(orphans))
    }


def _diff_against_baseline(
    current: DataFrame, baseline: DataFrame, installed: DataFrame
) -> DataFrame:
    """Return each ``installed_uid`` whose row differs from the baseline, with its ``uid`` and all three versions."""
    theirs = installed.select(
        col("uid").alias("installed_uid"), struct("*").alias("theirs")
    )
    base = baseline.selectExpr(
        "installed_uid", "uid", "row AS base", "true AS is_known"
    )
    is_edited = isnotnull("base") & ~col("base").eqNullSafe(col("theirs"))
    diff = (
        base.join(theirs, "installed_uid", "full")
        .filter(isnull("is_known") | is_edited)
        .drop("is_known")
    )
    with_ours = lookup_join(
        diff, current.select("uid", struct("*").alias("ours")), "uid", "left"
    )
    return with_ours.withColumn("is_namesake", lit(False))


def _match_added_devices_by_mac(edits: DataFrame, devices: DataFrame) -> DataFrame:
    """Match each added device to the non-deleted registry device with the same MAC, if any.

    A match means that both sides have seen the same device. It is flagged with ``is_namesake``.
    """
    remaining_devices = devices.join(_get_deleted_keys(edits), "uid", "left_anti")
    devices_by_mac = remaining_devices.select(
        folded("mac").alias("mac_key"), struct("*").alias("namesake")
    )
    added_mac = when(isnull("base"), folded("theirs.mac"))
    matched = lookup_join(
        edits.withColumn("mac_key", added_mac), devices_by_mac, "mac_key", "left"
    )
    resolved_columns = {
        "uid": coalesce("uid", "namesake.uid"),
        "ours": coalesce("ours", "namesake"),
    }
    return matched.withColumns(
        resolved_columns | {"is_namesake": isnotnull("namesake")}
    ).select(*edits.columns)


def _get_deleted_keys(edits: DataFrame) -> DataFrame:
    return edits.filter(isnull("theirs")).select("uid").dropna()


def _get_added_rows(edits: DataFrame) -> DataFrame:
    return (
        edits.filter(isnull("base") & ~col("is_namesake"))
        .select("installed_uid", "theirs.*")
        .drop("uid")
    )


def _field_value(side: str, columns: tuple[str, ...]) -> Column:
    values = {name: col(side)[name] for name in columns}
    if "lease_time" in values:
        values["lease_time"] = truncate_to_seconds(values["lease_time"])
    return struct(*(value.alias(name) for name, value in values.items()))


def _has_changed(side: str, columns: tuple[str, ...]) -> Column:
    """Return whether ``side`` changed a field. For MAC-matched devices, only a non-null display name counts."""
    has_display_name = (
        isnotnull(f"{side}.display_name")
        if columns == ("display_name",)
        else lit(False)
    )
    differs = (
        isnotnull("base")
        & isnotnull(side)
        & ~_field_value(side, columns).eqNullSafe(_field_value("base", columns))
    )
    return when(col("is_namesake"), has_display_name).otherwise(differs)


def _should_take_theirs(columns: tuple[str, ...]) -> Column:
    if "lease_time" not in columns:
        return _has_changed("theirs", columns)
    is_later = null_as_false(col("theirs.lease_time") > col("ours.lease_time"))
    return _has_changed("theirs", columns) & (~_has_changed("ours", columns) | is_later)


def _apply_edits(table: str, df: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the installation's deletes and accepted field updates. Updates from MAC-matched devices take precedence."""
    updates = {
        column: when(
            _should_take_theirs(columns),
            struct("is_namesake", col("theirs")[column].alias("value")),
        )
        for columns in _MERGE_FIELDS[table].values()
        for column in columns
    }
    edits_by_uid = edits.groupBy("uid").agg(
        bool_or(isnull("theirs")).alias("is_deleted"),
        *(F.max(update).alias(f"new_{column}") for column, update in updates.items()),
    )
    remaining = df.join(edits_by_uid, "uid", "left").filter(
        ~null_as_false(col("is_deleted"))
    )
    updated = remaining.withColumns(
        {column: apply_last_change(column, f"new_{column}") for column in updates}
    )
    return updated.select(*REGISTRY_SCHEMAS[table].names)


def _build_next_baseline(
    baseline: DataFrame, edits: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Advance the baseline to the installation's current state, so that no edit is processed twice.

    A MAC-matched row supersedes any other baseline entries for the same device, whose ``row`` is set to null.
    """
    keyed_edits = edits.join(
        inserted.selectExpr("installed_uid", "uid AS new_uid"), "installed_uid", "left"
    )
    upserts = keyed_edits.dropna(subset="theirs").select(
        "installed_uid", coalesce("uid", "new_uid"), "theirs"
    )
    next_baseline = baseline.join(edits, "installed_uid", "left_anti").union(upserts)
    mac_matches = edits.filter("is_namesake").selectExpr(
        "uid", "installed_uid AS namesake"
    )
    row = when(
        ~null_as_false(col("installed_uid") != col("namesake")), col("row")
    ).alias("row")
    return lookup_join(next_baseline, mac_matches, "uid", "left").select(
        "installed_uid", "uid", row
    )


def _get_surviving_keys(merged: MergedTable, installed: DataFrame) -> DataFrame:
    """Return the ``installed_uid`` to ``uid`` mapping for rows that exist on both sides after the merge."""
    in_installation = merged.baseline.join(
        installed.selectExpr("uid AS installed_uid"), "installed_uid", "left_semi"
    )
    return in_installation.join(merged.rows.select("uid"), "uid", "left_semi").select(
        "installed_uid", "uid"
    )


def _find_conflicts(table: str, edits: DataFrame) -> DataFrame:
    def format_value(side: str, columns: tuple[str, ...]) -> Column:
        return (
            to_json(_field_value(side, columns))
            if len(columns) > 1
            else col(side)[columns[0]]
        )

    def detect_conflict(field: str, columns: tuple[str, ...]) -> Column:
        differs = ~_field_value("ours", columns).eqNullSafe(
            _field_value("theirs", columns)
        )
        details = struct(
            lit(field),
            format_value("ours", columns),
            format_value("theirs", columns),
            _should_take_theirs(columns),
        )
        return when(
            _has_changed("ours", columns) & _has_changed("theirs", columns) & differs,
            details.cast(conflict_type),
        )

    conflict_type = "struct<field: string, registry_value: string, installation_value: string, taken: boolean>"
    conflicts = array(
        *(detect_conflict(*field) for field in _MERGE_FIELDS[table].items())
    ).cast(f"array<{conflict_type}>")
    return edits.select("uid", "installed_uid", inline(array_compact(conflicts)))


def _find_rejected_edits(table: str, edits: DataFrame) -> DataFrame:
    checks = [
        when(_has_changed("theirs", (column,)), f"{column}_changed")
        for column in _IMMUTABLE_COLUMNS[table]
    ]
    for field, columns in _MERGE_FIELDS[table].items():
        checks.append(
            when(
                _has_changed("theirs", columns) & ~_should_take_theirs(columns),
                f"{field}_not_later",
            )
        )
    reject_reasons = when(isnull("ours"), lit(["not_in_registry"])).otherwise(
        array_compact(array(*checks))
    )
    updates = edits.dropna(subset=["base", "theirs"])
    return updates.select(
        "installed_uid", "theirs.*", explode(reject_reasons).alias("reject_reason")
    ).drop("uid")
