"""Apply admin forms to the registry with exactly-once semantics.

Two log tables are committed with the data: ``handled_forms``, which prevents a form from being applied
twice, and ``added_rows``, which records the key assigned to each inserted row and the form that added it.
Forms that are invalid or rejected by the registry are quarantined under ``forms``.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ranges import batch_range_filter
from leaselens.distributed.scratch import materialize, scratch_table
from leaselens.operators import additions, deletions, edits
from leaselens.operators import forms as actions
from leaselens.operators.form_batches import (
    EDITED_TABLES,
    apply_form_batch,
    build_device_changeset,
    extract_device_references,
    get_referenced_devices,
)
from leaselens.operators.forms import accepted_forms, is_action, rejected_forms
from leaselens.operators.groups import select_group_keys
from leaselens.operators.keys import AvailableKeys
from leaselens.session import run_concurrently
from leaselens.sources.device_buckets import get_bucket_count, merge_into_buckets
from leaselens.sources.quarantine import quarantine
from leaselens.sources.registry import (
    ADDED_ROWS,
    DETACHED_MEMBERSHIPS,
    get_free_keys,
    get_key_high_water_marks,
    load_registry,
    advance_key_high_water_mark,
    save_registry,
)
from leaselens.sources.store import Store

HANDLED_FORMS = "handled_forms"

# Gap between known group keys and those assigned by a stream, so that a mistyped key is unlikely to match a new group.
GROUP_KEY_GAP = 1_000_000

_FORM_KEY = ["form_table", "seq"]

# The actions that can modify each table.
_CASCADING_ACTIONS = (actions.DELETE_STATIC, actions.DELETE_DHCP, actions.DELETE_GROUP)
_ACTIONS_BY_TABLE = {
    "devices": actions.ACTIONS["device_changes"],
    "device_groups": actions.ACTIONS["group_changes"],
    "memberships": (*actions.ACTIONS["member_changes"], *_CASCADING_ACTIONS),
}


@contextmanager
def _new_forms_transaction(registry: Store, forms: DataFrame) -> Iterator[DataFrame]:
    """Open a transaction and yield the deduplicated, unprocessed forms. They are marked as handled on commit."""
    with registry.transaction():
        pending_df = forms.dropDuplicates(_FORM_KEY)
        if registry.paths(HANDLED_FORMS):
            handled_df = registry.read(HANDLED_FORMS).filter(
                batch_range_filter(forms, "seq")
            )
            pending_df = pending_df.join(handled_df, _FORM_KEY, "left_anti")
        pending_df = materialize(pending_df)
        quarantine(registry, "forms", rejected_forms(pending_df))
        registry.log(HANDLED_FORMS, pending_df.select(*_FORM_KEY))
        yield pending_df


def _record_additions(
    registry: Store, additions_by_table: Mapping[str, additions.Addition]
) -> None:
    for table_name, addition in additions_by_table.items():
        registry.log(
            ADDED_ROWS,
            addition.rows.select(
                lit(table_name).alias("table_name"), "uid", "form_seq"
            ),
        )
        advance_key_high_water_mark(registry, table_name, addition.highest)
    quarantine(
        registry,
        "forms",
        reduce(
            DataFrame.union,
            (addition.refused for addition in additions_by_table.values()),
        ),
    )


def _affected_tables(forms: DataFrame) -> list[str]:
    affected_flags = forms.agg(
        *(bool_or(is_action(*_ACTIONS_BY_TABLE[name])) for name in EDITED_TABLES)
    ).first()
    return list(compress(EDITED_TABLES, affected_flags))


def _load_devices_for_edit(
    registry: Store, forms: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], None]]:
    """Return the devices to apply the forms to, and a callback that saves the updated devices.

    If the table is bucketed, only the devices that the forms reference are loaded and later merged back. The
    references are written to scratch first, so that Spark knows their size and can broadcast them if they are small.
    """
    if not get_bucket_count(registry):
        return registry.read("devices"), lambda after_df: save_registry(
            registry, {"devices": after_df}
        )
    references_df = scratch_table(extract_device_references(forms))
    before_df = scratch_table(
        get_referenced_devices(registry.read("devices"), references_df)
    )
    # Allow two changes per reference, since a name can be released and then reused.
    return before_df, lambda after_df: merge_into_buckets(
        registry, build_device_changeset(before_df, after_df), 2 * references_df.count()
    )


def apply_admin_changes(
    registry: Store,
    forms: DataFrame,
    as_of: datetime,
    max_known_keys: Mapping[str, int] | None = None,
) -> None:
    """Apply forms of all action types in arrival order (see ``apply_form_batch``) and save the affected tables.

    New groups get keys that no form references. Passing ``max_known_keys`` means that more forms will follow, so
    new keys are also offset well beyond the known group keys. If a later form still references such a key,
    its membership is created but logged as detached and grants no access (see ``load_groups``).
    """
    with _new_forms_transaction(registry, forms) as pending_df:
        referenced_groups_df = accepted_forms(pending_df, actions.ADD_MEMBER).select(
            "group_uid"
        )
        if max_known_keys:
            advance_key_high_water_mark(
                registry,
                "device_groups",
                max_known_keys["device_groups"] + GROUP_KEY_GAP,
            )
        free_keys, affected_tables, (devices_df, save_devices) = run_concurrently(
            registry.spark,
            lambda: get_free_keys(
                registry, *EDITED_TABLES, new_links=referenced_groups_df
            ),
            lambda: _affected_tables(pending_df),
            lambda: _load_devices_for_edit(registry, pending_df),
        )
        result = apply_form_batch(
            load_registry(registry) | {"devices": devices_df},
            pending_df,
            as_of,
            free_keys,
            max_known_keys,
        )
        save_registry(
            registry,
            {
                name: result.tables[name]
                for name in affected_tables
                if name != "devices"
            },
        )
        if "devices" in affected_tables:
            save_devices(result.tables["devices"])
        _record_additions(registry, result.additions)
        if max_known_keys:
            new_groups_df = registry.read("device_groups").filter(
                col("uid") > max_known_keys["device_groups"]
            )
            detached_df = lookup_join(
                result.additions["memberships"].rows,
                select_group_keys(new_groups_df),
                "group_uid",
                "left_semi",
            )
            registry.log(DETACHED_MEMBERSHIPS, detached_df.select("uid"))


def apply_bulk_change(
    registry: Store, forms: DataFrame, action: str, as_of: datetime
) -> None:
    """Apply only the forms for one action. No ordering is needed, and inserts are append-only except for bucket rewrites."""

    def get_table_free_keys(table_name: str) -> AvailableKeys:
        return get_free_keys(registry, table_name)[table_name]

    def save_addition(table_name: str, addition: additions.Addition) -> None:
        if table_name == "devices" and get_bucket_count(registry):
            save_devices(addition.appended_to(devices_df))
        else:
            registry.append(table_name, addition.rows)
        _record_additions(registry, {table_name: addition})

    def save_after_delete(**tables: DataFrame) -> None:
        get_key_high_water_marks(registry, *tables)
        if "devices" in tables:
            save_devices(tables.pop("devices"))
        save_registry(registry, tables)

    with _new_forms_transaction(
        registry, forms.filter(is_action(action))
    ) as pending_df:
        devices_df, save_devices = _load_devices_for_edit(registry, pending_df)
        groups_df, memberships_df = registry.read("device_groups"), registry.read(
            "memberships"
        )
        match action:
            case actions.ADD_STATIC:
                save_addition(
                    "devices",
                    additions.add_static_devices(
                        devices_df, pending_df, as_of, get_table_free_keys("devices")
                    ),
                )
            case actions.ADD_GROUP:
                save_addition(
                    "device_groups",
                    additions.add_groups(
                        groups_df, pending_df, get_table_free_keys("device_groups")
                    ),
                )
            case actions.ADD_MEMBER:
                save_addition(
                    "memberships",
                    additions.add_members(
                        memberships_df,
                        devices_df,
                        pending_df,
                        get_table_free_keys("memberships"),
                    ),
                )
            case actions.EDIT_STATIC:
                save_devices(edits.edit_static_devices(devices_df, pending_df, as_of))
            case actions.SET_DISPLAY_NAME:
                save_devices(edits.set_display_names(devices_df, pending_df))
            case actions.EDIT_GROUP:
                registry.replace(
                    "device_groups", edits.edit_groups(groups_df, pending_df)
                )
            case actions.DELETE_STATIC:
                devices_df, memberships_df = deletions.delete_static_devices(
                    devices_df, memberships_df, pending_df
                )
                save_after_delete(devices=devices_df, memberships=memberships_df)
            case actions.DELETE_DHCP:
                devices_df, memberships_df = deletions.delete_dhcp_devices(
                    devices_df, memberships_df, pending_df
                )
                save_after_delete(devices=devices_df, memberships=memberships_df)
            case actions.DELETE_GROUP:
                groups_df, memberships_df = deletions.delete_groups(
                    groups_df, memberships_df, pending_df
                )
                save_after_delete(device_groups=groups_df, memberships=memberships_df)
            case actions.REMOVE_MEMBER:
                save_after_delete(
                    memberships=deletions.remove_members(memberships_df, pending_df)
                )
            case _:
                raise ValueError(f"unknown action {action!r}")


def read_with_origin(registry: Store, table_name: str) -> DataFrame:
    """Read a table with each row's ``origin``: ``added`` if a form inserted it, otherwise ``stored``.

    ``origin_id`` is the form's ``seq`` for an added row, and the row's own key for a stored row.
    """
    with registry.transaction():
        table_df = registry.read(table_name)
        added_df = registry.read(ADDED_ROWS).filter(col("table_name") == table_name)
    return table_df.join(added_df, "uid", "left").select(
        when(isnull("form_seq"), "stored").otherwise("added").alias("origin"),
        coalesce("form_seq", "uid").alias("origin_id"),
        *table_df.columns,
    )


def rows_with_origin(registry: Store) -> DataFrame:
    """Return the audit view: the union of the three edited tables in a common schema, with each row's origin."""
    column_renames = {"display_name": "name", "group_name": "name"}
    with registry.transaction():
        table_dfs = [
            read_with_origin(registry, name)
            .withColumnsRenamed(column_renames)
            .withColumn("table_name", lit(name))
            for name in EDITED_TABLES
        ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )
    detail_cols = (
        "mac",
        "name",
        "ip_num",
        "lease_time",
        "description",
        "device_uid",
        "group_uid",
    )
    return combined_df.select("table_name", "origin", "origin_id", "uid", *detail_cols)
