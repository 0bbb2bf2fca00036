"""Batch processing of mixed forms, with the same result as applying them sequentially.

No loop is needed, because there are only three order dependencies. A delete must match the name and
IP address resulting from earlier edits. A name becomes available as soon as its device is deleted. And a
new membership depends on whether its device and group were deleted before or after it was added. Once
the ``seq`` at which each row is deleted is known, everything else is a join.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leaselens.distributed.ordering import with_preceding_max
from leaselens.distributed.scratch import materialize
from leaselens.functions.text import folded
from leaselens.operators import additions, deletions, edits
from leaselens.operators.forms import (
    ADD_STATIC,
    DELETE_DHCP,
    DELETE_STATIC,
    EDIT_STATIC,
    SET_DISPLAY_NAME,
    accepted_forms,
    with_referenced_device_uid,
    is_action,
)
from leaselens.operators.keys import AvailableKeys

EDITED_TABLES = ("devices", "device_groups", "memberships")


class BatchResult(NamedTuple):
    """Updated ``tables`` and their ``additions``, keyed by table name. Additions include rows deleted by a later form."""

    tables: dict[str, DataFrame]
    additions: dict[str, additions.Addition]


def apply_form_batch(
    tables: Mapping[str, DataFrame],
    forms: DataFrame,
    as_of: datetime,
    available_keys: Mapping[str, AvailableKeys],
    max_visible_uids: Mapping[str, int] | None = None,
) -> BatchResult:
    """Apply the valid forms in ``seq`` order; on a tie device forms come first, then group, then member forms.

    New rows get the lowest ``available_keys`` of their tables. A key in a form never refers to a row
    inserted by this batch, since the submitter can't have seen it. ``max_visible_uids`` extends
    that rule to earlier batches: existing rows with higher keys can't be referenced either.
    """
    max_visible_uids = max_visible_uids or {
        name: keys.above for name, keys in available_keys.items()
    }
    devices, groups, memberships = (tables[name] for name in EDITED_TABLES)

    def filter_visible(df: DataFrame, table_name: str) -> DataFrame:
        return df.filter(col("uid") <= max_visible_uids[table_name])

    device_forms, group_forms, member_forms = (
        filter_visible(forms, name) for name in EDITED_TABLES
    )
    device_deletions = materialize(resolve_device_deletions(devices, device_forms))
    requests = {
        "devices": additions.build_static_device_requests(
            devices, forms, as_of, device_deletions
        ),
        "device_groups": additions.build_group_requests(forms),
        "memberships": additions.build_member_requests(
            filter_visible(devices, "devices"), forms, device_deletions
        ),
    }
    inserts = additions.process_insert_requests(tables, requests, available_keys)
    new_devices, new_groups, new_memberships = inserts.values()

    updated_memberships = deletions.remove_members(
        memberships, member_forms
    ).unionByName(new_memberships.rows, allowMissingColumns=True)
    remaining_devices, updated_memberships = deletions.delete_devices(
        devices, updated_memberships, device_deletions
    )
    remaining_groups, updated_memberships = deletions.delete_groups(
        groups, updated_memberships, group_forms, added_at="form_seq"
    )
    updated_tables = (
        new_devices.appended_to(
            edits.edit_devices(remaining_devices, device_forms, as_of)
        ),
        new_groups.appended_to(edits.edit_groups(remaining_groups, group_forms)),
        updated_memberships.drop("form_seq"),
    )
    return BatchResult(dict(zip(EDITED_TABLES, updated_tables, strict=True)), inserts)


def resolve_device_deletions(devices: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the ``seq`` at which each device is deleted, validating every request against the preceding edits."""
    history = accepted_forms(
        forms, EDIT_STATIC, SET_DISPLAY_NAME, DELETE_STATIC, DELETE_DHCP
    )
    history = with_preceding_max(
        history.select("uid", "seq", "action", "display_name", "hostname", "ip"),
        "uid",
        ["seq"],
        renamed=edits.name_change(),
        moved=edits.address_change(),
    )
    requests = deletions.with_current_values(
        history.filter(is_action(DELETE_STATIC, DELETE_DHCP)), devices
    )
    edited_values = {
        "current_name": edits.apply_last_change("current_name", "renamed"),
        "current_ip": edits.apply_last_change("current_ip", "moved"),
    }
    return deletions.confirmed_device_deletions(requests.withColumns(edited_values))


def extract_device_references(forms: DataFrame) -> DataFrame:
    """Return the distinct device references in the forms: a ``uid``, or the ``mac_key`` of a requested manual device."""
    mac_keys = accepted_forms(forms, ADD_STATIC).select(
        folded(additions.static_mac()).alias("mac_key")
    )
    return (
        with_referenced_device_uid(forms)
        .select("uid")
        .unionByName(mac_keys, allowMissingColumns=True)
        .distinct()
    )


def get_referenced_devices(devices: DataFrame, references: DataFrame) -> DataFrame:
    """Return the devices matching ``extract_device_references``. No others can affect or be affected by those forms."""
    by_uid = devices.join(references.select("uid"), "uid", "left_semi")
    by_mac = devices.join(
        references.select("mac_key"), folded("mac") == col("mac_key"), "left_semi"
    )
    return by_uid.unionByName(by_mac).distinct()


def build_device_changeset(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of ``after``, plus an ``is_deleted`` tombstone with the key and MAC of each deleted device."""
    joined = before.select("uid", "mac").join(
        after.withColumn("is_deleted", lit(False)), ["uid", "mac"], "full"
    )
    return joined.fillna(True, ["is_deleted"])
