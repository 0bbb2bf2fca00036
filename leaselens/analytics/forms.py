"""Per-form outcome report. Batch runs can't show messages to a user, so outcomes are reported here instead."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import materialize
from leaselens.operators import additions, deletions
from leaselens.operators import forms as actions
from leaselens.operators.form_batches import EDITED_TABLES, resolve_device_deletions
from leaselens.operators.forms import is_action, validate_changes
from leaselens.operators.rejects import extract_rejected_rows


def form_outcomes(
    tables: Mapping[str, DataFrame], forms: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each form's ``outcome`` from a dry run that applies all forms in order. No tables are modified.

    The outcome is ``applied``, the reject reason for an invalid form, ``name_taken`` or ``unknown_device`` for a
    rejected addition, or one of ``unknown_row``, ``already_deleted`` and ``not_confirmed``.
    """
    devices = tables["devices"]
    device_deletions = materialize(resolve_device_deletions(devices, forms))
    deletion_events = _row_deletion_events(tables, forms, device_deletions)
    rejected_additions = extract_rejected_rows(
        additions.build_static_device_requests(devices, forms, as_of, device_deletions)
    ).union(
        extract_rejected_rows(
            additions.build_member_requests(devices, forms, device_deletions)
        )
    )

    join_keys = ["form_table", "seq"]
    validated = validate_changes(forms).join(
        rejected_additions.select(*join_keys, col("reject_reason").alias("refusal")),
        join_keys,
        "left",
    )
    seq = col("seq")
    deleted_at = col("deleted_at")
    is_delete = is_action(
        actions.DELETE_STATIC,
        actions.DELETE_DHCP,
        actions.DELETE_GROUP,
        actions.REMOVE_MEMBER,
    )
    apply_status = (
        when(
            is_action(actions.ADD_STATIC, actions.ADD_GROUP, actions.ADD_MEMBER),
            "applied",
        )
        .when(isnull("stored"), "unknown_row")
        .when((deleted_at < seq) | (col("cascaded_at") <= seq), "already_deleted")
        .when(is_delete & ~deleted_at.eqNullSafe(seq), "not_confirmed")
        .otherwise("applied")
    )
    outcome = coalesce("reject_reason", "refusal", apply_status).alias("outcome")
    return lookup_join(
        validated, deletion_events, ["form_table", "uid"], "left"
    ).select(*join_keys, "action", outcome)


def _row_deletion_events(
    tables: Mapping[str, DataFrame], forms: DataFrame, device_deletions: DataFrame
) -> DataFrame:
    """Return when each stored row is deleted by a form or by a cascade, keyed by ``form_table`` and ``uid``."""

    def build_events(
        form_table: str,
        df: DataFrame,
        deleted_rows: DataFrame,
        cascaded_at_expr: str = "NULL",
    ) -> DataFrame:
        return df.join(deleted_rows, "uid", "left").selectExpr(
            f"'{form_table}' AS form_table",
            "uid",
            "true AS stored",
            "deleted_at",
            f"{cascaded_at_expr} AS cascaded_at",
        )

    devices, groups, memberships = (tables[name] for name in EDITED_TABLES)
    group_deletions = deletions.confirmed_group_deletions(groups, forms)
    membership_deletions = deletions.confirmed_member_removals(memberships, forms)
    memberships_with_cascades = deletions.with_group_cascade(
        deletions.with_device_cascade(memberships, device_deletions), group_deletions
    )
    return (
        build_events(
            "device_changes",
            devices,
            device_deletions.withColumnRenamed("device_uid", "uid"),
        )
        .union(
            build_events(
                "group_changes",
                groups,
                group_deletions.withColumnRenamed("group_uid", "uid"),
            )
        )
        .union(
            build_events(
                "member_changes",
                memberships_with_cascades,
                membership_deletions,
                "least(device_cascade, group_cascade)",
            )
        )
    )
