"""Sync the registry to an installation while preserving the installation's own surrogate keys.

Users and open browser tabs refer to rows by the installation's keys, and registry keys don't fit in a
32-bit column. Existing rows therefore keep their baseline key (see ``sources.baseline``), new rows get the
installation's next key, and membership foreign keys are remapped. A membership is synced only while both
its device and its group are, so a later insert can't inherit an orphaned membership.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.operators.installation import (
    schema_violation_reason,
    create_placeholder_row,
    reconcile,
)
from leaselens.operators.keys import AvailableKeys, allocate_keys
from leaselens.operators.provisioning import MAX_KEY
from leaselens.schemas import FOREIGN_KEYS, REGISTRY_SCHEMAS
from leaselens.session import run_concurrently


class TableSyncPlan(NamedTuple):
    """The planned changes to one installation table.

    ``changes`` is the output of ``reconcile``, keyed by the installation's ``uid``, plus each row's ``registry_uid``.
    ``left_out`` holds the rejected registry rows and their ``reject_reason``. ``highest`` is the installation's
    key high-water mark.
    """

    changes: DataFrame
    left_out: DataFrame
    highest: int

    @property
    def content(self) -> DataFrame:
        """The installation table's contents after the sync."""
        return self.baseline.select("row.*")

    @property
    def baseline(self) -> DataFrame:
        """The synced rows with their installation and registry keys, used to detect later edits."""
        return self.changes.dropna(subset="row").selectExpr(
            "uid AS installed_uid", "registry_uid AS uid", "row"
        )

    @property
    def outdated(self) -> DataFrame:
        """The installation keys of the rows that the sync changes."""
        return self.changes.filter("is_outdated").select("uid")


def plan_installation_sync(
    registry: Mapping[str, DataFrame],
    baselines: Mapping[str, DataFrame],
    installed: Mapping[str, DataFrame],
    high_water_marks: Mapping[str, int],
) -> dict[str, TableSyncPlan]:
    """Plan the changes that sync the four ``installed`` tables with the ``registry``.

    New keys are allocated above ``high_water_marks``. A row that violates the schema gets no key until it is
    valid; if it already has one, its previous version is retained. No foreign key references status rows, so
    they are renumbered from 1. Raises OverflowError if the 32-bit key range is exhausted.
    """

    def plan_table(name: str, df: DataFrame) -> TableSyncPlan:
        return _plan_table_sync(
            name,
            _with_installed_uid(df, baselines[name]),
            installed[name],
            high_water_marks[name],
        )

    def validate_table(name: str) -> DataFrame:
        return registry[name].withColumn("reject_reason", schema_violation_reason(name))

    status = validate_table("firewall_status").withColumn(
        "installed_uid", lit(None).cast("long")
    )
    tasks = {
        name: partial(plan_table, name, validate_table(name)) for name in FOREIGN_KEYS
    }
    tasks["firewall_status"] = partial(
        _plan_table_sync, "firewall_status", status, installed["firewall_status"], 0
    )
    plans = dict(
        zip(tasks, run_concurrently(status.sparkSession, *tasks.values()), strict=True)
    )

    membership_plan = plan_table(
        "memberships", _map_membership_foreign_keys(registry["memberships"], plans)
    )
    orphans = registry["memberships"].join(
        membership_plan.left_out.select("uid", "reject_reason"), "uid"
    )
    plans["memberships"] = membership_plan._replace(left_out=orphans)
    return {name: plans[name] for name in REGISTRY_SCHEMAS}


def _with_installed_uid(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add each row's ``installed_uid``, if any. If there are several, prefer the one with a non-null baseline row."""
    installed_uid = max_by(
        "installed_uid", struct(isnotnull("row"), "installed_uid")
    ).alias("installed_uid")
    return scratch_table(
        df.join(baseline.groupBy("uid").agg(installed_uid), "uid", "left")
    )


def _map_membership_foreign_keys(
    memberships: DataFrame, parent_plans: Mapping[str, TableSyncPlan]
) -> DataFrame:
    for name, fk_col in FOREIGN_KEYS.items():
        key_map = parent_plans[name].baseline.selectExpr(
            f"uid AS {fk_col}", "installed_uid AS target"
        )
        memberships = (
            lookup_join(memberships, key_map, fk_col, "left")
            .withColumn(fk_col, col("target"))
            .drop("target")
        )
    reason = when(isnull("device_uid"), "no_device").when(
        isnull("group_uid"), "no_group"
    )
    return memberships.withColumn("reject_reason", reason)


def _plan_table_sync(
    name: str, judged: DataFrame, installed: DataFrame, mark: int
) -> TableSyncPlan:
    rows = judged.withColumnRenamed("uid", "registry_uid")
    is_valid = isnull("reject_reason")
    new_rows = rows.filter(isnull("installed_uid") & is_valid).drop("installed_uid")
    [allocation] = allocate_keys(
        {name: new_rows}, ["registry_uid"], {name: AvailableKeys(mark)}
    ).values()
    if mark < MAX_KEY <= allocation.highest:
        raise OverflowError(f"the installation has no 32-bit keys left for {name}")

    existing_rows = rows.filter(isnotnull("installed_uid")).withColumnRenamed(
        "installed_uid", "uid"
    )
    keyed_rows = allocation.rows.unionByName(
        existing_rows.filter(is_valid) if name == "memberships" else existing_rows
    )
    if name == "firewall_status" and not allocation.highest:
        keyed_rows = keyed_rows.unionByName(
            create_placeholder_row(rows.sparkSession), allowMissingColumns=True
        )
    changes = reconcile(
        name, keyed_rows.select(*REGISTRY_SCHEMAS[name].names), installed
    ).drop("rejected")
    changes = scratch_table(
        changes.join(keyed_rows.select("uid", "registry_uid"), "uid", "left")
    )
    return TableSyncPlan(
        changes, judged.filter(~is_valid).drop("installed_uid"), allocation.highest
    )
