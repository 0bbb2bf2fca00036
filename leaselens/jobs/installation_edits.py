"""Import user edits from an installation, so that the next write-back doesn't overwrite them."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.jobs.admin import read_with_origin
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.operators.three_way import merge_installation
from leaselens.session import run_concurrently
from leaselens.sources.baseline import load_baselines, save_baselines
from leaselens.sources.installation import Installation
from leaselens.sources.quarantine import append_quarantine
from leaselens.sources.registry import (
    get_free_keys,
    load_registry,
    advance_key_high_water_mark,
    save_registry,
    union_tables,
)
from leaselens.sources.store import Store

# The table_name and uid of every row that originated in the installation, with its installed_uid at import time.
ENTERED_ROWS = "entered_rows"

# Merge conflicts: every field that the two sides changed to different values, with both values.
CONFLICTS = "installation_conflicts"


def import_installation_edits(registry: Store, source: Installation) -> None:
    """Merge an installation's changes since it was last imported, written or merged (see ``three_way``).

    The installation is not modified. The three tables are committed together with their new baselines, so a
    rerun never applies an edit twice. Rejected edits go to the ``installation_edits`` quarantine.
    """
    with registry.step():
        merge_edits(registry, snapshot_tables(source, EDITED_TABLES))


def snapshot_tables(
    source: Installation, table_names: Collection[str]
) -> dict[str, DataFrame]:
    """Copy an installation's tables to scratch storage, so every step sees the same rows despite concurrent edits."""
    tables = source.read()
    snapshots = run_concurrently(
        tables["devices"].sparkSession,
        *(partial(scratch_table, tables[name]) for name in table_names)
    )
    return dict(zip(table_names, snapshots, strict=True))


def merge_edits(registry: Store, installed: Mapping[str, DataFrame]) -> None:
    """Merge edits as ``import_installation_edits`` does, given the output of ``snapshot_tables``."""
    with registry.step():
        baselines = load_baselines(registry, installed)
        free_keys = get_free_keys(registry, *EDITED_TABLES)
        merged = merge_installation(
            load_registry(registry), baselines, installed, free_keys
        )

        save_registry(registry, {name: table.rows for name, table in merged.items()})
        save_baselines(
            registry, {name: table.baseline for name, table in merged.items()}
        )
        for name, table in merged.items():
            advance_key_high_water_mark(registry, name, table.entered.highest)
            registry.log(
                ENTERED_ROWS,
                union_tables({name: table.entered.rows.select("uid", "installed_uid")}),
            )
            registry.log(CONFLICTS, union_tables({name: table.conflicts}))
        append_quarantine(
            registry,
            "installation_edits",
            union_tables({name: merged[name].refused for name in merged}),
        )


def rows_by_origin(registry: Store) -> DataFrame:
    """Union the three tables after forms and edits, extending ``read_with_origin`` with the ``installation`` origin.

    For such rows, ``origin_id`` is their key in the installation. Memberships include the device MAC and group name.
    """
    with registry.transaction():
        devices, groups, memberships = (
            read_with_origin(registry, name) for name in EDITED_TABLES
        )
        memberships = lookup_join(
            memberships,
            registry.read("devices").selectExpr("uid AS device_uid", "mac"),
            "device_uid",
            "left",
        )
        group_names = registry.read("device_groups").selectExpr(
            "uid AS group_uid", "group_name"
        )
        tables = {
            "devices": devices,
            "device_groups": groups,
            "memberships": lookup_join(memberships, group_names, "group_uid", "left"),
        }
        combined = union_tables(tables)
        imported = registry.read(ENTERED_ROWS)
    origin_cols = {
        "origin": when(isnull("installed_uid"), col("origin")).otherwise(
            "installation"
        ),
        "origin_id": coalesce("installed_uid", "origin_id"),
    }
    return (
        combined.join(imported, ["table_name", "uid"], "left")
        .withColumns(origin_cols)
        .select(*combined.columns)
    )
