"""Ongoing two-way sync with an installation that preserves the keys of the installation's rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaselens.distributed.scratch import compute_to_scratch
from leaselens.jobs.installation_edits import merge_edits, snapshot_tables
from leaselens.jobs.migration import action_report
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.operators.installed_keys import plan_installation_sync
from leaselens.schemas import (
    INSTALLATION_LAYOUTS,
    NEW_INSTALLATION_LAYOUTS,
    REGISTRY_SCHEMAS,
)
from leaselens.sources.baseline import NARROW_KEYS, load_baselines, writing_baselines
from leaselens.sources.installation import Installation
from leaselens.sources.quarantine import overwrite_quarantine
from leaselens.sources.registry import (
    check_keys,
    load_for_installation,
    advance_key_high_water_mark,
    union_tables,
)
from leaselens.sources.store import Store, WriteConflict


def sync_installation(registry: Store, installation: Installation) -> DataFrame:
    """Import an installation's edits, then write the registry's changes to it (see ``installed_keys``).

    The installation must have been imported, written back to, or provisioned with ``follow``. Returns the
    ``action`` and resulting row for each of its keys. Rows that it can't store go to the ``sync`` quarantine.

    Raises WriteConflict if a key about to be written was modified concurrently. Earlier edits stay imported, nothing
    is written, and the next run imports the conflicting edit. A database preserves edits to all other keys.
    """
    return compute_to_scratch(registry.spark, lambda: _sync(registry, installation))


def _sync(registry: Store, installation: Installation) -> DataFrame:
    installed = snapshot_tables(installation, REGISTRY_SCHEMAS)
    with registry.step():
        high_water_marks = _key_high_water_marks(registry, installed)
        merge_edits(registry, installed)
    with registry.transaction():
        current = load_for_installation(registry)
        baselines = load_baselines(registry, installed)
    plans = plan_installation_sync(current, baselines, installed, high_water_marks)

    tables = {name: plans[name].content for name in plans}
    outdated = {name: plans[name].outdated for name in plans}
    check_keys(tables)
    overwrite_quarantine(
        registry, "sync", union_tables({name: plans[name].left_out for name in plans})
    )
    with writing_baselines(registry, {name: plans[name].baseline for name in plans}):
        _check_no_write_conflict(installed, installation.read(), outdated)
        installation.write(
            tables,
            (
                NEW_INSTALLATION_LAYOUTS
                if registry.recall(NARROW_KEYS)
                else INSTALLATION_LAYOUTS
            ),
            outdated,
        )
    return action_report({name: plans[name].changes for name in plans})


def _key_high_water_marks(
    registry: Store, installed: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Return the highest key ever seen in each installation table, and record it in the open transaction."""
    baselines = load_baselines(registry, installed)
    keys = {
        name: installed[name]
        .select("uid")
        .union(baselines[name].select("installed_uid"))
        for name in baselines
    }
    max_keys = dict(union_tables(keys).groupBy("table_name").max("uid").collect())
    return {
        name: advance_key_high_water_mark(
            registry, f"installed_{name}", max_keys.get(name, 0)
        )
        for name in keys
    }


def _check_no_write_conflict(
    before: Mapping[str, DataFrame],
    now: Mapping[str, DataFrame],
    keys: Mapping[str, DataFrame],
) -> None:
    def get_changed_keys(name: str) -> DataFrame:
        old, new = (
            tables[name].join(keys[name], "uid", "left_semi")
            for tables in (before, now)
        )
        return (
            old.union(new)
            .groupBy(*old.columns)
            .count()
            .filter(col("count") == 1)
            .select("uid")
        )

    if not reduce(DataFrame.union, map(get_changed_keys, EDITED_TABLES)).isEmpty():
        raise WriteConflict(
            "rows of the installation that were about to be written have just been edited"
        )
