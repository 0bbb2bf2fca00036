"""Snapshots of an installation's last known state, used as the merge base when importing its edits.

A table's *baseline* has one row per installation key (``installed_uid``), with the corresponding
registry ``uid`` and the ``row`` as last written or read. ``row`` is null if the key was allocated to a
registry row that is absent from the installation, and ``uid`` is null if the row was rejected.
A registry stores baselines for a single installation.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.sources.store import Store, WriteConflict

# Metadata flag: the installation was created with 32-bit keys, so its dumps must preserve that type.
NARROW_KEYS = "baseline.narrow_keys"

# Baselines are double-buffered in two slots, so a new one can be staged before the write that it describes.
_ACTIVE_SLOT = "baseline.slot"
_IN_DOUBT = "baseline.in_doubt"


def save_baselines(registry: Store, baselines: Mapping[str, DataFrame]) -> None:
    """Save the baselines of the three editable tables as part of the current transaction."""
    with registry.transaction():
        _commit_slot(registry, _write_inactive_slot(registry, baselines))


@contextmanager
def writing_baselines(
    registry: Store, baselines: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Stage baselines before a write to the installation and commit them once it succeeds.

    The installation can't share a transaction with the registry. A WriteConflict raised in the block
    means that nothing was written. Any other error leaves the write marked as in doubt.
    """
    with registry.transaction():
        slot = _write_inactive_slot(registry, baselines)
        registry.note(_IN_DOUBT, True)
    try:
        yield
    except WriteConflict:
        registry.note(_IN_DOUBT, False)
        raise
    with registry.transaction():
        _commit_slot(registry, slot)


def load_baselines(
    registry: Store, installed: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Load the baselines for the ``installed`` tables. Raises LookupError if no import or write-back has completed.

    Writes are atomic, so an interrupted write was either fully applied or not at all. In that case, the
    pre-write and post-write baselines are compared with the installation and the set with fewer edits is returned.
    """
    with registry.transaction():
        if (active_slot := registry.recall(_ACTIVE_SLOT)) is None:
            raise LookupError(
                "the registry was neither imported from an installation nor written back to one"
            )
        slots = (
            (active_slot, 1 - active_slot)
            if registry.recall(_IN_DOUBT)
            else (active_slot,)
        )
        candidates = [
            {
                name: registry.read(_baseline_table_name(name, slot))
                for name in EDITED_TABLES
            }
            for slot in slots
        ]
    return (
        candidates[0]
        if len(candidates) == 1
        else min(candidates, key=lambda candidate: _count_edits(candidate, installed))
    )


def _baseline_table_name(name: str, slot: int) -> str:
    return f"baseline_{slot}_{name}"


def _write_inactive_slot(registry: Store, baselines: Mapping[str, DataFrame]) -> int:
    slot = 1 - registry.recall(_ACTIVE_SLOT, 1)
    for name in EDITED_TABLES:
        registry.replace(
            _baseline_table_name(name, slot),
            baselines[name].select("installed_uid", "uid", "row"),
        )
    return slot


def _commit_slot(registry: Store, slot: int) -> None:
    registry.note(_ACTIVE_SLOT, slot)
    registry.note(_IN_DOUBT, False)


def _count_edits(
    baselines: Mapping[str, DataFrame], installed: Mapping[str, DataFrame]
) -> int:
    def find_edited_keys(name: str) -> DataFrame:
        current_df = installed[name].select(
            col("uid").alias("installed_uid"), struct("*").alias("now")
        )
        joined_df = (
            baselines[name]
            .dropna(subset="row")
            .join(current_df, "installed_uid", "full")
        )
        return joined_df.filter(~col("row").eqNullSafe(col("now"))).select(
            "installed_uid"
        )

    return reduce(DataFrame.union, map(find_edited_keys, EDITED_TABLES)).count()
