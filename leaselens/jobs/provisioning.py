"""Provision a new single-server installation from the registry, for the single-server application to take over."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from leaselens.operators.groups import get_valid_memberships
from leaselens.operators.provisioning import ProvisionedTable, reassign_keys
from leaselens.schemas import NEW_INSTALLATION_LAYOUTS, REGISTRY_SCHEMAS
from leaselens.session import run_concurrently
from leaselens.sources.baseline import NARROW_KEYS, save_baselines
from leaselens.sources.installation import Installation
from leaselens.sources.quarantine import overwrite_quarantine
from leaselens.sources.registry import (
    check_keys,
    check_row_counts,
    load_for_installation,
    union_tables,
)
from leaselens.sources.store import Store

# Maps the table_name and registry uid of every written row to its new_uid in the installation.
KEY_MAP = "installation_keys"


def provision_installation(
    registry: Store, destination: Installation, audit_store: Store, follow: bool = False
) -> DataFrame:
    """Create an installation's four tables (see ``reassign_keys``), and return the status of each registry row.

    The registry tables are not modified. ``KEY_MAP`` and the ``provisioning`` quarantine are written to
    ``audit_store`` first, so a failed run can be retried. Raises FileExistsError if any of the tables exists,
    and RuntimeError if the tables read back have mismatched row counts or an orphaned membership.

    Set ``follow`` to use ``sync_installation`` with the new installation. The registry then also stores the
    written rows as its baseline, replacing that of any other installation.
    """
    if destination.exists():
        raise FileExistsError("there is an installation already")
    tables = load_for_installation(registry)
    _, rekeyed = run_concurrently(
        registry.spark, lambda: check_keys(tables), lambda: reassign_keys(tables)
    )

    with audit_store.transaction():
        audit_store.replace(
            KEY_MAP,
            union_tables(
                {
                    name: rekeyed[name].written.select("uid", "new_uid")
                    for name in rekeyed
                }
            ),
        )
        overwrite_quarantine(
            audit_store,
            "provisioning",
            union_tables({name: rekeyed[name].left_out for name in rekeyed}),
        )
    if follow:
        with registry.transaction():
            save_baselines(
                registry,
                {name: _build_baseline(name, table) for name, table in rekeyed.items()},
            )
            registry.note(NARROW_KEYS, True)
    contents = {name: table.content for name, table in rekeyed.items()}
    destination.write(contents, NEW_INSTALLATION_LAYOUTS)

    installed = destination.read()
    valid_memberships = get_valid_memberships(
        installed["devices"], installed["device_groups"], installed["memberships"]
    )
    check_row_counts(
        contents | {"links": contents["memberships"]},
        installed | {"links": valid_memberships},
    )
    return union_tables(
        {name: _build_table_report(table) for name, table in rekeyed.items()}
    )


def _build_baseline(name: str, table: ProvisionedTable) -> DataFrame:
    row = (
        struct("new_uid", *REGISTRY_SCHEMAS[name].names[1:])
        .cast(REGISTRY_SCHEMAS[name])
        .alias("row")
    )
    return table.written.select(
        col("new_uid").cast("long").alias("installed_uid"), "uid", row
    )


def _build_table_report(table: ProvisionedTable) -> DataFrame:
    written = table.written.withColumn("status", lit("written"))
    combined = written.unionByName(
        table.left_out.select("uid", "status"), allowMissingColumns=True
    )
    value_cols = table.written.drop("uid", "new_uid").columns
    return combined.select(
        "uid", "status", "new_uid", lit(table.next_uid).alias("next_uid"), *value_cols
    )
