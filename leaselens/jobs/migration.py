"""Migrate an existing single-server installation to a registry, and keep that installation up to date."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaselens.distributed.scratch import materialize
from leaselens.operators.installation import (
    build_baseline,
    schema_violation_reason,
    reconcile,
    drop_placeholder,
)
from leaselens.operators.rejects import extract_rejected_rows
from leaselens.schemas import REGISTRY_SCHEMAS
from leaselens.session import run_concurrently
from leaselens.sources.baseline import save_baselines, writing_baselines
from leaselens.sources.installation import Installation
from leaselens.sources.quarantine import overwrite_quarantine
from leaselens.sources.registry import (
    check_keys,
    check_row_counts,
    load_for_installation,
    import_into_registry,
    load_registry,
    union_tables,
)
from leaselens.sources.store import Store


def import_installation(registry: Store, source: Installation) -> None:
    """Load an installation's tables into a new registry unchanged, except for the status table's placeholder row.

    Keys and MACs are validated before anything is written, and row counts afterwards. Importing again is
    a no-op. Raises FileExistsError if the registry already contains other data.
    """
    with registry.transaction():
        if registry.recall("imported"):
            return
        if any(map(registry.paths, REGISTRY_SCHEMAS)):
            raise FileExistsError(f"the registry at {registry.location} is in use")
        tables = source.read()
        tables["firewall_status"] = drop_placeholder(tables["firewall_status"])
        materialized = _materialize_tables(registry.spark, tables)
        import_into_registry(registry, materialized)
        save_baselines(
            registry, {name: build_baseline(df) for name, df in materialized.items()}
        )
        registry.note("imported", True)
    check_row_counts(tables, load_registry(registry))


def write_back(
    registry: Store, destination: Installation, overwrite: bool = False
) -> DataFrame:
    """Write the registry to an installation (see ``reconcile``), and return each key's ``action`` and resulting row.

    Rows rejected by this run replace the registry's ``write_back`` quarantine. Raises FileExistsError if the
    destination already has tables, unless ``overwrite`` is set. Overwriting discards user edits in the
    installation, so run ``import_installation_edits`` first. The written rows become the next baseline.
    """
    spark = registry.spark
    current = load_for_installation(registry)
    exists = destination.exists()
    if exists and not overwrite:
        raise FileExistsError(
            "the installation exists, and overwriting it wasn't asked for"
        )
    installed = (
        destination.read()
        if exists
        else {name: df.limit(0) for name, df in current.items()}
    )
    changes = _materialize_tables(
        spark,
        {
            name: reconcile(name, current[name], installed[name])
            for name in REGISTRY_SCHEMAS
        },
    )

    tables = {
        name: df.dropna(subset="row").select("row.*") for name, df in changes.items()
    }
    rejected = union_tables(
        {name: extract_rejected_rows(df) for name, df in changes.items()}
    )
    run_concurrently(
        spark,
        lambda: check_keys(tables),
        lambda: overwrite_quarantine(registry, "write_back", rejected),
    )
    outdated = {
        name: df.filter("is_outdated").select("uid") for name, df in changes.items()
    }
    with writing_baselines(registry, write_back_baselines(current)):
        destination.write(tables, outdated=outdated)
    check_row_counts(tables, destination.read())
    return action_report(changes)


def action_report(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``reconcile`` results of several tables into a report of each key's ``action`` and resulting row."""

    def select_report_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("row", col("row").dropFields("uid")).select(
            "action", "uid", "row.*"
        )

    return union_tables(
        {name: select_report_columns(df) for name, df in changes.items()}
    )


def write_back_baselines(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the baselines for a write-back of these registry tables: the rows that fit the installation's schema."""
    return {
        name: build_baseline(df, schema_violation_reason(name).isNull())
        for name, df in tables.items()
    }


def _materialize_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    results = run_concurrently(
        spark, *(partial(materialize, df) for df in tables.values())
    )
    return dict(zip(tables, results, strict=True))
