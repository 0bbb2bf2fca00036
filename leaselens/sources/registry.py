"""Read and write the registry: the device, group, membership and firewall status tables in a ``Store``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from leaselens.functions.text import folded
from leaselens.operators.keys import AvailableKeys
from leaselens.schemas import FOREIGN_KEYS, REGISTRY_SCHEMAS
from leaselens.sources.device_buckets import (
    get_bucket_count,
    compute_bucket_count,
    save_bucketed_devices,
)
from leaselens.sources.store import Store

# Table that records the keys assigned to forms: table_name, uid and form_seq.
ADDED_ROWS = "added_rows"

# Table with the uid of each membership whose form referenced a group that was added only after its stream started.
DETACHED_MEMBERSHIPS = "detached_memberships"


def create_registry(registry: Store) -> None:
    """Create any of the four registry tables that are missing, as empty tables with their fixed schemas."""
    with registry.transaction():
        for name, schema in REGISTRY_SCHEMAS.items():
            registry.create(name, schema)


def load_registry(registry: Store) -> dict[str, DataFrame]:
    """Load the four registry tables from a single snapshot, keyed by name."""
    with registry.transaction():
        return {name: registry.read(name) for name in REGISTRY_SCHEMAS}


def load_groups(registry: Store) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load devices, groups and the memberships that apply to access (those not detached) from a single snapshot."""
    with registry.transaction():
        devices, groups, memberships = map(
            registry.read, ("devices", "device_groups", "memberships")
        )
        if registry.paths(DETACHED_MEMBERSHIPS):
            memberships = memberships.join(
                registry.read(DETACHED_MEMBERSHIPS), "uid", "left_anti"
            )
        return devices, groups, memberships


def load_for_installation(registry: Store) -> dict[str, DataFrame]:
    """Load the registry without detached memberships, which an installation can't flag and would treat as active."""
    with registry.transaction():
        *_, memberships = load_groups(registry)
        return load_registry(registry) | {"memberships": memberships}


def save_registry(registry: Store, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given tables atomically. A bucketed devices table keeps its bucket count."""
    with registry.transaction():
        create_registry(registry)
        for name, df in tables.items():
            if name == "devices" and (num_buckets := get_bucket_count(registry)):
                save_bucketed_devices(registry, df, num_buckets)
            else:
                registry.replace(name, df)


def import_into_registry(registry: Store, tables: Mapping[str, DataFrame]) -> None:
    """Save external tables like ``save_registry``, but validate their keys first and bucket the devices table."""
    check_keys(tables)
    with registry.transaction():
        save_registry(registry, tables)
        if "devices" in tables:
            devices = tables["devices"].select(*REGISTRY_SCHEMAS["devices"].names)
            save_bucketed_devices(
                registry, devices, compute_bucket_count(devices.count())
            )


def check_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ValueError unless every ``uid`` and every normalized MAC is non-null and unique."""
    key_dfs = {
        f"{name}.uid": df.select(col("uid").cast("string"))
        for name, df in tables.items()
    }
    if "devices" in tables:
        key_dfs["devices.mac"] = tables["devices"].select(folded("mac"))
    labelled_dfs = [
        df.toDF("value").withColumn("key", lit(key)) for key, df in key_dfs.items()
    ]
    counts_df = (
        reduce(DataFrame.unionByName, labelled_dfs).groupBy("key", "value").count()
    )
    violations = (
        counts_df.filter(isnull("value") | (col("count") > 1))
        .groupBy("key")
        .agg(F.sum("count"))
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{key} in {row_count} rows" for key, row_count in sorted(violations)
        )
        raise ValueError(f"missing or repeated keys: {details}")


def check_row_counts(
    source_tables: Mapping[str, DataFrame], target_tables: Mapping[str, DataFrame]
) -> None:
    """Raise RuntimeError unless each table has the same row count in the source and the target."""
    signed_dfs = [
        tables[name].select(lit(name).alias("table"), lit(sign).alias("sign"))
        for name in source_tables
        for tables, sign in ((source_tables, -1), (target_tables, 1))
    ]
    count_diffs = (
        reduce(DataFrame.union, signed_dfs).groupBy("table").sum("sign").collect()
    )
    if mismatches := [
        f"{name} {diff:+d}" for name, diff in sorted(count_diffs) if diff
    ]:
        raise RuntimeError(
            f"the copy has other row counts than its source: {', '.join(mismatches)}"
        )


def get_key_high_water_marks(registry: Store, *table_names: str) -> dict[str, int]:
    """Return the highest key ever used in each of the given tables, or 0 if there is none.

    The marks are saved with the open transaction, so calling this before deleting rows prevents reuse of their keys.
    """
    with registry.transaction():
        key_dfs = [
            registry.read(name).select(lit(name).alias("table"), "uid")
            for name in table_names
        ]
        max_uids = dict(
            reduce(DataFrame.union, key_dfs).groupBy("table").max("uid").collect()
        )
        return {
            name: advance_key_high_water_mark(registry, name, max_uids.get(name, 0))
            for name in table_names
        }


def advance_key_high_water_mark(registry: Store, table_name: str, max_key: int) -> int:
    """Raise the table's high-water mark to at least ``max_key`` and return it. New rows only get keys above the mark."""
    with registry.transaction():
        high_water_mark = max(max_key, registry.recall(f"key_mark.{table_name}", 0))
        registry.note(f"key_mark.{table_name}", high_water_mark)
        return high_water_mark


def get_free_keys(
    registry: Store, *table_names: str, new_links: DataFrame | None = None
) -> dict[str, AvailableKeys]:
    """Return each table's available keys: those above its high-water mark that no membership or new link references."""

    def get_referenced_keys(name: str) -> DataFrame | None:
        foreign_key_dfs = [
            df.select(FOREIGN_KEYS[name])
            for df in link_dfs
            if FOREIGN_KEYS.get(name) in df.columns
        ]
        return reduce(DataFrame.union, foreign_key_dfs) if foreign_key_dfs else None

    with registry.transaction():
        link_dfs = (
            [registry.read("memberships")] if registry.paths("memberships") else []
        )
        link_dfs += [] if new_links is None else [new_links]
        return {
            name: AvailableKeys(mark, get_referenced_keys(name))
            for name, mark in get_key_high_water_marks(registry, *table_names).items()
        }


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all tables by column name and add a ``table_name`` column. Missing columns are filled with null."""
    labelled_dfs = [
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def describe_registry(registry: Store) -> DataFrame:
    """Return the ``row_count`` and ``max_uid`` of each table."""
    summary_dfs = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.max("uid").alias("max_uid"),
        )
        for name, df in load_registry(registry).items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
