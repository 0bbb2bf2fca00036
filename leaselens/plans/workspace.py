"""Shared helpers for plans: input readers and temporary stores for the jobs they run."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leaselens.distributed.scratch import create_scratch_folder
from leaselens.operators.leases import accepted_leases
from leaselens.sources.registry import create_registry
from leaselens.sources.store import Store
from leaselens.sources.tables import read_table, table_path

# Default as-of timestamp for all plans.
AS_OF = datetime(2024, 1, 31)


def read_lease_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_leases`` and return the valid, typed leases."""
    return accepted_leases(read_table(spark, data_dir, "raw_leases"))


def trial_store(spark: SparkSession) -> Store:
    """Create an empty temporary store that lasts for the lifetime of the Spark application."""
    return Store(spark, create_scratch_folder(spark))


def create_temp_registry(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a temporary registry that links to the given tables in ``data_dir`` without copying them."""
    registry = trial_store(spark)
    with registry.transaction():
        create_registry(registry)
        for name in tables:
            registry.link(name, table_path(data_dir, name))
    return registry


def get_remaining_keys(registry: Store, *tables: str) -> DataFrame:
    """Return the ``table_name`` and ``uid`` of every row in the given tables."""
    key_dfs = [
        registry.read(name).select(lit(name).alias("table_name"), "uid")
        for name in tables
    ]
    return reduce(DataFrame.union, key_dfs)
