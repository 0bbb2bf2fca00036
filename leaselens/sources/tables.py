"""Readers for Parquet tables that always apply the declared schema."""

from pyspark.sql import DataFrame, SparkSession

from leaselens.operators.forms import union_forms
from leaselens.schemas import FORM_SCHEMAS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_forms(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read the given form tables (all three by default) and union them into one DataFrame."""
    return union_forms(
        {name: read_table(spark, data_dir, name) for name in names or FORM_SCHEMAS}
    )
