"""Physical storage layout of a table. Partitioning, bucketing and all pruning are delegated to Spark."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit


@dataclass
class StorageLayout:
    """A table's ``columns`` and their SQL types, its file ``format``, and an optional ``partition_by`` column.

    A Parquet table may instead be split into ``buckets`` on ``bucket_by``, an extra string column stored in its files.
    ``options`` are passed to the DataFrame writer.
    """

    columns: dict[str, str]
    format: str = "parquet"
    partition_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 0
    options: dict[str, str] = field(default_factory=dict)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the stored columns and cast them to their declared types."""
        return df.select(
            *(
                col(name).cast(data_type)
                for name, data_type in self._stored_columns().items()
            )
        )

    def save(self, df: DataFrame, path: str) -> None:
        """Write conformed rows to a new folder. For a bucketed table, ``df`` should already be partitioned by bucket."""
        options = self.options | {"path": path}
        if self.buckets:
            with _temp_table_name(df.sparkSession) as table_name:
                df.write.bucketBy(self.buckets, self.bucket_by).saveAsTable(
                    table_name, self.format, **options
                )
        elif self.partition_by:
            # Rebalance so that tasks don't each write a file for every partition. Large partitions are still split.
            rebalanced_df = df.hint("rebalance", self.partition_by)
            rebalanced_df.write.save(
                format=self.format, partitionBy=self.partition_by, **options
            )
        else:
            df.write.save(format=self.format, **options)

    def load(self, spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
        """Read the given folders. For a partitioned table, they must be under ``root`` and named like partitions."""
        if not paths:
            null_columns = [
                lit(None).cast(data_type).alias(name)
                for name, data_type in self.columns.items()
            ]
            return spark.range(0).select(*null_columns).limit(0)
        options = {"basePath": root} if self.partition_by else {}
        return spark.read.load(
            list(paths), self.format, _columns_to_ddl(self.columns), **options
        ).select(*self.columns)

    def load_buckets(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a bucketed folder, including ``bucket_by``. Joins on that column don't shuffle this table."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({_columns_to_ddl(self._stored_columns())}) USING {self.format} "
                f"CLUSTERED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)

    def _stored_columns(self) -> dict[str, str]:
        return self.columns | ({self.bucket_by: "string"} if self.buckets else {})


def _columns_to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit, leaving its files in place.

    Spark supports bucketing only for tables registered in its catalog.
    """
    table_name = f"leaselens_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
