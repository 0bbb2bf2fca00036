"""Read and write the registry in a relational database (MySQL, MariaDB or Derby) over JDBC.

Timestamps are transferred as ISO strings and converted by the database. A JDBC timestamp would be
converted through the JVM's time zone, where some wall-clock times don't exist and others are ambiguous.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from leaselens.distributed.scratch import is_local_mode
from leaselens.schemas import REGISTRY_SCHEMAS, TableLayout
from leaselens.session import run_concurrently

REGISTRY_LAYOUTS = {
    name: TableLayout(name, schema, own_keys=False)
    for name, schema in REGISTRY_SCHEMAS.items()
}

# Session settings with this prefix are JDBC options, like spark.leaselens.jdbc.url or .user.
SETTINGS_PREFIX = "spark.leaselens.jdbc."

_JDBC_BATCH_SIZE = "10000"

# The SQLSTATE that Derby raises after successfully dropping a database.
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its ``url``, extra ``options`` such as credentials, and a connection count."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether a table with this exact name exists."""
        with self._transaction(spark) as connection:
            return (
                connection.getMetaData()
                .getTables(connection.getCatalog(), None, table, None)
                .next()
            )

    def replace(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, TableLayout] = REGISTRY_LAYOUTS,
        changed_keys: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically overwrite the given registry tables, creating any that don't exist.

        With ``changed_keys``, only rows with those ``uid`` values are deleted and rewritten.
        Spark tasks load new staging tables. Once their row counts are verified, a single database transaction
        copies them into the target tables, so a failure at any point leaves the database unchanged.
        """
        staging_dfs = {
            (name, "rows"): df.to(REGISTRY_SCHEMAS[name]) for name, df in tables.items()
        }
        for name, keys in (changed_keys or {}).items():
            staging_dfs |= {
                (name, "rows"): staging_dfs[name, "rows"].join(
                    keys, "uid", "left_semi"
                ),
                (name, "keys"): keys,
            }
        staging_tables = {
            load_id: f"leaselens_{uuid4().hex}" for load_id in staging_dfs
        }
        cleanup_tables = list(staging_tables.values())
        try:
            run_concurrently(
                spark,
                *(
                    partial(self._stage, df, staging_tables[load_id])
                    for load_id, df in staging_dfs.items()
                ),
            )
            for name in tables:
                if not self.has_table(spark, layouts[name].table):
                    self._execute(spark, [self._creation(name, layouts[name])])
                    cleanup_tables.append(layouts[name].table)
            with self._transaction(spark) as connection:
                for name in tables:
                    for sql in self._refill(
                        name,
                        layouts[name],
                        staging_tables[name, "rows"],
                        staging_tables.get((name, "keys")),
                    ):
                        connection.createStatement().execute(sql)
                    self._advance_keys(connection, layouts[name])
            cleanup_tables = list(staging_tables.values())
        finally:
            tables_to_drop = [
                table for table in cleanup_tables if self.has_table(spark, table)
            ]
            self._execute(
                spark, [f"DROP TABLE {self._quoted(table)}" for table in tables_to_drop]
            )

    def read(
        self,
        spark: SparkSession,
        name: str,
        layouts: Mapping[str, TableLayout] = REGISTRY_LAYOUTS,
    ) -> DataFrame:
        """Read a registry table in parallel, partitioned by ``uid`` range, and cast it to the registry schema."""

        def build_select_expr(column: StructField) -> str:
            quoted = self._quoted(column.name)
            return (
                f"CAST({quoted} AS CHAR(29)) AS {quoted}"
                if column.dataType == TimestampNTZType()
                else quoted
            )

        table = self._quoted(layouts[name].table)
        columns = layouts[name].schema
        key = self._quoted(columns[0].name)
        bounds_query = (
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
        )
        lower_bound, upper_bound = self._reader(spark).load(query=bounds_query).first()
        df = self._reader(spark).load(
            dbtable=f"(SELECT {', '.join(map(build_select_expr, columns))} FROM {table}) AS fetched",
            partitionColumn=columns[0].name,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        )
        column_pairs = zip(df.columns, REGISTRY_SCHEMAS[name], strict=True)
        return df.select(
            *(
                col(column).cast(target.dataType).alias(target.name)
                for column, target in column_pairs
            )
        )

    def _stage(self, df: DataFrame, table: str) -> None:
        string_casts = {
            column: col(column).cast("string")
            for column, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        writer = (
            df.withColumns(string_casts)
            .repartition(self.connections, "uid")
            .write.format("jdbc")
        )
        writer.option("batchsize", _JDBC_BATCH_SIZE).options(**self.options)
        writer.save(url=self.url, dbtable=self._quoted(table))
        count_df = self._reader(df.sparkSession).load(
            query=f"SELECT COUNT(*) AS staged FROM {self._quoted(table)}"
        )
        if (staged_count := count_df.first()[0]) != (expected_count := df.count()):
            raise RuntimeError(
                f"sent {expected_count} rows, but {staged_count} arrived"
            )

    def _column_types(self, name: str, layout: TableLayout) -> list[str]:
        def get_sql_type(registry_col: str, column: StructField) -> str:
            if registry_col in layout.widths:
                return f"VARCHAR({layout.widths[registry_col]})"
            if column.dataType == StringType():
                return "LONGTEXT" if self._is_mysql else "CLOB"
            if column.dataType == TimestampNTZType():
                return "DATETIME(6)" if self._is_mysql else "TIMESTAMP"
            return column.dataType.simpleString().upper()

        return list(map(get_sql_type, REGISTRY_SCHEMAS[name].names, layout.schema))

    def _creation(self, name: str, layout: TableLayout) -> str:
        # Unbounded text columns can't be indexed, so the MAC is only declared UNIQUE if it has a maximum length.
        constraints = {"mac": " NOT NULL UNIQUE"} if "mac" in layout.widths else {}
        identity_clause = (
            " AUTO_INCREMENT" if self._is_mysql else " GENERATED BY DEFAULT AS IDENTITY"
        )
        constraints["uid"] = (
            f" NOT NULL{identity_clause if layout.own_keys else ''} PRIMARY KEY"
        )
        column_specs = zip(
            REGISTRY_SCHEMAS[name].names,
            layout.schema.names,
            self._column_types(name, layout),
            strict=True,
        )
        columns = ", ".join(
            f"{self._quoted(column)} {sql_type}{constraints.get(registry_col, '')}"
            for registry_col, column, sql_type in column_specs
        )
        return f"CREATE TABLE {self._quoted(layout.table)} ({columns})"

    def _refill(
        self, name: str, layout: TableLayout, staging_table: str, keys_table: str | None
    ) -> list[str]:
        def build_cast_expr(registry_col: str, sql_type: str) -> str:
            quoted = self._quoted(registry_col)
            # MySQL casts implicitly. Derby needs explicit casts and can't cast a CLOB directly to TIMESTAMP.
            if self._is_mysql or not sql_type.startswith(("VARCHAR", "TIMESTAMP")):
                return quoted
            varchar_expr = f"CAST({quoted} AS VARCHAR(32000))"
            return (
                f"CAST({varchar_expr} AS TIMESTAMP)"
                if sql_type == "TIMESTAMP"
                else varchar_expr
            )

        table = self._quoted(layout.table)
        columns = ", ".join(map(self._quoted, layout.schema.names))
        values = ", ".join(
            map(
                build_cast_expr,
                REGISTRY_SCHEMAS[name].names,
                self._column_types(name, layout),
            )
        )
        delete_sql = f"DELETE FROM {table}"
        key = self._quoted(layout.schema[0].name)
        if keys_table:
            delete_sql += f" WHERE {key} IN (SELECT {self._quoted('uid')} FROM {self._quoted(keys_table)})"
        return [
            delete_sql,
            f"INSERT INTO {table} ({columns}) SELECT {values} FROM {self._quoted(staging_table)}",
        ]

    def _advance_keys(self, connection: JavaObject, layout: TableLayout) -> None:
        """Restart the table's identity column, if any, after its maximum key. MySQL does this automatically."""
        if self._is_mysql:
            return
        table = self._quoted(layout.table)
        key = self._quoted(layout.schema[0].name)
        statement = connection.createStatement()
        if (
            statement.executeQuery(f"SELECT {key} FROM {table} WHERE 1 = 0")
            .getMetaData()
            .isAutoIncrement(1)
        ):
            result_set = statement.executeQuery(f"SELECT MAX({key}) FROM {table}")
            result_set.next()
            statement.execute(
                f"ALTER TABLE {table} ALTER COLUMN {key} RESTART WITH {max(result_set.getLong(1), 0) + 1}"
            )

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a connection through Spark's JDBC driver registry. Commit on success and roll back on error."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(
            spark._jvm.PythonUtils.toScalaMap(
                {**self.options, "url": self.url, "dbtable": "-"}
            )
        )
        driver = jdbc.DriverRegistry.get(options.driverClass())
        connection = driver.connect(self.url, options.asConnectionProperties())
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    @property
    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").option("fetchsize", _JDBC_BATCH_SIZE)
        return reader.options(**self.options).option("url", self.url)

    def _quoted(self, identifier: str) -> str:
        quote = "`" if self._is_mysql else '"'
        return f"{quote}{identifier}{quote}"


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options from the session config, with the prefix removed."""
    jdbc_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    return {
        key.removeprefix(SETTINGS_PREFIX): value for key, value in jdbc_settings.items()
    }


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database defined in the session config. ``numPartitions`` sets the number of connections."""
    options = get_jdbc_options(spark)
    if "url" not in options:
        raise ValueError(f"set {SETTINGS_PREFIX}url to the database's JDBC URL")
    url = options.pop("url")
    connections = int(options.pop("numPartitions", Database.connections))
    return Database(url, options, connections)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create a temporary in-memory Derby database and drop it on exit. It is only visible to this process."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors can't reach an embedded database; set {SETTINGS_PREFIX}url to a shared one"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:leaselens-{uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        # Additional writers would only contend for the same pages within this process.
        yield Database(url, connections=2)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
