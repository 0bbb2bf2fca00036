"""Read and write the four tables of an existing single-server installation, in its database or a dump folder.

Both backends accept and return tables with the registry's names and types, and store them with their own.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from leaselens.schemas import INSTALLATION_LAYOUTS, REGISTRY_SCHEMAS, TableLayout
from leaselens.session import run_concurrently
from leaselens.sources import files
from leaselens.sources.database import Database
from leaselens.sources.tables import read_table, table_path

Tables = Mapping[str, DataFrame]
Layouts = Mapping[str, TableLayout]


class Installation(Protocol):
    """A storage backend for the four installation tables."""

    def exists(self) -> bool:
        """Return whether any of the tables exists."""

    def read(self) -> dict[str, DataFrame]:
        """Return the tables, keyed by registry table name."""

    def write(
        self,
        tables: Tables,
        layouts: Layouts = INSTALLATION_LAYOUTS,
        outdated: Tables | None = None,
    ) -> None:
        """Replace all tables atomically. Rows whose ``uid`` is not in ``outdated`` may be left in place."""


@dataclass(frozen=True)
class InstalledDatabase:
    """An installation backed by its own database."""

    spark: SparkSession
    database: Database

    def exists(self) -> bool:
        return any(
            self.database.has_table(self.spark, layout.table)
            for layout in INSTALLATION_LAYOUTS.values()
        )

    def read(self) -> dict[str, DataFrame]:
        return {
            name: self.database.read(self.spark, name, INSTALLATION_LAYOUTS)
            for name in REGISTRY_SCHEMAS
        }

    def write(
        self,
        tables: Tables,
        layouts: Layouts = INSTALLATION_LAYOUTS,
        outdated: Tables | None = None,
    ) -> None:
        self.database.replace(self.spark, tables, layouts, outdated)


@dataclass(frozen=True)
class InstallationDumpFolder:
    """An installation backed by a folder of Parquet dumps, such as ``old_dhcp.parquet``.

    New dumps are written to a staging folder and committed by renaming it to ``_pending``. They are then
    swapped with the old dumps, which are archived in a ``_replaced-...`` folder. If the swap is
    interrupted, reads still return the new rows, and the next write completes the swap first.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return any(
            self._holds(self._current(layout.dump), layout.dump)
            for layout in INSTALLATION_LAYOUTS.values()
        )

    def read(self) -> dict[str, DataFrame]:
        return {
            name: _cast_to_schema(
                read_table(self.spark, self._current(layout.dump), layout.dump),
                REGISTRY_SCHEMAS[name],
            )
            for name, layout in INSTALLATION_LAYOUTS.items()
        }

    def write(
        self,
        tables: Tables,
        layouts: Layouts = INSTALLATION_LAYOUTS,
        outdated: Tables | None = None,
    ) -> None:
        def write_dump(name: str) -> None:
            df = tables[name].select(*REGISTRY_SCHEMAS[name].names)
            layout = layouts[name]
            _cast_to_schema(df, layout.schema).write.parquet(
                table_path(f"{staging_folder}/new", layout.dump)
            )

        staging_folder = f"{self.folder}/_staged-{uuid4().hex}"
        run_concurrently(
            self.spark, *(partial(write_dump, name) for name in INSTALLATION_LAYOUTS)
        )
        self._finish_pending()
        files.move(self.spark, staging_folder, self._pending)
        self._finish_pending()

    @property
    def _pending(self) -> str:
        return f"{self.folder}/_pending"

    def _holds(self, folder: str, dump_name: str) -> bool:
        return files.exists(self.spark, table_path(folder, dump_name))

    def _current(self, dump_name: str) -> str:
        return (
            f"{self._pending}/new"
            if self._holds(f"{self._pending}/new", dump_name)
            else self.folder
        )

    def _finish_pending(self) -> None:
        if not files.exists(self.spark, self._pending):
            return
        for dump_name in (layout.dump for layout in INSTALLATION_LAYOUTS.values()):
            if self._holds(f"{self._pending}/new", dump_name):
                if self._holds(self.folder, dump_name):
                    files.move(
                        self.spark,
                        table_path(self.folder, dump_name),
                        table_path(self._pending, dump_name),
                    )
                files.move(
                    self.spark,
                    table_path(f"{self._pending}/new", dump_name),
                    table_path(self.folder, dump_name),
                )
        files.move(self.spark, self._pending, f"{self.folder}/_replaced-{uuid4().hex}")


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``, which must have the same columns in the same order."""
    column_pairs = zip(df.columns, schema, strict=True)
    return df.select(
        *(
            col(name).cast(field.dataType).alias(field.name)
            for name, field in column_pairs
        )
    )
