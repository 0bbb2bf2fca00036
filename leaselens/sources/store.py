"""A file-based table store with atomic multi-table commits.

Plain Parquet has no transactions, so files are never modified in place. Every write goes to a new
folder, and a small JSON manifest, written last, lists the folders that make up each table::

    <location>/devices/write=00000007-3fa85f64/part-....parquet
    <location>/_versions/00000007.json

Readers use the latest manifest, so they never see the partial output of a failed job. A manifest also
holds *notes*: key-value metadata that lets jobs checkpoint their progress in the same commit as their data.
Data folders can be deleted (see ``unused_folders`` and ``own_folders``), but all manifests must be retained.

Concurrency is optimistic: of two concurrent writers, the second to commit fails. This is guaranteed only on
filesystems whose rename does not overwrite, such as HDFS; elsewhere, run one writer per location.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaselens.distributed.scratch import scratch_scope
from leaselens.session import run_concurrently
from leaselens.sources import files
from leaselens.sources.layout import StorageLayout
from leaselens.sources.own_folders import JobFolderTracker

MAX_LOG_PARTS = 32

_MAX_RETRIES = 3

_logger = logging.getLogger(__name__)


class WriteConflict(Exception):
    """Raised when another job commits a version first. Nothing was changed, so the operation is safe to retry."""


def retry_on_conflict(operation: Callable[[], None]) -> None:
    """Run ``operation``, retrying up to ``_MAX_RETRIES`` times on WriteConflict."""
    for _ in range(_MAX_RETRIES):
        with suppress(WriteConflict):
            return operation()
    return operation()


@dataclass
class _TableMetadata(StorageLayout):
    folders: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    folded: int = 0


@dataclass
class _Manifest:
    version: int = 0
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass
class _Transaction:
    base: _Manifest
    draft: _Manifest
    writes: dict[str, list[DataFrame]] = field(default_factory=dict)


class Store:
    """The versioned tables under one location. An instance holds its open transaction, so use one instance per job."""

    def __init__(
        self, spark: SparkSession, location: str, keep_versions: int | None = None
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._open: _Transaction | None = None
        self._last_seen = 0
        self._own = (
            None if keep_versions is None else JobFolderTracker(spark, keep_versions)
        )

    @contextmanager
    def transaction(self) -> Iterator[_Transaction]:
        """Commit all changes made in the block as one version, or discard them if the block fails.

        Table reads inside the block see a snapshot taken at its start. A nested block joins the outer
        transaction, so jobs can be combined into a single commit. Raises WriteConflict if another
        writer has committed in the meantime.
        """
        if self._open is not None:
            yield self._open
            return
        base = self._manifest()
        self._open = _Transaction(base, deepcopy(base))
        try:
            yield self._open
            self._publish(self._open)
        finally:
            self._open = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Open a transaction whose scratch data is removed after commit. If nested, only join the outer transaction."""
        with (
            nullcontext() if self._open else scratch_scope(self.spark)
        ), self.transaction():
            yield

    @property
    def version(self) -> int:
        """The current version, which equals the number of commits."""
        return self._manifest().version

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._manifest().tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's data folders, or an empty list if it doesn't exist or was never written."""
        table = self._manifest().tables.get(name)
        return self._paths(table) if table else []

    def read(self, name: str, last_write: bool = False) -> DataFrame:
        """Read a table's current snapshot, or only the rows of its ``last_write``. Later writes don't affect the result."""
        table = self._manifest().tables.get(name)
        if table is None:
            raise LookupError(f"there is no table {name!r} in {self.location}")
        return table.load(
            self.spark,
            f"{self.location}/{name}",
            self._paths(table)[-1 if last_write else 0 :],
        )

    def layout(self, name: str) -> StorageLayout:
        """Return the storage layout of an existing table."""
        return self._manifest().tables[name]

    def recall(self, key: str, default: Any = None) -> Any:
        """Return the metadata value for ``key``, including an uncommitted value set in the open transaction."""
        return (self._open.draft if self._open else self._manifest()).notes.get(
            key, default
        )

    def note(self, key: str, value: Any) -> None:
        """Store a small JSON-serializable metadata value in the manifest."""
        with self.transaction() as txn:
            txn.draft.notes[key] = value

    def create(
        self,
        name: str,
        schema: StructType,
        format: str = "parquet",
        partition_by: str | None = None,
        **options: str,
    ) -> None:
        """Create an empty table if it doesn't exist. Later writes are cast to this schema and use these ``options``."""
        with self.transaction() as txn:
            columns = {column.name: column.dataType.simpleString() for column in schema}
            txn.draft.tables.setdefault(
                name, _TableMetadata(columns, format, partition_by, options=options)
            )

    def link(self, name: str, path: str) -> None:
        """Add existing files to a table without copying them. Linked files are treated as read-only."""
        with self.transaction() as txn:
            table = txn.draft.tables[name]
            table.linked, table.buckets = [*table.linked, path], 0

    def append(self, name: str, df: DataFrame, keep: int | None = None) -> None:
        """Append rows to a table, creating it if needed. If ``keep`` is set, retain only that many earlier writes."""
        with self.transaction() as txn:
            self.create(name, df.schema)
            table = txn.draft.tables[name]
            table.buckets = 0
            if keep is not None:
                del table.folders[: max(len(table.folders) - keep, 0)]
            txn.writes.setdefault(name, []).append(df)

    def log(self, name: str, df: DataFrame) -> None:
        """Append to a table that grows every batch. Recent writes are compacted into one folder that is not recompacted."""
        with self.transaction() as txn:
            self.append(name, df)
            table = txn.draft.tables[name]
            if (
                len(uncompacted_folders := table.folders[table.folded :])
                >= MAX_LOG_PARTS
            ):
                paths = [f"{self.location}/{folder}" for folder in uncompacted_folders]
                self.append(
                    name, table.load(self.spark, f"{self.location}/{name}", paths)
                )
                del table.folders[table.folded :]
                table.folded += 1

    def replace(
        self, name: str, df: DataFrame, bucket_by: str | None = None, buckets: int = 0
    ) -> None:
        """Overwrite a table, creating it if needed. Bucketing applies only until the table is next modified."""
        with self.transaction() as txn:
            txn.writes.pop(name, None)
            self.append(name, df, keep=0)
            table = txn.draft.tables[name]
            table.linked, table.folded, table.bucket_by, table.buckets = (
                [],
                0,
                bucket_by,
                buckets,
            )

    def unused_folders(self) -> list[str]:
        """List folders left by older versions and failed runs. They are safe to delete when no job is running."""
        referenced_suffixes = tuple(
            f"/{folder}"
            for table in self._manifest().tables.values()
            for folder in table.folders
        )
        written_paths = files.matching_paths(self.spark, f"{self.location}/*/write=*")
        return [
            path for path in written_paths if not path.endswith(referenced_suffixes)
        ]

    def _paths(self, table: _TableMetadata) -> list[str]:
        return table.linked + [f"{self.location}/{folder}" for folder in table.folders]

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_versions/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search from the last one seen. Versions have no gaps, so no listing is needed."""
        version, stride = self._last_seen, 1
        while stride:
            if files.exists(self.spark, self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._last_seen = version
        return version

    def _manifest(self) -> _Manifest:
        if self._open is not None:
            return self._open.base
        version = self._newest_version()
        if not version:
            return _Manifest()
        raw_manifest = json.loads(
            files.read_text(self.spark, self._manifest_path(version))
        )
        tables = {
            name: _TableMetadata(**table)
            for name, table in raw_manifest["tables"].items()
        }
        return _Manifest(raw_manifest["version"], tables, raw_manifest["notes"])

    def _publish(self, txn: _Transaction) -> None:
        if not txn.writes and txn.draft == txn.base:
            return
        draft = txn.draft
        draft.version += 1
        write_tasks = []
        for name, pending_dfs in txn.writes.items():
            table, folder = (
                draft.tables[name],
                f"{name}/write={draft.version:08d}-{uuid4().hex[:8]}",
            )
            table.folders.append(folder)
            df = reduce(DataFrame.union, map(table.conform, pending_dfs))
            write_tasks.append(partial(table.save, df, f"{self.location}/{folder}"))
            if self._own:
                self._own.add(f"{self.location}/{folder}")
        run_concurrently(self.spark, *write_tasks)
        manifest_json = json.dumps(asdict(draft), indent=1)
        try:
            files.write_file_atomically(
                self.spark, self._manifest_path(draft.version), manifest_json
            )
        except FileExistsError as exc:
            raise WriteConflict(
                f"version {draft.version} of {self.location} was written by another job"
            ) from exc
        _logger.info(
            "published version %d of %s with %s",
            draft.version,
            self.location,
            list(txn.writes),
        )
        if self._own:
            referenced_folders = {
                path for table in draft.tables.values() for path in self._paths(table)
            }
            self._own.remove_superseded(draft.version, referenced_folders)
