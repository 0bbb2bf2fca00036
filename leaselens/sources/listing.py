"""Distributed listing and reading of folders with many small files.

Spark's file sources keep the status of every file on the driver and skip zero-byte files. Here a
listing is a regular DataFrame, so it can be filtered before any file is opened. Tasks use Arrow
filesystems, which access mounted folders, HDFS, S3, GCS and Azure with the executors' own credentials.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial, reduce
from io import FileIO
from itertools import islice
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.types import StructType

from leaselens.distributed.scratch import scratch_table
from leaselens.sources import files

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, file_size bigint, modified_at timestamp"
)
_FOLDERS_PER_TASK = 16
_BYTES_PER_TASK = 32 << 20
_BYTES_PER_BATCH = 4 << 20
_ENTRIES_PER_BATCH = 10_000

# Starting a task costs far more than opening a file, so tasks get more files once all cores are busy.
_TASKS_PER_CORE = 2
_FILES_PER_TASK = 50_000

# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from ``files.qualified`` to its filesystem and the path within it. Safe to call in a task."""
    return make_filesystem_resolver()(path)


def make_filesystem_resolver() -> Callable[[str], tuple[fs.FileSystem, str]]:
    """Return a version of ``resolve_filesystem`` that caches one connection per filesystem."""
    connect = cache(_connect_filesystem)

    def resolve(path: str) -> tuple[fs.FileSystem, str]:
        origin, path_part = _split_path(path)
        filesystem, root = connect(origin)
        return filesystem, root + path_part

    return resolve


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Recursively list the ``file_path``, ``file_size`` and ``modified_at`` of files whose names end in ``suffix``.

    The tree is traversed breadth-first, with each level's folders distributed across tasks. As in Spark, names
    that start with a dot or an underscore are skipped. Raises FileNotFoundError if the folder does not exist.

    On a mounted folder, getting sizes and modification times takes one stat call per file. The task that
    lists a large folder therefore reads only the names, and the stat calls are spread across many tasks.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    folders_df = spark.range(1, numPartitions=1).select(
        lit(files.qualified(spark, folder))
    )
    level_dfs = []
    while True:
        level_df = scratch_table(
            folders_df.mapInArrow(partial(_list_folders, suffix), _ENTRY_SCHEMA)
        )
        needs_stat = ~col("is_folder") & isnull("file_size")
        folder_count, stat_count = level_df.agg(
            count_if("is_folder"), count_if(needs_stat)
        ).first()
        entries_df = level_df.filter(~needs_stat)
        if stat_count:
            paths_df = (
                level_df.filter(needs_stat)
                .select("file_path")
                .repartition(_compute_task_count(spark, stat_count, 0), "file_path")
            )
            entries_df = entries_df.union(
                scratch_table(paths_df.mapInArrow(_stat_files, _ENTRY_SCHEMA))
            )
        level_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
        folders_df = level_df.filter("is_folder").select("file_path")
        if not folder_count:
            return reduce(DataFrame.union, level_dfs)
        folders_df = folders_df.repartition(
            ceil(folder_count / _FOLDERS_PER_TASK), "file_path"
        )


def with_file_content(listing: DataFrame, name: str) -> DataFrame:
    """Add file contents to a ``list_files`` result as the binary column ``name``, roughly balancing reads across tasks."""
    file_count, total_bytes = listing.agg(F.count("*"), F.sum("file_size")).first()
    repartitioned_df = listing.repartition(
        _compute_task_count(listing.sparkSession, file_count, total_bytes or 0),
        "file_path",
    )
    return repartitioned_df.mapInArrow(
        partial(_read_files, name), StructType(list(listing.schema)).add(name, "binary")
    )


def _compute_task_count(spark: SparkSession, count: int, size: int) -> int:
    """Return the number of tasks to use for opening ``count`` files and reading ``size`` bytes in total."""
    cost_bytes = size + count * _FILE_OPEN_COST_BYTES
    cores = spark.sparkContext.defaultParallelism
    target_parallelism = min(cost_bytes / _BYTES_PER_TASK, _TASKS_PER_CORE * cores)
    return ceil(
        max(target_parallelism, size / _BYTES_PER_TASK, count / _FILES_PER_TASK, 1)
    )


def _split_path(path: str) -> tuple[str, str]:
    """Split a path into its origin (scheme and authority) and the rest, which is not percent-encoded as in a URI."""
    return re.fullmatch(r"([\w+.-]+:(?://[^/]*)?)?(.*)", path, re.DOTALL).groups(
        "file:"
    )


def _connect_filesystem(origin: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for ``origin`` and its path prefix, which is the bucket name on an object store."""
    if origin.startswith("file:"):
        return fs.LocalFileSystem(), ""
    filesystem, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", origin))
    return filesystem, root.rstrip("/")


def _list_folders(
    suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (f"{folder.rstrip('/')}/{name}", is_folder, *metadata)
        for batch in batches
        for folder in batch[0].to_pylist()
        for name, is_folder, *metadata in _list_children(folder)
        if not name.startswith((".", "_")) and (is_folder or name.endswith(suffix))
    )


def _list_children(folder: str) -> Iterator[tuple]:
    """Yield ``(name, is_folder, size, mtime)`` per entry. In a mounted folder, only the first batch has size and mtime."""
    filesystem, fs_path = resolve_filesystem(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from _extract_entry_metadata(
            filesystem.get_file_info(fs.FileSelector(fs_path))
        )
        return
    with os.scandir(fs_path) as entries:
        yield from _extract_entry_metadata(
            filesystem.get_file_info(
                [entry.path for entry in islice(entries, _ENTRIES_PER_BATCH)]
            )
        )
        yield from (
            (entry.name, entry.is_dir(), None, None)
            for entry in entries
            if entry.is_file() or entry.is_dir()
        )


def _extract_entry_metadata(entries: Iterable[fs.FileInfo]) -> Iterator[tuple]:
    for entry in entries:
        if entry.is_file or entry.type == fs.FileType.Directory:
            yield entry.base_name, not entry.is_file, entry.size, entry.mtime


def _stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch metadata for files on a single filesystem, skipping any that were deleted after being listed."""
    resolve = make_filesystem_resolver()
    for paths in filter(None, (batch[0].to_pylist() for batch in batches)):
        filesystems, fs_paths = zip(*map(resolve, paths), strict=True)
        file_infos = zip(paths, filesystems[0].get_file_info(fs_paths), strict=True)
        yield from _to_record_batches(
            (path, False, entry.size, entry.mtime)
            for path, entry in file_infos
            if entry.is_file
        )


def _to_record_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    types = pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", "UTC")
    schema = pa.schema(
        zip(("file_path", "is_folder", "file_size", "modified_at"), types, strict=True)
    )
    while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)


def _read_files(
    name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    resolve = make_filesystem_resolver()

    def read_bytes(path: str) -> bytes:
        filesystem, fs_path = resolve(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            FileIO(fs_path)
            if is_local
            else filesystem.open_input_stream(fs_path, compression=None)
        ) as stream:
            return stream.read()

    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
            contents.append(read_bytes(path))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    name, pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
