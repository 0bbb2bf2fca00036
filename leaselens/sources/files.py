"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the default file system's scheme if it has none."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, glob = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, path: str) -> None:
    """Rename a completed file or directory to its final path. Raises FileExistsError if ``path`` already exists."""
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target
    ):
        raise FileExistsError(path)


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. Raises FileExistsError if ``path`` already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def new_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` and return its path."""
    path = f"{parent.rstrip('/')}/leaselens-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Like ``remove``, but defer the deletion until the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(hadoop_path)
