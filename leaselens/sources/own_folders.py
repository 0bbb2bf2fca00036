"""Clean up superseded data folders so that a long-running job's store doesn't grow without bound.

Every batch that changes a device rewrites the whole devices table, and every export replaces the previous
one. A job may delete superseded folders, but only those it has written since it started. Folders from
earlier runs and other jobs are left in place (see ``Store.unused_folders``).
"""

import logging
from collections.abc import Collection

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from leaselens.sources import files

_logger = logging.getLogger(__name__)


class JobFolderTracker:
    """Track one job's data folders, retaining any that the latest version or the ``keep`` before it may reference."""

    def __init__(self, spark: SparkSession, keep: int) -> None:
        if keep < 1:
            raise ValueError(
                "keep at least one earlier version, since a reader may just have opened it"
            )
        self._spark, self._keep = spark, keep
        # Maps each folder to the first observed version that doesn't reference it.
        self._dropped_at: dict[str, int | None] = {}

    def add(self, folder: str) -> None:
        """Register a folder before it is written, so that it is cleaned up even if its version is never committed."""
        self._dropped_at[folder] = None

    def remove_superseded(
        self, version: int, referenced_folders: Collection[str]
    ) -> None:
        """Record a committed version and delete folders past retention. Failed deletes are retried on the next call."""
        for folder in self._dropped_at.keys() - referenced_folders:
            self._dropped_at[folder] = self._dropped_at[folder] or version
            if version - self._dropped_at[folder] >= self._keep:
                try:
                    files.remove(self._spark, folder)
                    del self._dropped_at[folder]
                except Py4JError:
                    _logger.warning(
                        "could not remove the superseded folder %s",
                        folder,
                        exc_info=True,
                    )
