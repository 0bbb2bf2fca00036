"""Limit the memory usage of Python workers, which run outside the executor heap and are reused across jobs."""

import ctypes
import sys

import pyarrow as pa

from leaselens.distributed.batches import use_small_batches

__all__ = ["release_memory", "use_small_batches"]


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc would otherwise retain it for the lifetime of the worker."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
