"""Bucket devices by normalized MAC, so polls, form batches and retention sweeps don't shuffle unaffected devices."""

from pyspark.sql import Column, DataFrame

from leaselens.operators.leases import apply_device_changeset, with_mac_key
from leaselens.sources.store import Store

# Each task sorts a whole bucket, which takes about 200 MB of memory at this size.
DEVICES_PER_BUCKET = 500_000

# The largest power of two within Spark's bucket count limit.
_MAX_BUCKETS = 1 << 16

# The hash table can't spill to disk and takes about 25 MB at this row count.
_MAX_HASH_ROWS_PER_BUCKET = 100_000


def compute_bucket_count(devices: int) -> int:
    """Return a power-of-two bucket count for this many devices, so the registry is only rebucketed when it doubles."""
    return min(2 << (devices // (2 * DEVICES_PER_BUCKET)).bit_length(), _MAX_BUCKETS)


def get_bucket_count(registry: Store) -> int:
    """Return the bucket count of the devices table, or 0 if it is unbucketed or has no stored data."""
    with registry.transaction():
        return registry.layout("devices").buckets if registry.paths("devices") else 0


def save_bucketed_devices(
    registry: Store, devices: DataFrame, num_buckets: int
) -> None:
    """Overwrite the devices table, bucketed by ``mac_key`` into ``num_buckets`` buckets."""
    registry.replace(
        "devices",
        with_mac_key(devices).repartition(num_buckets, "mac_key"),
        "mac_key",
        num_buckets,
    )


def read_devices_for_mac_join(registry: Store, other_row_count: int = 0) -> DataFrame:
    """Read the devices with their ``mac_key``, for a join on that key against ``other_row_count`` rows.

    Bucketing avoids shuffling the devices. Each bucket is one task, so bucketing is ignored if there are
    too few buckets for the other side, such as when a long history is joined to a small registry.
    """
    with registry.transaction():
        layout = registry.layout("devices")
        if layout.buckets < compute_bucket_count(other_row_count):
            return with_mac_key(registry.read("devices"))
        [path] = registry.paths("devices")
        return layout.load_buckets(registry.spark, path)


def hint_hash_join_if_small(
    registry: Store, df: DataFrame, row_count: int
) -> DataFrame:
    """Hint a shuffle hash join with ``read_devices_for_mac_join`` if each bucket's share of ``df`` fits in memory.

    ``df`` must have at most ``row_count`` rows, with distinct MACs. With the hint, ``df`` is the build side
    and the devices are streamed. Otherwise Spark uses a sort-merge join.
    """
    return (
        df.hint("shuffle_hash")
        if row_count < get_bucket_count(registry) * _MAX_HASH_ROWS_PER_BUCKET
        else df
    )


def merge_into_buckets(registry: Store, changes: DataFrame, change_count: int) -> None:
    """Merge up to ``change_count`` changes into the devices table (see ``apply_device_changeset``).

    Each task merges one bucket and writes it as one file.
    """
    with registry.transaction():
        merged_df = apply_device_changeset(
            read_devices_for_mac_join(registry),
            hint_hash_join_if_small(registry, changes, change_count),
        )
        registry.replace("devices", merged_df, "mac_key", get_bucket_count(registry))


def upsert_devices(
    registry: Store, changes: DataFrame, change_count: int, total_count: int
) -> None:
    """Upsert ``change_count`` devices, bringing the table to ``total_count`` rows.

    The stored devices are only shuffled if the table is unbucketed or needs more buckets.
    """
    with registry.transaction():
        if get_bucket_count(registry) < compute_bucket_count(total_count):
            save_bucketed_devices(
                registry,
                apply_device_changeset(registry.read("devices"), changes),
                compute_bucket_count(total_count),
            )
        else:
            merge_into_buckets(registry, changes, change_count)


def retain_devices(registry: Store, condition: Column) -> None:
    """Delete the devices that don't match ``condition``, preserving the bucketing without a shuffle."""
    with registry.transaction():
        registry.replace(
            "devices",
            read_devices_for_mac_join(registry).filter(condition),
            "mac_key",
            get_bucket_count(registry),
        )
