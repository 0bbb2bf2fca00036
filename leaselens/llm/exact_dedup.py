"""Exact deduplication using an extendible hash index in shared Parquet files. Uses only built-in Spark functions.

A text's *key* is its 64-bit hash, and the key's leading ``depth`` bits select its *slot* in the
directory. Each slot points to a bucket, and adjacent slots share a bucket until it overflows. The
index has one entry per distinct text. Hash collisions are resolved by chaining: every entry after the
first in a chain stores its text bytes, so correctness does not depend on hashes being unique.
See Fagin, Nievergelt, Pippenger and Strong, "Extendible Hashing" (1979).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sha2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from leaselens.distributed.joins import lookup_join, with_exists_flag
from leaselens.distributed.scratch import create_scratch_folder, scratch_table
from leaselens.llm.bloom import build_filter
from leaselens.llm.columns import text_bytes

KeyFunction = Callable[[Column], Column]

# A hot key holds more than this fraction of all rows, so there are fewer than 1 / fraction hot keys.
_HOT_KEY_FRACTION = 1e-5


@dataclass(frozen=True)
class HashIndex:
    """The tables that make up an extendible hash index.

    ``directory``: ``slot``, ``bucket``, ``local_depth``; there are 2 ** ``depth`` slots.
    ``entries``: ``bucket``, ``key``, ``link`` (zero-based position in the key's chain), ``keep_id``, ``group_size``.
    ``chains``: ``key``, ``link`` and ``bytes`` of every entry after the first in its collision chain.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame
    chains: DataFrame


def find_exact_duplicates(
    documents: DataFrame,
    folder: str | None = None,
    bucket_capacity: int = 1024,
    key: KeyFunction = xxhash64,
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared byte for byte, with null treated as empty. The largest ``doc_id`` in each group
    is kept; null ids sort lowest. Repeated rows each count towards the group size and get the same
    result. The index is written to ``folder``, which must not already contain one and defaults to
    the application's scratch space. Texts are never truncated, an empty input returns no rows,
    and extra columns are ignored regardless of their names.
    """
    rows = documents.select("doc_id", text_bytes("text").alias("bytes")).withColumn(
        "key", key(col("bytes"))
    )
    index = _build_index(
        rows, folder or create_scratch_folder(documents.sparkSession), bucket_capacity
    )

    # Collisions are rare, so the chains table is small enough for Spark to join without shuffling the texts again.
    lookup_keys = lookup_join(rows, index.chains, ["key", "bytes"], "left").select(
        "doc_id",
        "key",
        _directory_slot(index.depth),
        coalesce("link", lit(0)).alias("link"),
        sha2("bytes", 256).alias("text_sha256"),
    )
    matched = lookup_join(
        lookup_join(lookup_keys, index.directory, "slot"),
        index.entries,
        ["bucket", "key", "link"],
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return matched.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def open_index(spark: SparkSession, folder: str) -> HashIndex:
    """Load the index that ``find_exact_duplicates`` wrote to ``folder``."""
    directory, buckets, chains = (
        spark.read.parquet(f"{folder}/{name}")
        for name in ("directory", "buckets", "chains")
    )
    return HashIndex(
        directory.agg(F.max("local_depth")).first()[0],
        directory,
        buckets.drop("bytes"),
        chains,
    )


def _directory_slot(depth: int) -> Column:
    # Shift in two steps because a single shift by 64 bits is a no-op.
    return shiftrightunsigned(shiftrightunsigned("key", 1), 63 - depth).alias("slot")


def _build_index(rows: DataFrame, folder: str, capacity: int) -> HashIndex:
    spark = rows.sparkSession
    key_stats = scratch_table(
        rows.groupBy("key").agg(
            count("*").alias("count"), F.max("doc_id").alias("keep_id")
        )
    )
    n_keys, n_rows = key_stats.agg(count("*"), coalesce(F.sum("count"), lit(0))).first()
    depth, directory = _grow_directory(key_stats, n_keys, capacity)
    directory.write.parquet(f"{folder}/directory")

    hot_threshold = max(capacity, n_rows * _HOT_KEY_FRACTION)
    hot_keys = key_stats.filter(col("count") > hot_threshold).select(
        "key", ceil(col("count") / hot_threshold).alias("helpers")
    )
    entries = _build_index_entries(rows, key_stats, depth, hot_keys).withColumn(
        "slot", _directory_slot(depth)
    )
    bucketed = lookup_join(
        entries, spark.read.parquet(f"{folder}/directory"), "slot"
    ).repartition("bucket")
    chained = bucketed.withColumn(
        "link",
        row_number().over(Window.partitionBy("bucket", "key").orderBy("bytes")) - 1,
    )
    stored_bytes = when(col("link") > 0, col("bytes")).alias("bytes")
    chained.select(
        "bucket", "key", "link", "keep_id", "group_size", stored_bytes
    ).write.parquet(f"{folder}/buckets")

    collisions = (
        spark.read.parquet(f"{folder}/buckets")
        .filter("link > 0")
        .select("key", "link", "bytes")
    )
    collisions.write.parquet(f"{folder}/chains")
    return open_index(spark, folder)


def _grow_directory(
    key_stats: DataFrame, n_keys: int, capacity: int
) -> tuple[int, DataFrame]:
    """Double the directory, splitting only overflowing buckets, until every bucket is within capacity.

    Starts at a lower bound on the depth needed for ``n_keys``. Keys with a long common prefix could cause runaway
    doubling, so the number of slots is capped at the number of keys and such buckets are left oversized.
    """
    depth = max((n_keys // capacity).bit_length() - 1, 0)
    slots = key_stats.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while 2 << depth <= n_keys:
        overflowing = scratch_table(
            key_stats.groupBy(_directory_slot(depth))
            .count()
            .filter(col("count") > capacity)
            .select("slot")
        )
        if overflowing.isEmpty():
            break
        child_slots = explode(array(col("slot") * 2, col("slot") * 2 + 1))
        new_local_depth = col("local_depth") + col("splits").cast("int")
        slots = with_exists_flag(slots, overflowing, "splits").select(
            child_slots.alias("slot"), new_local_depth.alias("local_depth")
        )
        depth += 1
    # A bucket's id is its key prefix, with a leading 1 bit to encode the prefix length.
    bucket = call_function(
        "shiftright", col("slot") + (1 << depth), depth - col("local_depth")
    )
    return depth, slots.select("slot", bucket.alias("bucket"), "local_depth")


def _build_index_entries(
    rows: DataFrame, key_stats: DataFrame, depth: int, hot_keys: DataFrame
) -> DataFrame:
    """Like ``_distinct_texts``, but skip the shuffle for texts whose key occurs once, as they need no comparison.

    A size-bounded Bloom filter selects the rows with repeated keys. Its few false positives are dropped afterwards.
    """
    singletons = key_stats.filter("count = 1").withColumnRenamed("count", "group_size")
    candidates = build_filter(
        key_stats.filter("count > 1").select("key")
    ).possible_hits(rows, "key")
    deduplicated = _distinct_texts(candidates, depth, hot_keys).filter(
        isnotnull("bytes") | (col("group_size") > 1)
    )
    return deduplicated.unionByName(singletons, allowMissingColumns=True)


def _distinct_texts(rows: DataFrame, depth: int, hot_keys: DataFrame) -> DataFrame:
    """Return each distinct text's ``key``, ``keep_id`` and ``group_size``, plus its ``bytes`` if the key may collide.

    This is the only shuffle of the texts: they are partitioned by slot and compared byte for byte
    within each partition. Hot keys are salted first to spread their rows over several tasks.
    """
    salt = pmod(xxhash64("doc_id"), col("helpers")).alias("helper")
    salted = rows.join(broadcast(hot_keys), "key", "left").select(
        "doc_id", "key", "bytes", _directory_slot(depth), salt
    )
    grouped = salted.repartition("slot", "helper").groupBy(
        "slot", "helper", "key", "bytes"
    )
    texts = grouped.agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )

    is_collision_free = isnull("helper") & (
        count("*").over(Window.partitionBy("slot", "helper", "key")) == 1
    )
    merged = texts.withColumn("bytes", when(~is_collision_free, col("bytes"))).groupBy(
        "key", "bytes"
    )
    return merged.agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
