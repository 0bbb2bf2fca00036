"""A merge-on-read table that is upserted by key in each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leaselens.distributed.ordering import best_per_key
from leaselens.session import STATE_STORE_SETTINGS, default_settings
from leaselens.sources import files
from leaselens.sources.store import Store
from leaselens.streaming.runner import Schedule


@dataclass(frozen=True)
class LiveTable:
    """The table ``name`` in a store, with one current row for each value of ``keys``.

    Each batch appends only the changed rows, and readers take the latest version per key. Parts are compacted
    into one once there are at least ``max_parts`` and the later parts total at least half the size of the first.
    This keeps amortized write amplification to a small constant, regardless of table size.
    """

    name: str
    keys: tuple[str, ...]
    max_parts: int = 16

    def create(self, store: Store, schema: StructType, **options: str) -> None:
        """Create the table if it does not exist, so that it can be read before its first batch."""
        store.create(
            self.name, StructType(list(schema)).add("_version", "long"), **options
        )

    def follow(
        self, aggregated_df: DataFrame, store: Store, schedule: Schedule
    ) -> StreamingQuery:
        """Start a query that syncs the table with a streaming aggregation on the same keys, using off-heap state."""
        with default_settings(aggregated_df.sparkSession, STATE_STORE_SETTINGS):
            return schedule.start(
                aggregated_df, lambda updates, _: self.upsert(store, updates), "update"
            )

    def upsert(self, store: Store, updates: DataFrame, fold: bool = False) -> None:
        """Upsert ``updates`` by key. This is idempotent: a replayed batch writes the same rows.

        Set ``fold`` to force a compaction, which removes all superseded rows.
        """
        with store.transaction():
            versioned = updates.withColumn("_version", lit(store.version).cast("long"))
            if fold or self._is_worth_folding(store):
                store.replace(
                    self.name,
                    best_per_key(
                        store.read(self.name).unionByName(versioned),
                        self.keys,
                        "_version",
                    ),
                )
            else:
                store.log(self.name, versioned)

    def read(
        self, store: Store, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key. ``prefilter`` runs first and may only use columns that are constant per key."""
        with store.transaction():
            df = prefilter(store.read(self.name))
            latest = (
                df
                if len(store.paths(self.name)) < 2
                else best_per_key(df, self.keys, "_version")
            )
        return latest.select(*df.drop("_version").columns)

    def _is_worth_folding(self, store: Store) -> bool:
        if len(parts := store.paths(self.name)) < self.max_parts:
            return False
        base_size, *delta_sizes = (files.size(store.spark, part) for part in parts)
        return 2 * sum(delta_sizes) >= base_size
