"""Deduplicate lease sightings into one row per lease, since every poll reports all active leases again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# Deduplication key for sightings. Values are compared exactly, with null-safe equality.
LEASE_KEY_COLUMNS = ("interface", "ip_num", "mac", "hostname", "lease_time")


def leases_to_sightings(leases: DataFrame) -> DataFrame:
    """Convert typed leases to the ``aggregate_sightings`` schema, each with a sighting count of 1."""
    return leases.select(
        "seq",
        *LEASE_KEY_COLUMNS,
        col("seq").alias("last_seq"),
        col("polled_at").alias("first_polled_at"),
        col("polled_at").alias("last_polled_at"),
        lit(1).cast("long").alias("sightings"),
    )


def aggregate_sightings(sightings: DataFrame) -> DataFrame:
    """Return one row per lease: minimum ``seq``, maximum ``last_seq``, first and last poll time, and total ``sightings``.

    The output can be re-aggregated with other rows in any order. Each lease keeps the ``seq`` of its first
    arrival, so merging the aggregated rows gives the same devices as merging all sightings.
    """
    aggregated = sightings.groupBy(*LEASE_KEY_COLUMNS).agg(
        F.min("seq").alias("seq"),
        F.max("last_seq").alias("last_seq"),
        F.min("first_polled_at").alias("first_polled_at"),
        F.max("last_polled_at").alias("last_polled_at"),
        F.sum("sightings").alias("sightings"),
    )
    return aggregated.select(*sightings.columns)
