"""Hardware vendor lookup by MAC prefix (OUI, the first three octets) against a user-supplied table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, replace, substring

from leaselens.distributed.joins import lookup_join
from leaselens.functions.devices import SOURCE_COLLECTED, has_source
from leaselens.functions.text import folded

# Stored when the lookup finds no match, so that the MAC isn't looked up again.
UNKNOWN_VENDOR = "Unknown"

_PREFIX_LENGTH = len("02:00:1a")
_FULL_WIDTH_COMMA = "，"


def needs_vendor_lookup() -> Column:
    """Return a predicate matching collected devices whose vendor hasn't been looked up yet."""
    return has_source(SOURCE_COLLECTED) & isnull("vendor")


def get_pending_vendor_macs(devices: DataFrame) -> DataFrame:
    """Return the MACs of collected devices whose vendor hasn't been looked up yet."""
    return devices.filter(needs_vendor_lookup()).select("mac")


def with_vendor(
    df: DataFrame, vendors: DataFrame, mac_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the vendor of the MAC in ``mac_col``, or ``Unknown`` if there is no match.

    If a prefix has several vendors, the lexicographically smallest is used. The user-supplied table
    can be arbitrarily large, so Spark decides whether to broadcast it based on its size.
    """
    cleaned_vendor = replace("vendor", lit(_FULL_WIDTH_COMMA))
    vendor_lookup = vendors.groupBy(folded("prefix").alias("_prefix")).agg(
        F.min(cleaned_vendor).alias(output_col)
    )
    with_prefix = df.withColumn(
        "_prefix", folded(substring(mac_col, 1, _PREFIX_LENGTH))
    )
    return (
        lookup_join(with_prefix, vendor_lookup, "_prefix", "left")
        .drop("_prefix")
        .fillna({output_col: UNKNOWN_VENDOR})
    )


def enrich_vendors(devices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Fill in missing vendors for collected devices. Existing values are never overwritten."""
    enriched = with_vendor(
        devices.filter(needs_vendor_lookup()).drop("vendor"), vendors, "mac", "vendor"
    )
    return devices.filter(~needs_vendor_lookup()).unionByName(enriched)
