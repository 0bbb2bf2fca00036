"""Name and status expressions for the ``devices`` table. The predicates never return null."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull

from leaselens.functions.addresses import format_address
from leaselens.functions.columns import null_as_false
from leaselens.functions.text import BLANK, folded
from leaselens.functions.times import is_reserved, timestamp_ntz_literal

# Values of devices.source: collected from a firewall, or entered through a form.
SOURCE_COLLECTED = "FW"
SOURCE_MANUAL = "form"

# Number of days a device counts as logged in after its last lease.
FRESH_DAYS = 7


def device_name() -> Column:
    """Return the user-assigned display name, falling back to the reported hostname."""
    return coalesce("display_name", "hostname")


def name_and_ip() -> list[Column]:
    """Return the ``name`` and ``ip`` columns used in device listings."""
    return [device_name().alias("name"), format_address().alias("ip")]


def is_named() -> Column:
    """Check whether the device has a display name (even an empty one) or a non-placeholder hostname."""
    return col("display_name").isNotNull() | null_as_false(folded("hostname") != BLANK)


def is_fresh(as_of: datetime, days: int = FRESH_DAYS) -> Column:
    """Check whether the last lease is less than ``days`` days old. Future timestamps count as fresh."""
    return isnotnull("lease_time") & (
        col("lease_time") > timestamp_ntz_literal(as_of - timedelta(days=days))
    )


def is_active(as_of: datetime, days: int = FRESH_DAYS) -> Column:
    """Check whether the device has a fresh lease or a reservation, which never expires."""
    return is_reserved() | is_fresh(as_of, days)


def has_source(source: str) -> Column:
    """Check whether the device came from the given source."""
    return null_as_false(folded("source") == source.lower())
