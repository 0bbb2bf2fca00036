"""Validate lease entries and upsert them into the registry's devices. Only a strictly newer lease updates a device.

``arrival_cols`` names the integer columns that define arrival order: ``seq`` for a table of entries,
or ``doc_id`` and ``entry_no`` for entries extracted from XML responses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from leaselens.distributed.ordering import best_per_key
from leaselens.distributed.scratch import materialize
from leaselens.functions.addresses import parse_address
from leaselens.functions.columns import ColumnOrName, descending, null_as_false
from leaselens.functions.devices import SOURCE_COLLECTED
from leaselens.functions.text import BLANK, folded, strip_or_blank, strip_whitespace
from leaselens.functions.times import (
    RESERVATION_TIMESTAMP,
    is_reserved,
    timestamp_ntz_literal,
    parse_lease_time,
)
from leaselens.operators.keys import AvailableKeys, assign_uids
from leaselens.operators.rejects import build_rejected_struct, with_reject_reason

ALL_INTERFACES = "all"
SEQ_ORDER = ("seq",)
DOCUMENT_ORDER = ("doc_id", "entry_no")

# The device columns that a newer lease overwrites.
_LEASE_COLUMNS = ("ip_num", "hostname", "lease_time")

_REJECT_REASON_SQL = """
    CASE
        WHEN _ip IS NULL OR _ip = '' THEN 'missing_ip'
        WHEN ip_num IS NULL THEN 'bad_ip'
        WHEN lease_time IS NULL THEN 'bad_time'
    END
"""


def filter_interface(df: DataFrame, interface: str) -> DataFrame:
    """Filter entries or responses to an exact interface name. ``all`` disables the filter."""
    return (
        df if interface == ALL_INTERFACES else df.filter(col("interface") == interface)
    )


def _validate_entries(entries: DataFrame) -> DataFrame:
    """Add ``clean_mac``, ``ip_num``, ``lease_time`` and ``reject_reason`` to the raw entries."""
    trimmed = entries.withColumns(
        {"_ip": strip_whitespace("ip"), "_time": strip_whitespace("leasetime")}
    )
    parsed = trimmed.withColumns(
        {
            "clean_mac": strip_or_blank("mac"),
            "ip_num": parse_address("_ip"),
            "lease_time": coalesce(
                parse_lease_time("_time"),
                when(isnull("_time"), timestamp_ntz_literal(RESERVATION_TIMESTAMP)),
            ),
        }
    )
    # The generator blocks predicate pushdown. Without it, each filter on these columns would
    # inline its own copy of the parsing expressions and re-evaluate them.
    parsed_cols = expr(
        "inline(array(struct(clean_mac, ip_num, lease_time, reject_reason)))"
    )
    return with_reject_reason(parsed, expr(_REJECT_REASON_SQL)).select(
        *entries.drop("reject_reason").columns, parsed_cols
    )


def _typed_columns(entries: DataFrame) -> list[ColumnOrName]:
    passthrough = entries.drop(
        "ip", "mac", "hostname", "leasetime", "xml", "reject_reason"
    ).columns
    return [
        *passthrough,
        "ip_num",
        col("clean_mac").alias("mac"),
        strip_or_blank("hostname").alias("hostname"),
        "lease_time",
    ]


def normalize_leases(entries: DataFrame) -> DataFrame:
    """Parse the string columns ``ip``, ``mac``, ``hostname`` and ``leasetime``; other columns pass through.

    A missing MAC or hostname becomes ``blank``, and a missing time marks a reservation. Invalid entries
    are retained with a ``reject_reason`` of ``missing_ip``, ``bad_ip`` or ``bad_time``.
    """
    return _validate_entries(entries).select(*_typed_columns(entries), "reject_reason")


def accepted_leases(entries: DataFrame) -> DataFrame:
    """Return the valid entries as typed leases with ``mac_key``, the case-folded MAC that identifies a device."""
    valid_entries = _validate_entries(entries).filter(isnull("reject_reason"))
    return valid_entries.select(
        *_typed_columns(entries), folded("clean_mac").alias("mac_key")
    )


def sift_entries(entries: DataFrame) -> DataFrame:
    """Like ``accepted_leases``, but retain invalid entries, with their raw values and reason in ``rejected``."""
    columns = [*_typed_columns(entries), folded("clean_mac").alias("mac_key")]
    return _validate_entries(entries).select(*columns, build_rejected_struct(entries))


def has_mac() -> Column:
    """Return whether a lease has a device's MAC rather than the shared placeholder key ``blank``."""
    return col("mac_key") != BLANK


def filter_traceable_leases(leases: DataFrame) -> DataFrame:
    """Keep leases that identify a device at a point in time, excluding reservations and entries without a MAC."""
    return leases.filter(has_mac() & ~is_reserved())


def latest_first_order(arrival_cols: Sequence[str] = SEQ_ORDER) -> list[Column]:
    """Return ranking columns that prefer the latest lease time, breaking ties by earliest arrival."""
    return [col("lease_time"), *map(descending, arrival_cols)]


def get_latest_lease_per_mac(
    leases: DataFrame, arrival_cols: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Return the latest lease for each MAC. Also supports streaming DataFrames."""
    candidates = leases.select(
        "mac_key", *arrival_cols, "mac", "interface", *_LEASE_COLUMNS
    )
    return best_per_key(candidates, ["mac_key"], *latest_first_order(arrival_cols))


def classify_leases(
    leases: DataFrame, devices: DataFrame, arrival_cols: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Preview a merge by labeling each MAC's latest lease as ``insert``, ``update`` or ``ignore``."""
    stored = devices.select(
        folded("mac").alias("mac_key"),
        col("uid").alias("device_uid"),
        col("lease_time").alias("stored_time"),
    )
    action = (
        when(isnull("device_uid"), "insert")
        .when(col("lease_time") > col("stored_time"), "update")
        .otherwise("ignore")
    )
    matched = get_latest_lease_per_mac(leases, arrival_cols).join(
        stored, "mac_key", "left"
    )
    return matched.select(
        "mac_key", *arrival_cols, "lease_time", "device_uid", action.alias("action")
    )


def aggregate_leases_by_mac(
    leases: DataFrame, arrival_cols: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Aggregate by ``mac_key`` into the ``newest`` lease's values and the ``first`` lease's arrival order and MAC text.

    The ``rejected`` entries from ``sift_entries`` are grouped separately, so each appears once in the output.
    """
    group_cols = (
        ["mac_key", "rejected"] if "rejected" in leases.columns else ["mac_key"]
    )
    return (
        with_mac_key(leases)
        .groupBy(*group_cols)
        .agg(
            max_by(
                struct(*_LEASE_COLUMNS), struct(*latest_first_order(arrival_cols))
            ).alias("newest"),
            F.min(struct(*arrival_cols, "mac")).alias("first"),
        )
    )


def with_mac_key(df: DataFrame) -> DataFrame:
    """Add ``mac_key``, the case-folded MAC. An existing column is preserved, as the data may be partitioned by it."""
    return df if "mac_key" in df.columns else df.withColumn("mac_key", folded("mac"))


def join_latest_leases(devices: DataFrame, latest_leases: DataFrame) -> DataFrame:
    """Full outer join the devices with their latest leases on ``mac_key``."""
    return with_mac_key(devices).join(latest_leases, "mac_key", "full").drop("mac_key")


def _is_renewed() -> Column:
    return col("newest.lease_time") > col("lease_time")


def is_changed() -> Column:
    """Return whether a row from ``join_latest_leases`` updates or inserts a device."""
    return isnull("uid") | _is_renewed()


def apply_lease_renewals(matched: DataFrame) -> DataFrame:
    """Update each stored device from its latest lease if that is strictly newer. A null time never causes an update."""
    updates = {
        name: when(_is_renewed(), col("newest")[name]).otherwise(col(name))
        for name in _LEASE_COLUMNS
    }
    return matched.filter(isnotnull("uid")).withColumns(updates).drop("newest", "first")


def build_new_devices(matched: DataFrame) -> DataFrame:
    """Build a device without a ``uid`` for each unmatched lease from ``join_latest_leases``. ``first`` is the sort key."""
    null_string = lit(None).cast("string")
    defaults = {
        "vendor": null_string,
        "display_name": null_string,
        "source": lit(SOURCE_COLLECTED),
    }
    return (
        matched.filter(isnull("uid"))
        .select("first", "first.mac", "newest.*")
        .withColumns(defaults)
    )


def merge_matched(
    matched: DataFrame, available_keys: AvailableKeys | None = None
) -> DataFrame:
    """Apply renewals and append new devices, assigning their keys in the arrival order of their first lease."""
    renewed = apply_lease_renewals(matched)
    return renewed.unionByName(
        assign_uids(
            renewed, build_new_devices(matched), ["first"], available_keys
        ).drop("first")
    )


def apply_device_changeset(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes into the devices by ``mac_key`` and ``uid``. The result includes ``mac_key``.

    A change flagged ``is_deleted`` deletes its row. A full join preserves the partitioning of bucketed devices,
    which an anti join followed by a union would not.
    """
    devices, changes = with_mac_key(devices), with_mac_key(changes)
    change = col("change")
    # Compare uid with a range predicate, because Spark would shuffle both sides on any equi-join key.
    join_condition = (col("mac_key") == change.mac_key) & col("uid").between(
        change.uid, change.uid
    )
    joined = devices.join(
        changes.select(struct("*").alias("change")), join_condition, "full"
    )
    if "is_deleted" in changes.columns:
        joined = joined.filter(~null_as_false(change.is_deleted))
    merged_cols = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in devices.columns
    }
    return joined.withColumns(merged_cols).drop("change")


def merge_leases(
    devices: DataFrame,
    leases: DataFrame,
    arrival_cols: Sequence[str] = SEQ_ORDER,
    available_keys: AvailableKeys | None = None,
) -> DataFrame:
    """Upsert typed leases into the devices by MAC.

    The merge is idempotent. A reservation is dated 1970, so it can insert a device but doesn't
    overwrite one.
    """
    return merge_matched(
        materialize(
            join_latest_leases(devices, aggregate_leases_by_mac(leases, arrival_cols))
        ),
        available_keys,
    )
