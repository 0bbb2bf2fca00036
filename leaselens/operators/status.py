"""Track the status of each firewall by serial number, keeping the last snapshot in arrival order."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, struct

from leaselens.distributed.ordering import best_per_key
from leaselens.distributed.scratch import materialize
from leaselens.functions.columns import null_as_false
from leaselens.operators.keys import AvailableKeys, assign_uids
from leaselens.operators.rejects import build_rejected_struct, with_reject_reason
from leaselens.schemas import STATUS_FIELDS

_REJECT_REASON_SQL = """
    CASE
        WHEN serial IS NULL OR serial = '' THEN 'missing_serial'
        WHEN hostname IS NULL OR hostname = '' THEN 'missing_hostname'
    END
"""
_ARRIVAL_ORDER = ("doc_id", "entry_no")


def accepted_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that have a non-empty serial number and hostname."""
    return snapshots.filter(expr(_REJECT_REASON_SQL).isNull())


def get_latest_firewall_status(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid snapshot for each serial by arrival order, regardless of poll time."""
    return best_per_key(
        accepted_snapshots(snapshots), ["serial"], *_ARRIVAL_ORDER
    ).select(*snapshots.columns)


def get_latest_and_rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Like ``get_latest_firewall_status``, but also retain each invalid snapshot, with its reason in ``rejected``."""
    columns = [*_ARRIVAL_ORDER, "polled_at", *STATUS_FIELDS]
    validated = with_reject_reason(snapshots, expr(_REJECT_REASON_SQL)).select(
        *columns, build_rejected_struct(snapshots)
    )
    return best_per_key(validated, ["serial", "rejected"], *_ARRIVAL_ORDER).select(
        *columns, "rejected"
    )


def filter_new_snapshots(snapshots: DataFrame, last_arrivals: DataFrame) -> DataFrame:
    """Keep the snapshots that arrived after their serial's offset from ``get_last_arrivals``, or whose serial has none."""
    offsets = last_arrivals.select("serial", struct(*_ARRIVAL_ORDER).alias("noted"))
    return (
        snapshots.join(offsets, "serial", "left")
        .filter(~null_as_false(struct(*_ARRIVAL_ORDER) <= col("noted")))
        .drop("noted")
    )


def get_last_arrivals(*dfs: DataFrame) -> DataFrame:
    """Return the latest offset (``doc_id``, ``entry_no``) for each ``serial`` across snapshots or earlier results."""
    arrivals = reduce(
        DataFrame.union, (df.select("serial", *_ARRIVAL_ORDER) for df in dfs)
    )
    return best_per_key(arrivals, ["serial"], *_ARRIVAL_ORDER)


def resolve_current_status(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each serial's latest snapshot, falling back to its newest stored row. ``uid`` is null for a new serial."""
    combined = stored.filter(col("serial") != "").unionByName(
        accepted_snapshots(snapshots), allowMissingColumns=True
    )
    # Stored rows have a null doc_id, which sorts lowest, so any snapshot takes precedence over them.
    latest = max_by(struct(*STATUS_FIELDS), struct("doc_id", "entry_no", "uid"))
    return (
        combined.groupBy("serial")
        .agg(F.max("uid").alias("uid"), latest.alias("last"))
        .select("uid", "last.*")
    )


def merge_status(
    stored: DataFrame, snapshots: DataFrame, available_keys: AvailableKeys | None = None
) -> DataFrame:
    """Upsert snapshots into the stored status by serial. New firewalls get keys in serial order."""
    current = materialize(resolve_current_status(stored, snapshots))
    new_firewalls = assign_uids(
        stored, current.filter(isnull("uid")), ["serial"], available_keys
    )
    return current.dropna(subset="uid").unionByName(new_firewalls)
