"""Reconciliation of a single-server installation's tables with the registry. Both sides use the registry's names."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring_index,
    when,
)

from leaselens.distributed.joins import with_exists_flag
from leaselens.functions.columns import null_as_false
from leaselens.functions.text import folded
from leaselens.schemas import (
    IP_DECIMAL_PRECISION,
    INSTALLATION_LAYOUTS,
    REGISTRY_SCHEMAS,
    STATUS_FIELDS,
)

# A new installation is seeded with a status row that has only this hostname set.
PLACEHOLDER_HOSTNAME = "temp"


def create_placeholder_row(spark: SparkSession) -> DataFrame:
    """Create the placeholder row (``uid`` and ``hostname``) for a status table with no firewalls."""
    return (
        spark.range(1, 2).toDF("uid").withColumn("hostname", lit(PLACEHOLDER_HOSTNAME))
    )


def drop_placeholder(status: DataFrame) -> DataFrame:
    """Drop the placeholder row, keeping only the status rows of real firewalls."""
    detail_columns = [name for name in STATUS_FIELDS if name != "hostname"]
    return status.filter(
        ~col("hostname").eqNullSafe(PLACEHOLDER_HOSTNAME)
        | coalesce(*detail_columns).isNotNull()
    )


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds, the precision that an installation stores."""
    return substring_index(timestamp.cast("string"), ".", 1).cast("timestamp_ntz")


def truncate_lease_time(df: DataFrame) -> DataFrame:
    """Apply ``truncate_to_seconds`` to a registry table's ``lease_time`` column, if it has one."""
    return (
        df.withColumn("lease_time", truncate_to_seconds(col("lease_time")))
        if "lease_time" in df.columns
        else df
    )


def build_baseline(df: DataFrame, is_visible: Column | bool = True) -> DataFrame:
    """Build the baseline (see ``sources.baseline``) for an installation that exposes these rows under the same keys."""
    row = when(lit(is_visible), struct(*df.columns)).alias("row")
    return truncate_lease_time(df).select(col("uid").alias("installed_uid"), "uid", row)


def reconcile(table_name: str, current: DataFrame, installed: DataFrame) -> DataFrame:
    """Diff a table by ``uid``, returning the ``action`` and the installation's resulting ``row``, if any.

    The action is ``delete``, ``refuse``, ``insert``, ``keep`` or ``update``. Timestamps are truncated to seconds,
    but strings are never truncated: a row that violates the installation's schema is returned in ``rejected``
    with its reason. Its installed version is retained, unless a valid device now has that MAC. Changes don't
    cascade. ``is_outdated`` flags the keys whose installed row is inserted, updated or deleted.
    """
    columns = REGISTRY_SCHEMAS[table_name].names
    validated = truncate_lease_time(current).withColumn(
        "reject_reason", schema_violation_reason(table_name)
    )
    new_rows = validated.select("uid", struct(*columns).alias("new"), "reject_reason")
    old_rows = installed.select("uid", struct(*columns).alias("old"))
    if "mac" in columns:
        used_macs = validated.filter(isnull("reject_reason")).select(
            folded("mac").alias("mac_key")
        )
        old_rows = with_exists_flag(
            old_rows.withColumn("mac_key", folded("old.mac")), used_macs, "is_displaced"
        )
    else:
        old_rows = old_rows.withColumn("is_displaced", lit(False))

    is_rejected = isnotnull("reject_reason")
    action = (
        when(isnull("new"), "delete")
        .when(is_rejected, "refuse")
        .when(isnull("old"), "insert")
        .when(
            reduce(
                and_,
                (
                    col("new")[column].eqNullSafe(col("old")[column])
                    for column in columns
                ),
            ),
            "keep",
        )
        .otherwise("update")
    )
    return new_rows.join(old_rows, "uid", "full").select(
        "uid",
        action.alias("action"),
        when(~is_rejected, col("new"))
        .when(~col("is_displaced"), col("old"))
        .alias("row"),
        when(
            is_rejected, col("new").withField("reject_reason", col("reject_reason"))
        ).alias("rejected"),
        when(is_rejected, null_as_false(col("is_displaced")))
        .otherwise(action != "keep")
        .alias("is_outdated"),
    )


def schema_violation_reason(table_name: str) -> Column:
    """Return a row's first violation of the installation's schema, such as ``hostname_too_long``, or null."""
    reasons = []
    for column, max_length in INSTALLATION_LAYOUTS[table_name].widths.items():
        reasons.append(when(length(column) > max_length, f"{column}_too_long"))
        reasons.append(when(col(column).rlike(r"[^\x00-\xFF]"), f"{column}_not_latin1"))
    if "ip_num" in REGISTRY_SCHEMAS[table_name].names:
        max_ip_num = 10**IP_DECIMAL_PRECISION - 1
        reasons.append(
            when(~col("ip_num").between(-max_ip_num, max_ip_num), "ip_num_too_long")
        )
    return coalesce(*reasons, lit(None).cast("string"))
