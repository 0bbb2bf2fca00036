"""Build a new installation's tables from the registry's valid rows, with consecutive 32-bit keys."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from leaselens.distributed.joins import lookup_join, with_exists_flag
from leaselens.distributed.ordering import with_row_number_per_part
from leaselens.distributed.scratch import materialize
from leaselens.operators.installation import (
    truncate_lease_time,
    schema_violation_reason,
    create_placeholder_row,
)
from leaselens.schemas import FOREIGN_KEYS, REGISTRY_SCHEMAS

MAX_KEY = 2**31 - 1


class ProvisionedTable(NamedTuple):
    """The result of provisioning one registry table.

    ``written`` holds the accepted rows with their registry ``uid`` and ``new_uid``. ``left_out`` holds the rejected
    rows with a ``status`` (``unfit`` or ``orphan``) and a ``reject_reason``. ``content`` is the installation's
    table, and ``next_uid`` is the key for its next insert.
    """

    written: DataFrame
    left_out: DataFrame
    content: DataFrame
    next_uid: int


def reassign_keys(tables: Mapping[str, DataFrame]) -> dict[str, ProvisionedTable]:
    """Renumber the valid rows of the four tables from 1 in key order, and remap the membership foreign keys.

    A membership is rejected as an orphan unless both its device and its group are written, so no later insert
    can inherit it. An empty status table gets the placeholder row that the installation's application expects.
    Raises OverflowError if a table has too many rows for 32-bit keys.
    """
    validated = {name: _validate_rows(name, tables[name]) for name in REGISTRY_SCHEMAS}
    validated["memberships"] = materialize(
        _validate_foreign_keys(tables["memberships"], validated)
    )
    valid_parts = [
        df.filter(isnull("reject_reason")).select(
            lit(index).alias("part"), "uid", struct("*").alias(name)
        )
        for index, (name, df) in enumerate(validated.items())
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), valid_parts
    )
    numbered, counts = with_row_number_per_part(combined, "part", ["uid"], "new_uid")
    if max(counts.values(), default=0) >= MAX_KEY:
        raise OverflowError(
            f"a table has {max(counts.values())} rows, too many for 32-bit keys"
        )

    def extract_table_rows(name: str) -> DataFrame:
        table_rows = numbered.filter(isnotnull(name)).select(
            col("new_uid").cast("int"), f"{name}.*"
        )
        return table_rows.drop("reject_reason")

    written = {name: extract_table_rows(name) for name in REGISTRY_SCHEMAS}
    for name, fk_col in FOREIGN_KEYS.items():
        key_map = written[name].selectExpr(f"uid AS {fk_col}", "new_uid AS target")
        joined = lookup_join(written["memberships"], key_map, fk_col)
        written["memberships"] = joined.withColumn(fk_col, col("target")).drop("target")

    def build_table(name: str, row_count: int) -> ProvisionedTable:
        status = lit("orphan" if name == "memberships" else "unfit")
        rejected = (
            validated[name]
            .filter(isnotnull("reject_reason"))
            .withColumn("status", status)
        )
        content = written[name].withColumn("uid", col("new_uid")).drop("new_uid")
        if name == "firewall_status" and not row_count:
            content = content.unionByName(
                create_placeholder_row(content.sparkSession), allowMissingColumns=True
            )
            row_count = 1
        return ProvisionedTable(written[name], rejected, content, row_count + 1)

    return {
        name: build_table(name, counts[index]) for index, name in enumerate(validated)
    }


def _validate_rows(name: str, df: DataFrame) -> DataFrame:
    return truncate_lease_time(df).withColumn(
        "reject_reason", schema_violation_reason(name)
    )


def _validate_foreign_keys(
    memberships: DataFrame, validated_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``reject_reason`` to memberships whose device or group is null, unknown or invalid."""
    flagged = memberships
    for name, fk_col in FOREIGN_KEYS.items():
        valid_keys = (
            validated_tables[name]
            .filter(isnull("reject_reason"))
            .select(col("uid").alias(fk_col))
        )
        flagged = with_exists_flag(flagged, valid_keys, f"has_{fk_col}")
    reason = when(~col("has_device_uid"), "no_device").when(
        ~col("has_group_uid"), "no_group"
    )
    return flagged.select(*memberships.columns, reason.alias("reject_reason"))
