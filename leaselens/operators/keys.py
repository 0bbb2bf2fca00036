"""Surrogate key allocation for new registry rows.

Memberships have no foreign key constraints, so one may reference a key that isn't assigned yet. A new row
with that key would inherit the membership's permissions. Such keys are *blocked*: allocation skips each
one individually, so a mistyped reference wastes only that key, however large its value.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
)

from leaselens.distributed.ordering import with_row_number_per_part


class AvailableKeys(NamedTuple):
    """All keys greater than ``above``, except those in ``blocked``, a single column that may hold duplicates or nulls."""

    above: int
    blocked: DataFrame | None = None


class KeyAllocation(NamedTuple):
    """The new ``rows`` with their assigned ``uid``, and the updated high-water mark, ``highest``."""

    rows: DataFrame
    highest: int


def get_available_keys(df: DataFrame) -> AvailableKeys:
    """Return the range of positive keys above the maximum ``uid`` in ``df``."""
    return AvailableKeys(df.agg(greatest(F.max("uid"), lit(0))).first()[0])


def assign_uids(
    existing: DataFrame,
    new_rows: DataFrame,
    order_by: Sequence[str],
    available_keys: AvailableKeys | None = None,
) -> DataFrame:
    """Add a ``uid`` column to the new rows, assigning the lowest available keys in ``order_by`` order.

    By default, keys start after the maximum in ``existing``. Callers that track deleted rows or dangling
    references should pass ``available_keys``, so that no key is reused and no orphan matches a new row.
    """
    return allocate_keys(
        {"new": new_rows},
        order_by,
        {"new": available_keys or get_available_keys(existing)},
    )["new"].rows


def allocate_keys(
    new_rows: Mapping[str, DataFrame],
    order_by: Sequence[str],
    available_keys: Mapping[str, AvailableKeys],
) -> dict[str, KeyAllocation]:
    """Assign keys as ``assign_uids`` does, for several tables at once.

    The first sort ranks the rows and the blocked keys. The j-th blocked key has ``key - above - j`` available
    keys below it, so it belongs right after the row of that rank. A second sort interleaves the two, and the
    combined row number gives each row its key. Neither rows nor blocked keys are collected into a single task.
    """
    names = list(new_rows)
    parts = [
        df.select(
            lit(index).alias("part"),
            struct(*order_by).alias("order"),
            struct("*").alias(names[index]),
        )
        for index, df in enumerate(new_rows.values())
    ]
    for index, (above, blocked) in enumerate(map(available_keys.get, names)):
        if blocked is not None:
            skip_keys = blocked.toDF("key").filter(col("key") > above).distinct()
            parts.append(
                skip_keys.select(
                    lit(len(names) + index).alias("part"),
                    (col("key") - above).alias("ahead"),
                )
            )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    sort_cols = [name for name in ("order", "ahead") if name in combined.columns]
    numbered, counts = with_row_number_per_part(combined, "part", sort_cols, "number")

    if any(counts[index] and counts[len(names) + index] for index in range(len(names))):
        ranked = numbered.withColumn("part", col("part") % len(names)).withColumn(
            "rank", _row_rank()
        )
        row_count = array(
            *(lit(counts[index]).cast("long") for index in range(len(names)))
        )[col("part")]
        in_range = ranked.filter(isnull("ahead") | (col("rank") < row_count))
        numbered, counts = with_row_number_per_part(
            in_range, "part", ["rank", "ahead"], "number"
        )

    def build_allocation(index: int, name: str) -> KeyAllocation:
        row = (
            col(name)
            .withField("uid", col("number") + available_keys[name].above)
            .alias("row")
        )
        table_rows = numbered.filter(isnotnull(name)).select(row).select("row.*")
        return KeyAllocation(table_rows, available_keys[name].above + counts[index])

    return {name: build_allocation(index, name) for index, name in enumerate(names)}


def _row_rank() -> Column:
    """Return a row's rank or, for a blocked key, the rank of the last row before it."""
    return coalesce(col("ahead") - col("number"), col("number"))
