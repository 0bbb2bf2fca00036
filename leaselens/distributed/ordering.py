"""Skew-resistant operations on ordered rows that never sort all rows of a key in one task.

A plain window sends each key to a single task, and a cloned MAC or a busy address can account for a
third of a feed. These functions split each key's rows into contiguous *blocks*, process the blocks
in parallel, and exchange only one or two rows per block across block boundaries.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import materialize
from leaselens.functions.columns import ColumnOrName

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def best_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Also supports streaming DataFrames.

    This is an aggregation, so each task reduces its rows to one per key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    best_row = max_by(struct(*value_cols), struct(*order_by)).alias("_best")
    return df.groupBy(*keys).agg(best_row).select(*keys, "_best.*")


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in ``order_by`` order, which must have no ties.

    Each partition of a range sort numbers its own rows, offset by the sizes of the preceding
    partitions. The sorted rows are checkpointed, so the numbers are stable if an executor is lost.
    """
    numbered_df, _ = with_row_number_per_part(
        df.withColumn("_part", lit(0)), "_part", order_by, output_col
    )
    return numbered_df.withColumn(output_col, col(output_col) + (start - 1)).drop(
        "_part"
    )


def with_row_number_per_part(
    df: DataFrame, part_col: str, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, Counter[int]]:
    """Like ``with_row_number``, but restart at 1 for each ``part_col`` value (0, 1, 2, ...) and also return part sizes.

    This lets one sort number several tables. The driver collects a count per partition and part, so keep parts few.
    """
    sorted_df = materialize(
        df.orderBy(part_col, *order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS)
    # Part and partition ID are both non-decreasing in sort order, so their sum identifies each segment of rows.
    segments = (
        sorted_df.groupBy(partition_id + col(part_col), part_col)
        .agg(F.min("_id"), count("*"))
        .collect()
    )
    part_sizes, offsets = Counter(), {}
    for segment_id, part_id, first_id, row_count in sorted(segments):
        offsets[segment_id] = part_sizes[part_id] + 1 - first_id
        part_sizes[part_id] += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(segment_id, 0)}L"
        for segment_id in range(max(offsets, default=0) + 1)
    )
    offset = expr(f"array({offsets_sql})")[(partition_id + col(part_col)).cast("int")]
    return sorted_df.withColumn(output_col, col("_id") + offset).drop("_id"), part_sizes


def rank_within_key(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the key's row count as ``size``."""
    numbered_df = with_row_number(df, [key, *order_by], "_number")
    key_stats_df = numbered_df.groupBy(key).agg(
        F.min("_number").alias("_first"), count("*").alias("size")
    )
    joined_df = lookup_join(numbered_df, key_stats_df, key, match_nulls=True)
    return joined_df.withColumn("position", col("_number") - col("_first") + 1).drop(
        "_number", "_first"
    )


def with_range_blocks(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add the range partition ID as ``_block`` and checkpoint the result. Blocks are balanced regardless of key skew."""
    return materialize(
        df.repartitionByRange(key, *order_by).withColumn("_block", spark_partition_id())
    )


def with_preceding_max(
    df: DataFrame, key: str, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each named value with its maximum over the preceding rows of the same key.

    Pass a struct that starts with the ordering columns to forward-fill the last known value.
    """
    return _with_preceding_aggregate(F.max, greatest, df, key, order_by, values)


def with_preceding_sum(
    df: DataFrame, key: str, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each named value with its sum over the preceding rows of the same key, or 0 if there are none."""
    return _with_preceding_aggregate(
        F.sum,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
        df,
        key,
        order_by,
        values,
    )


def _with_preceding_aggregate(
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    values: dict[str, Column],
) -> DataFrame:
    """Aggregate the preceding rows within each block, then combine that with the carry from earlier blocks.

    Only a block's first key can have rows in earlier blocks, so the broadcast has at most one row per partition.
    """

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    blocks_df = with_range_blocks(df.withColumns(values), key, order_by)
    block_totals_df = blocks_df.groupBy(key, "_block").agg(
        *(aggregate(name).alias(name) for name in values)
    )
    key_window = preceding_rows(Window.partitionBy(key).orderBy("_block"))
    carry = struct(*(aggregate(name).over(key_window).alias(name) for name in values))
    carry_df = block_totals_df.select(
        key, "_block", when(count("*").over(key_window) > 0, carry).alias("_carry")
    )
    joined_df = lookup_join(
        blocks_df,
        broadcast(carry_df.dropna(subset="_carry")),
        [key, "_block"],
        "left",
        match_nulls=True,
    )

    block_window = preceding_rows(Window.partitionBy(key, "_block").orderBy(*order_by))
    result_cols = {
        name: combine(aggregate(name).over(block_window), col("_carry")[name])
        for name in values
    }
    return joined_df.withColumns(result_cols).drop("_block", "_carry")


def with_lag(
    df: DataFrame,
    key: str,
    order_by: str,
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the key's previous row, or null for the key's first row.

    ``block`` must be non-decreasing in ``order_by``, such as the date of a timestamp. Only the first
    and last row of each block go through a window over the whole key.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(order_by)
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            output_col: lag(value_col).over(block_window),
            "_opens": lag(order_by).over(block_window).isNull(),
            "_closes": lead(order_by).over(block_window).isNull(),
        }
    )
    # Move each key's boundary rows into a shared null block. Interior rows are final and stay in their own blocks.
    regrouped_df = lagged_df.withColumn(
        "_block", when(~col("_opens") & ~col("_closes"), col("_block"))
    )
    previous_value = when(col("_opens"), lag(value_col).over(block_window)).otherwise(
        col(output_col)
    )
    return regrouped_df.withColumn(output_col, previous_value).drop(
        "_block", "_opens", "_closes"
    )


def collapse_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    block: Column,
    state_cols: Sequence[str],
) -> DataFrame:
    """Collapse each maximal run of a key's consecutive rows with equal ``state_cols`` into one row (gaps and islands).

    Returns the key, the state columns, the run's ``length``, and three structs of the ``order_by`` columns:
    its ``first`` and ``last`` row, and the ``next`` run's first row (null for the last run).
    ``block`` must be non-decreasing in ``order_by``. Runs are found within each block first. Only a block's
    first and last run can cross a boundary, so only those go through a window over the whole key.
    """
    sort_key = struct(*order_by)
    partial_runs_df = df.select(
        key,
        block.alias("_block"),
        struct(*state_cols).alias("_state"),
        sort_key.alias("first"),
        sort_key.alias("last"),
        when(lit(False), sort_key).alias("next"),
        lit(1).alias("length"),
    )
    block_runs_df = _merge_partial_runs(partial_runs_df, key)
    # Move each key's boundary runs into a shared null block. Interior runs are final and stay in their own blocks.
    is_interior = (col("_run") > 0) & col("next").isNotNull()
    runs_df = _merge_partial_runs(
        block_runs_df.withColumn("_block", when(is_interior, col("_block"))), key
    )
    return runs_df.select(key, "_state.*", "first", "last", "next", "length")


def _merge_partial_runs(partial_runs_df: DataFrame, key: str) -> DataFrame:
    """Merge adjacent partial runs with the same state within each block. A non-null ``next`` marks the end of a run."""
    block_window = Window.partitionBy(key, "_block").orderBy("first")
    is_run_end = ~lead("_state").over(block_window).eqNullSafe(col("_state"))
    marked_df = partial_runs_df.withColumn(
        "next", coalesce("next", when(is_run_end, lead("first").over(block_window)))
    )
    numbered_df = marked_df.withColumn(
        "_run",
        count("next").over(block_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return numbered_df.groupBy(key, "_block", "_run", "_state").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("next").alias("next"),
        F.sum("length").alias("length"),
    )
