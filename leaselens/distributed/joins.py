"""Joins and row generation that spread a hot key over many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_COPIES_PER_PAGE = 4096


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle and no downstream step relies
    on the join's partitioning. An aggregation on the same key before or after the join prevents this.
    Null-safe equality uses its own shuffle keys, so the skew join optimization applies in every plan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_table_{key}" for key in join_keys}
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=join_keys)
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_exists_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null flag indicating whether each row's key exists in ``keys_df``, whose rows must be distinct."""
    joined = lookup_join(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times (at least once), numbering the copies from 1 in ``index_col``.

    Rows are first exploded into pages and repartitioned, so one row's copies are generated across many tasks.
    """
    pages = df.withColumn(
        "_page", explode(sequence(lit(1), times, lit(_COPIES_PER_PAGE)))
    )
    repartitioned = pages.repartition(*pages.columns)
    indices = sequence("_page", least(col("_page") + (_COPIES_PER_PAGE - 1), times))
    return repartitioned.withColumn(index_col, explode(indices)).drop("_page")
