"""Single-shuffle operations by key, with a separate path for hot keys (``crowded``) too large for one task.

All other rows stay co-located by key, so both shuffle data and output files compress well.
The choice of hot keys never affects the result. The input is scanned more than once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from leaselens.distributed.ordering import best_per_key, with_preceding_max
from leaselens.distributed.scratch import COMPACT_PARQUET_OPTIONS, scratch_table
from leaselens.functions.columns import ColumnOrName, null_as_false

# Below this row count, skew handling for a key is not worth the extra Spark jobs.
_MIN_HOT_KEY_ROWS = 10_000
_SAMPLE_FRACTION = 0.01


def find_hot_keys(df: DataFrame, key: str, drawn_by: str | None = None) -> list:
    """Return the keys, including null, that a sample suggests exceed the average shuffle partition size.

    There are always fewer hot keys than partitions. If ``drawn_by`` names an ID column, sampling is a plain
    filter on its hash, so the key is computed only for the sampled rows.
    """
    return estimate_hot_keys_and_count(df, key, drawn_by)[0]


def estimate_hot_keys_and_count(
    df: DataFrame, key: str, drawn_by: str | None = None
) -> tuple[list, float]:
    """Return the hot keys and an estimated row count from the same sample. The estimate may be 0 for small inputs."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if drawn_by:
        sample = df.filter(
            pmod(xxhash64(drawn_by), lit(round(1 / _SAMPLE_FRACTION))) == 0
        )
    else:
        sample = df.select(key).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = sample.rollup(key).agg(count("*").alias("size"), grouping(key))
    top_counts = key_counts.orderBy(desc("size")).take(num_partitions + 1)
    sample_size = top_counts[0]["size"] if top_counts else 0
    threshold = max(_MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION, sample_size / num_partitions)
    return [
        value
        for value, size, is_total in top_counts
        if size > threshold and not is_total
    ], sample_size / _SAMPLE_FRACTION


def is_hot_key(key: str, crowded: Sequence) -> Column:
    """Return a non-null boolean column indicating whether the row's key is one of the hot keys in ``crowded``."""
    is_listed = null_as_false(
        col(key).isin([value for value in crowded if value is not None])
    )
    return is_listed | isnull(key) if None in crowded else is_listed


def running_max(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    crowded: Sequence | None = None,
    **values: Column,
) -> DataFrame:
    """Compute the same result as ``with_preceding_max``, limiting its second shuffle and checkpoint to hot keys.

    If ``crowded`` is omitted, hot keys are detected by sampling. With an empty list, the input is scanned only once.
    """
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _apply_with_skew_split(
        df,
        key,
        find_hot_keys(df, key) if crowded is None else crowded,
        lambda regular_df: regular_df.withColumns(
            {
                name: F.max(value).over(preceding_window)
                for name, value in values.items()
            }
        ),
        # Materialize first: a range shuffle scans its input twice, which would filter the full input twice.
        lambda hot_df: with_preceding_max(
            scratch_table(hot_df, COMPACT_PARQUET_OPTIONS), key, order_by, **values
        ),
    )


def best_per_subkey(
    df: DataFrame,
    key: str,
    crowded: Sequence,
    subkeys: Sequence[str],
    *rank_by: ColumnOrName,
) -> DataFrame:
    """Apply ``best_per_key`` over ``key`` and ``subkeys``. Only hot keys are also partitioned by their subkeys."""

    def select_best(subset_df: DataFrame) -> DataFrame:
        return best_per_key(subset_df, [key, *subkeys], *rank_by)

    return _apply_with_skew_split(df, key, crowded, select_best, select_best)


def _apply_with_skew_split(
    df: DataFrame,
    key: str,
    crowded: Sequence,
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    is_hot = is_hot_key(key, crowded)
    result = transform_regular(df.filter(~is_hot).repartition(key))
    return result.unionByName(transform_hot(df.filter(is_hot))) if crowded else result
