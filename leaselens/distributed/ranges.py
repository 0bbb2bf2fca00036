"""Split a table into consecutive ranges by arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, percentile_approx


def compute_range_boundaries(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[int]:
    """Return the ``num_ranges - 1`` values of an integer column that split the rows into roughly equal ranges."""
    if num_ranges < 1:
        raise ValueError("there must be at least one instalment")
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    boundaries = (
        df.agg(
            percentile_approx(order_col, quantiles, accuracy=100 * num_ranges)
        ).first()[0]
        if quantiles
        else None
    )
    return boundaries or [0] * len(quantiles)


def range_conditions(order_col: str, boundaries: list[int]) -> list[Column]:
    """Return one filter condition per range. Together they cover every value exactly once."""

    def in_range(lower: int | None, upper: int | None) -> Column:
        above_lower = lit(True) if lower is None else col(order_col) > lower
        return above_lower if upper is None else above_lower & (col(order_col) <= upper)

    return [
        in_range(lower, upper) for lower, upper in pairwise([None, *boundaries, None])
    ]


def batch_range_filter(batch_df: DataFrame, order_col: str) -> Column:
    """Return a filter that matches rows whose ``order_col`` is null or within the batch's min/max range.

    Parquet scans skip data outside the range, so comparing an in-order feed with its history reads very little.
    """
    min_value, max_value = batch_df.agg(F.min(order_col), F.max(order_col)).first()
    return col(order_col).between(min_value, max_value) | isnull(order_col)
