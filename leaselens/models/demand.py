"""Forecast IP address demand per subnet."""

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from leaselens.functions.addresses import format_address, network_address
from leaselens.functions.times import SATURDAY, truncate_to_day, is_reserved, is_weekend

TRAINING_DAYS = 30
FORECAST_DAYS = 7

# Forecasts below this threshold, including negative ones, are set to zero.
_EPSILON = 1e-6


def forecast_subnet_demand(
    leases: DataFrame,
    as_of: datetime,
    training_days: int = TRAINING_DAYS,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast the number of distinct addresses leased per day in each /24, starting on the date of ``as_of``.

    Each subnet gets its own least-squares fit with an intercept, a linear trend and a weekend effect. All subnets
    share one design matrix, and days without leases contribute nothing to the sums, so each fit reduces to three
    sums multiplied by a fixed 3 x 3 matrix. This takes a single aggregation instead of training a model per group.
    """
    if training_days < 7 or forecast_days < 1:
        raise ValueError(
            "a forecast needs at least a week to learn from and a day to predict"
        )
    as_of_date = as_of.date()
    training_start = as_of_date - timedelta(days=training_days)

    def build_regressors(day: date) -> list[int]:
        return [1, (day - training_start).days, int(day.weekday() >= SATURDAY)]

    design_matrix = np.array(
        [
            build_regressors(training_start + timedelta(days=offset))
            for offset in range(training_days)
        ]
    )
    agg_exprs = {
        "total": count("*"),
        "trend": F.sum(datediff("day", lit(training_start))),
        "weekend": count_if(is_weekend("day")),
    }

    def forecast_day(day: date) -> Column:
        weights = np.linalg.solve(
            design_matrix.T @ design_matrix, build_regressors(day)
        )
        prediction = sum(
            col(name) * float(weight)
            for name, weight in zip(agg_exprs, weights, strict=True)
        )
        return struct(
            lit(day).alias("day"),
            when(prediction < _EPSILON, 0.0).otherwise(prediction).alias("forecast"),
        )

    lease_days = leases.filter(~is_reserved()).select(
        "ip_num", truncate_to_day("lease_time").alias("day")
    )
    demand = lease_days.filter(
        (col("day") >= training_start) & (col("day") < as_of_date)
    ).distinct()
    subnet_sums = demand.groupBy(network_address().alias("base")).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    forecasts = array(
        *(
            forecast_day(as_of_date + timedelta(days=offset))
            for offset in range(forecast_days)
        )
    )
    return subnet_sums.select(format_address("base").alias("subnet"), inline(forecasts))
