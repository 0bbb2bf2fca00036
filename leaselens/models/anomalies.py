"""Rank devices by how anomalous their lease activity is, to detect spoofed or rogue machines.

The baseline is fitted on the fleet itself. Each feature's mean and standard deviation are estimated twice,
the second time without the outliers from the first pass, so that a few cloned devices can't mask one another.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    nullif,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ordering import with_row_number
from leaselens.distributed.scratch import materialize, scratch_table
from leaselens.functions.text import BLANK, folded
from leaselens.models.behaviour import build_behaviour_profiles
from leaselens.operators.leases import filter_traceable_leases

ANOMALY_FEATURES = (
    "lease_rate",
    "subnet_spread",
    "hostname_churn",
    "night_activity",
    "foreign_hostname",
    "unregistered",
)

# Floor on the standard deviation, so that a near-constant feature can't dominate the score.
_MIN_STDDEV = 0.25
# Values more than this many standard deviations above the mean are excluded from the second estimate.
_OUTLIER_THRESHOLD = 3
# Smoothing pseudo-count: ratios based on few sightings shrink towards 0 as if this many normal ones were added.
_PRIOR_SIGHTINGS = 5


class FeatureStats(NamedTuple):
    """The baseline ``mean`` and standard deviation (``spread``) of one feature."""

    mean: float
    spread: float


def build_device_features(leases: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each MAC's registry key and ``ANOMALY_FEATURES``. Higher feature values are more suspicious.

    ``foreign_hostname`` is the smoothed fraction of its named leases whose hostname differs from the registered one.
    """
    traceable_leases = scratch_table(
        filter_traceable_leases(leases).select(
            "mac_key", "ip_num", "lease_time", "hostname"
        )
    )
    hostname = nullif(folded("hostname"), lit(BLANK))
    registry = devices.select(folded("mac"), "uid", hostname).toDF(
        "mac_key", "device_uid", "expected"
    )
    hostname_counts = lookup_join(
        traceable_leases.groupBy("mac_key", hostname.alias("name_key")).count(),
        registry,
        "mac_key",
        "left",
    )
    hostname_stats = hostname_counts.groupBy("mac_key").agg(
        F.max("device_uid").alias("device_uid"),
        count("name_key").alias("hostnames"),
        F.sum(
            when(col("name_key") != col("expected"), col("count")).otherwise(0)
        ).alias("foreign"),
        F.sum(when(isnotnull("name_key"), col("count")).otherwise(0)).alias("named"),
    )
    sightings = col("sightings")
    feature_exprs = {
        "lease_rate": log(sightings),
        "subnet_spread": log("subnets"),
        "hostname_churn": log(greatest("hostnames", lit(1))),
        "night_activity": col("night_share")
        * sightings
        / (sightings + _PRIOR_SIGHTINGS),
        "foreign_hostname": col("foreign") / (col("named") + _PRIOR_SIGHTINGS),
        "unregistered": isnull("device_uid").cast("double"),
    }
    features = (
        build_behaviour_profiles(traceable_leases)
        .join(hostname_stats, "mac_key")
        .withColumns(feature_exprs)
    )
    return materialize(
        features.select(
            "mac_key",
            "device_uid",
            "sightings",
            "subnets",
            "hostnames",
            *ANOMALY_FEATURES
        )
    )


def fit_feature_stats(features: DataFrame) -> dict[str, FeatureStats]:
    """Estimate the mean and standard deviation of each feature, excluding outliers."""

    def estimate_stats(feature_exprs: Mapping[str, Column]) -> dict[str, FeatureStats]:
        moments_df = features.agg(
            *(
                array(avg(expr), stddev_pop(expr)).alias(name)
                for name, expr in feature_exprs.items()
            )
        )
        moments = moments_df.first().asDict()
        # Round so that floating-point summation order can't affect the scores.
        return {
            name: FeatureStats(
                round(mean or 0.0, 6), max(round(stddev or 0.0, 6), _MIN_STDDEV)
            )
            for name, (mean, stddev) in moments.items()
        }

    initial_stats = estimate_stats({name: col(name) for name in ANOMALY_FEATURES})
    return estimate_stats(
        {
            name: when(_positive_z_score(name, stats) <= _OUTLIER_THRESHOLD, col(name))
            for name, stats in initial_stats.items()
        }
    )


def _positive_z_score(feature: str, stats: FeatureStats) -> Column:
    return greatest((col(feature) - stats.mean) / stats.spread, lit(0.0))


def score_devices(
    features: DataFrame, feature_stats: Mapping[str, FeatureStats]
) -> DataFrame:
    """Give each MAC a ``rank`` by ``score``, the L2 norm of its positive z-scores. ``reason`` is the top feature."""
    z_scores = {
        name: _positive_z_score(name, stats) for name, stats in feature_stats.items()
    }
    score = sqrt(sum(z * z for z in z_scores.values()))
    top_feature = greatest(
        *(
            struct(z.alias("excess"), lit(name).alias("trait"))
            for name, z in z_scores.items()
        )
    )
    reason = when(top_feature["excess"] > 0, top_feature["trait"])
    scored = features.withColumns({"score": score, "reason": reason}).drop(
        *ANOMALY_FEATURES
    )
    return with_row_number(scored, [desc("score"), "mac_key"], "rank").select(
        "rank", *scored.columns
    )
