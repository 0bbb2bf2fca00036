"""Cluster devices by when and where they lease addresses, as a starting point for device groups."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    hour,
    lit,
    struct,
)

from leaselens.distributed.scratch import materialize
from leaselens.functions.addresses import network_address
from leaselens.functions.times import is_weekend
from leaselens.operators.leases import filter_traceable_leases

FEATURES = ("night_share", "weekend_share", "roam_share")
NUM_CLUSTERS = 4
MIN_SIGHTINGS = 5
# Inclusive range of daytime hours; all other hours count as night.
DAY_HOURS = (7, 19)

_SEED = 1

Centroids = list[list[float]]


def build_behaviour_profiles(leases: DataFrame) -> DataFrame:
    """Count each MAC's distinct ``sightings`` and ``subnets``, and compute its night, weekend and roaming shares."""
    sightings = (
        filter_traceable_leases(leases)
        .select("mac_key", "ip_num", "lease_time")
        .distinct()
    )
    subnet_counts = sightings.groupBy("mac_key", network_address()).agg(
        count("*").alias("all"),
        count_if(~hour("lease_time").between(*DAY_HOURS)).alias("night"),
        count_if(is_weekend("lease_time")).alias("weekend"),
    )
    total = F.sum("all")
    return subnet_counts.groupBy("mac_key").agg(
        total.alias("sightings"),
        count("*").alias("subnets"),
        (F.sum("night") / total).alias("night_share"),
        (F.sum("weekend") / total).alias("weekend_share"),
        ((total - F.max("all")) / total).alias("roam_share"),
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` id."""

    def build_distance_struct(cluster_id: int, centroid: Sequence[float]) -> Column:
        distance = sum(
            (col(name) - value) ** 2
            for name, value in zip(FEATURES, centroid, strict=True)
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))

    return array_min(
        array(
            *(
                build_distance_struct(cluster_id, centroid)
                for cluster_id, centroid in enumerate(centroids)
            )
        )
    )


def fit_centroids(profiles: DataFrame, num_clusters: int = NUM_CLUSTERS) -> Centroids:
    """Fit k-means and return ``num_clusters`` centroids, or one per distinct point if there are fewer points.

    Ratios of small counts repeat often, so the model is fitted on the distinct points, weighted by frequency.
    """
    points = materialize(profiles.groupBy(*FEATURES).agg(count("*").alias("weight")))
    sample_points = points.select(*FEATURES).head(num_clusters + 1)
    if len(sample_points) <= num_clusters:
        return sorted(map(list, sample_points))
    vectors = points.select(
        array_to_vector(array(*FEATURES)).alias("features"), "weight"
    )
    model = KMeans(
        k=num_clusters, weightCol="weight", seed=_SEED, maxIter=200, tol=1e-4
    ).fit(vectors)
    return _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_clusters
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Ensure that every cluster has points. MLlib may return fewer centroids than requested, or an empty cluster.

    A missing centroid is reseeded at the point farthest from its centroid, then Lloyd's algorithm runs to convergence.
    """
    reseeded = False
    while True:
        by_cluster = points.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest.cluster"
        )
        means = array(
            *(F.sum(col(name) * col("weight")) / F.sum("weight") for name in FEATURES)
        )
        farthest_point = F.max(
            struct("nearest.distance", array(*FEATURES).alias("point"))
        )
        clusters = by_cluster.agg(
            means.alias("mean"), farthest_point.alias("worst")
        ).collect()
        new_centroids = sorted(cluster["mean"] for cluster in clusters)
        if len(clusters) < num_clusters:
            reseeded = True
            centroids = [
                *new_centroids,
                max(cluster["worst"] for cluster in clusters)["point"],
            ]
        elif reseeded and not all(
            map(_is_same_point, new_centroids, sorted(centroids))
        ):
            centroids = new_centroids
        else:
            return sorted(centroids)


def _is_same_point(one: Sequence[float], other: Sequence[float]) -> bool:
    return math.dist(one, other) < 1e-9


def centroids_to_df(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """Convert the centroids to a DataFrame with a ``cluster`` id and the ``FEATURES`` columns."""
    schema = pa.schema(
        [("cluster", pa.int32()), *((name, pa.float64()) for name in FEATURES)]
    )
    rows = [
        dict(zip(schema.names, (cluster_id, *centroid), strict=True))
        for cluster_id, centroid in enumerate(centroids)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each MAC with its ``FEATURES`` and the ``cluster`` id of the nearest centroid."""
    cluster = (
        _nearest_centroid(centroids)["cluster"] if centroids else lit(None).cast("int")
    )
    return profiles.select("mac_key", *FEATURES, cluster.alias("cluster"))
