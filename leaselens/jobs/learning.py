"""Model training jobs. Each saves its model, its output and, where available, its evaluation metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaselens.distributed.scratch import materialize
from leaselens.models import anomalies, behaviour, suggestions, vendor_names
from leaselens.sources.store import Store

# Table names.
VENDOR_RULES = "vendor_rules"
VENDOR_PREDICTIONS = "vendor_predictions"
BEHAVIOUR_CENTRES = "behaviour_centres"
BEHAVIOUR_CLASSES = "behaviour_classes"
GROUP_SUGGESTIONS = "group_suggestions"
UNUSUAL_DEVICES = "unusual_devices"

# Metadata keys, read with Store.recall.
VENDOR_ACCURACY = "vendor_accuracy"
SUGGESTION_RECALL = "suggestion_recall"
BEHAVIOUR_NORMS = "behaviour_norms"

_logger = logging.getLogger(__name__)


def _report_metrics(store: Store, key: str, metrics_df: DataFrame) -> None:
    metrics = metrics_df.first().asDict()
    _logger.info("%s: %s", key, metrics)
    store.note(key, metrics)


def learn_vendors(store: Store, devices: DataFrame) -> None:
    """Train vendor rules on hostnames, predict every device's vendor, and report accuracy on held-out devices."""
    examples = vendor_names.build_vendor_examples(devices)
    store.replace(VENDOR_RULES, vendor_names.train_vendor_rules(examples))
    store.replace(
        VENDOR_PREDICTIONS,
        vendor_names.predict_vendors(examples, store.read(VENDOR_RULES)),
    )
    _report_metrics(
        store,
        VENDOR_ACCURACY,
        vendor_names.compute_vendor_accuracy(store.read(VENDOR_PREDICTIONS)),
    )


def learn_behaviour_classes(store: Store, leases: DataFrame) -> None:
    """Cluster the devices with at least ``MIN_SIGHTINGS`` sightings, and save the assignments and centroids."""
    profiles = materialize(
        behaviour.build_behaviour_profiles(leases).filter(
            col("sightings") >= behaviour.MIN_SIGHTINGS
        )
    )
    centroids = behaviour.fit_centroids(profiles)
    with store.transaction():
        store.replace(
            BEHAVIOUR_CENTRES, behaviour.centroids_to_df(store.spark, centroids)
        )
        store.replace(BEHAVIOUR_CLASSES, behaviour.assign_clusters(profiles, centroids))


def learn_group_suggestions(
    store: Store,
    devices: DataFrame,
    groups: DataFrame,
    memberships: DataFrame,
    hide_every: int | None = None,
) -> None:
    """Suggest groups for every device that is already in one. With ``hide_every``, report recall on held-out pairs."""
    pairs = suggestions.build_membership_pairs(devices, groups, memberships, hide_every)
    store.replace(GROUP_SUGGESTIONS, suggestions.suggest_groups(pairs))
    _report_metrics(
        store,
        SUGGESTION_RECALL,
        suggestions.compute_suggestion_recall(pairs, store.read(GROUP_SUGGESTIONS)),
    )


def learn_unusual_devices(store: Store, leases: DataFrame, devices: DataFrame) -> None:
    """Fit feature statistics on lease behaviour, and save them together with every device's anomaly score."""
    features = anomalies.build_device_features(leases, devices)
    feature_stats = anomalies.fit_feature_stats(features)
    with store.transaction():
        store.note(
            BEHAVIOUR_NORMS,
            {name: stats._asdict() for name, stats in feature_stats.items()},
        )
        store.replace(UNUSUAL_DEVICES, anomalies.score_devices(features, feature_stats))
