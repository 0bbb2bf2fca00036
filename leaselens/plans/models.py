"""Plans that train a model, save it and return its predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselens.jobs import learning
from leaselens.models import demand
from leaselens.plans.workspace import AS_OF, read_lease_history, trial_store
from leaselens.sources.tables import read_table, read_tables


def predict_missing_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's vendor from its hostname, holding out 20% of the labelled devices as a test set."""
    store = trial_store(spark)
    learning.learn_vendors(store, read_table(spark, data_dir, "devices"))
    return store.read(learning.VENDOR_PREDICTIONS)


def device_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign devices to four clusters based on when and where they obtain leases."""
    store = trial_store(spark)
    learning.learn_behaviour_classes(store, read_lease_history(spark, data_dir))
    return store.read(learning.BEHAVIOUR_CLASSES)


def subnet_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each subnet's daily address demand for the next week."""
    return demand.forecast_subnet_demand(read_lease_history(spark, data_dir), as_of)


def suggest_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three additional groups for each device, holding out 10% of the memberships to evaluate recall."""
    store = trial_store(spark)
    tables = read_tables(spark, data_dir, "devices", "device_groups", "memberships")
    learning.learn_group_suggestions(store, *tables, hide_every=10)
    return store.read(learning.GROUP_SUGGESTIONS)


def unusual_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by the anomaly score of their lease behaviour, with the main reason for each score."""
    store = trial_store(spark)
    learning.learn_unusual_devices(
        store,
        read_lease_history(spark, data_dir),
        read_table(spark, data_dir, "devices"),
    )
    return store.read(learning.UNUSUAL_DEVICES)
