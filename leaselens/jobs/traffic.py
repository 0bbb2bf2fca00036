"""Attribute logged traffic to users and write the results. A rerun overwrites the previous tables."""

from pyspark.sql import DataFrame

from leaselens.analytics.traffic import attribute_traffic, traffic_usage_report
from leaselens.operators.leases import accepted_leases
from leaselens.sources.registry import load_groups
from leaselens.sources.store import Store

ATTRIBUTED_TRAFFIC = "attributed_traffic"
TRAFFIC_USAGE = "traffic_usage"


def write_attributed_traffic(
    store: Store, registry: Store, traffic: DataFrame, entries: DataFrame
) -> None:
    """Write every traffic record with its sender, resolved from the lease ``entries`` and the registry's devices."""
    store.replace(
        ATTRIBUTED_TRAFFIC,
        attribute_traffic(traffic, accepted_leases(entries), registry.read("devices")),
    )


def write_usage_report(
    store: Store, registry: Store, attributed_traffic: DataFrame
) -> None:
    """Write the daily traffic usage per user, group and unidentified IP address."""
    store.replace(
        TRAFFIC_USAGE, traffic_usage_report(attributed_traffic, *load_groups(registry))
    )
