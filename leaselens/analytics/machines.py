"""Entity resolution for machines whose private MACs and hostnames change over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_list, explode, lit

from leaselens.distributed.components import connected_components
from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import materialize
from leaselens.functions.text import BLANK, folded
from leaselens.operators.leases import has_mac

# A hostname with more MACs than this is treated as a factory default, and a MAC with more hostnames as a dock.
MAX_ALIASES = 20


def identity_clusters(leases: DataFrame, max_aliases: int = MAX_ALIASES) -> DataFrame:
    """Cluster MACs connected by shared hostnames, and return each MAC with its cluster's smallest MAC and size.

    Factory-default hostnames and docks don't identify a machine, so they create no edges.
    """
    mac_hostnames = materialize(
        leases.filter(has_mac())
        .select("mac_key", folded("hostname").alias("name_key"))
        .distinct()
    )
    aliases = mac_hostnames.filter(col("name_key") != BLANK)
    identifying_aliases = aliases
    for key in ("name_key", "mac_key"):
        frequent_keys = aliases.groupBy(key).count().filter(col("count") > max_aliases)
        identifying_aliases = lookup_join(
            identifying_aliases, frequent_keys.select(key), key, "left_anti"
        )

    # Each remaining hostname has at most max_aliases MACs. A star graph gives the same components as all pairs.
    macs_by_hostname = identifying_aliases.groupBy("name_key").agg(
        collect_list("mac_key").alias("macs")
    )
    edges = macs_by_hostname.select(
        array_min("macs").alias("a"), explode("macs").alias("b")
    ).filter("a != b")
    clusters = connected_components(edges).withColumnRenamed("node", "mac_key")
    macs = mac_hostnames.select("mac_key").distinct()
    return macs.join(clusters, "mac_key", "left").select(
        "mac_key",
        coalesce("component", "mac_key").alias("cluster_mac"),
        coalesce("component_size", lit(1)).alias("cluster_size"),
    )
