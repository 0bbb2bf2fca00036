"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table

# Number of Arrow batches a task processes at once: one million edges at the default batch size.
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with its ``component`` (minimum node) and ``component_size``.

    Each task contracts its edges into star graphs. A node that appears in several stars connects
    their roots, and those edges form the smaller graph for the next level. Roots are chosen by hash,
    so even a long chain shrinks by a constant fraction per level. The loop runs until no edges remain,
    and no task has to hold a whole component or all edges of one node. Larger partitions contract
    more per level, so the partition count scales with the number of remaining edges.
    """
    levels = []
    remaining_edges = edges.select("a", "b")
    while True:
        remaining_edges = scratch_table(remaining_edges)
        num_partitions = max(ceil(remaining_edges.count() / links_per_task), 1)
        stars = scratch_table(
            _contract_local_components(remaining_edges.repartition(num_partitions))
        )
        nodes = stars.groupBy("node").agg(
            min_by("root", struct("priority", "root")).alias("label"),
            (F.min("root") != F.max("root")).alias("torn"),
        )
        levels.append(nodes.drop("torn"))
        multi_root_nodes = nodes.filter("torn")
        if multi_root_nodes.isEmpty():
            break
        remaining_edges = (
            lookup_join(stars, multi_root_nodes, "node")
            .filter("root != label")
            .selectExpr("label AS a", "root AS b")
        )

    labels = levels.pop()
    for level_labels in reversed(levels):
        parent_labels = labels.select(
            col("node").alias("label"), col("label").alias("merged")
        )
        relabelled = lookup_join(level_labels, parent_labels, "label", "left")
        labels = scratch_table(
            relabelled.select("node", coalesce("merged", "label").alias("label"))
        )

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(labels, components, "label").drop("label")


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges ``(src[i], dst[i])`` to a union-find forest where each node points to the minimum node of its tree."""
    # Attach the higher root of each edge to the lower one, then apply path compression.
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_star_edges(edges: np.ndarray) -> pd.DataFrame:
    endpoint_codes, nodes = pd.factorize(edges.ravel())
    priority = pd.util.hash_array(nodes).view(np.int64)
    priority_order = np.argsort(priority)
    roots = merge_roots(
        np.arange(len(nodes)),
        *np.argsort(priority_order)[endpoint_codes].reshape(-1, 2).T,
    )
    nodes = nodes[priority_order]
    priority = priority[priority_order]
    return pd.DataFrame(
        {"node": nodes, "root": nodes[roots], "priority": priority[roots]}
    )


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Map each node to the ``root`` of its local component within each chunk of edges."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
            yield _build_star_edges(pd.concat(chunk).to_numpy())

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.mapInPandas(
        contract_partition, f"node {node_type}, root {node_type}, priority bigint"
    )
