"""Cluster near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.components import connected_components
from tillworks.operators.skew import lookup
from tillworks.scratch import materialize


def compute_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a forest with the same connected components and fewer edges than nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    non_root_mask = nodes != nodes[root]
    return nodes[non_root_mask], nodes[root[non_root_mask]]


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader`` to each ``(node, first)`` row: the minimum ``first`` in its connected component.

    ``edges`` has columns ``(one, other)``. Nulls in ``first`` are ignored. The result is materialized.
    """
    node_components = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    representatives = materialize(
        node_components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return materialize(
        lookup(node_components, representatives, "component", "node").drop(
            "component", "first"
        )
    )
