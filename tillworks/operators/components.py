"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from tillworks.operators.grouping import aggregate_by
from tillworks.operators.kernels import union_find
from tillworks.operators.skew import lookup
from tillworks.scratch import materialize, materialize_with_metric

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the ``(one, other)`` edge list with a representative node of its ``component``.

    Each iteration contracts every node into the neighbour with the lowest hash. This removes a constant
    fraction of the nodes regardless of topology, so even a path graph takes O(log n) iterations. Once
    at most ``edges_per_task`` edges remain, a single task resolves them with union-find.
    """
    mappings = []
    edges, num_edges = _deduplicate_edges(edges)
    while num_edges > edges_per_task:
        adjacency = edges.selectExpr(
            "stack(4, one, one, one, other, other, other, other, one) AS (node, near)"
        )
        mapping = materialize(
            aggregate_by(
                adjacency,
                ["node"],
                merged=f"min_by(near, xxhash64(near, {len(mappings)}))",
            )
        )
        mappings.append(mapping)
        partially_remapped = materialize(
            lookup(edges, mapping.toDF("one", "new_one"), "one", "other")
        )
        remapped = lookup(
            partially_remapped, mapping.toDF("other", "new_other"), "other", "one"
        )
        edges, num_edges = _deduplicate_edges(
            remapped.selectExpr("new_one AS one", "new_other AS other")
        )
    labels = materialize(
        edges.coalesce(1).mapInArrow(union_find, "node bigint, component bigint")
    )
    for mapping in reversed(mappings):
        labels = materialize(
            lookup(
                mapping, labels.toDF("merged", "component"), "merged", "node", "left"
            ).selectExpr("node", "coalesce(component, merged) AS component")
        )
    return labels


def commodity_components(lines: DataFrame) -> DataFrame:
    """Return the ``component`` of each commodity ``id`` that shares an order with another commodity.

    ``lines`` should be materialized ``(seq, id)`` rows. Linking each line to the lowest commodity id in
    its order gives the same components as linking every pair.
    """
    min_ids = aggregate_by(lines, ["seq"], other="min(id)")
    edges = lines.join(min_ids, "seq").selectExpr("id AS one", "other")
    return connected_components(edges).toDF("id", "component")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(
        edges.filter("one != other")
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .distinct()
    )
