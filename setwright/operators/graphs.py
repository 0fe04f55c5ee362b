"""Graph algorithms that converge in a logarithmic number of iterations. Each iteration is materialized as a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from setwright.skew import skew_join
from setwright.storage.scratch import materialize


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length, ``hops``, for every reachable pair of distinct nodes.

    Edges are directed (``source``, ``target``). Each iteration doubles the maximum path length by extending the
    longest known paths with all known paths.
    """
    paths = materialize(
        edges.filter("source != target")
        .selectExpr("source", "target", "1 AS hops")
        .distinct()
    )
    max_hops = 1
    while not (longest_paths := paths.filter(f"hops = {max_hops}")).isEmpty():
        extended_paths = (
            skew_join(
                longest_paths.selectExpr("source", "target AS via"),
                paths.withColumnRenamed("source", "via"),
                ["via"],
            )
            .filter("source != target")
            .selectExpr("source", "target", f"hops + {max_hops} AS hops")
        )
        paths = materialize(
            paths.union(extended_paths)
            .groupBy("source", "target")
            .agg(expr("min(hops) AS hops"))
        )
        max_hops *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given undirected edges (``node``, ``other``).

    Root nodes have no output row. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Neither step adds edges, and a node's neighbours are only aggregated to
    their minimum, so a high-degree node needs no more memory than a leaf.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    parent_edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(root) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect the larger endpoint of each edge to the minimum neighbour of its smaller endpoint."""
    joined = skew_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    nodes = endpoints.groupBy("id").agg(
        expr("bool_or(has_root) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
