"""Connected components for graphs of any size, depth and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    Each iteration contracts every node into its lowest-hash neighbour until no edges remain. This removes
    a constant fraction of the nodes regardless of graph shape (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). An iteration is one aggregation and two joins on materialized
    DataFrames, so a node's full adjacency list is never collected in one place. Nodes with only
    self-loops are excluded.
    """
    graph = materialize(_normalize_edges(edges))
    mappings = []
    while not graph.isEmpty():
        # Use each seed twice so that a hub, once it has the lowest label, absorbs all its neighbours.
        mapping = materialize(_find_min_hash_neighbours(graph, seed=len(mappings) // 2))
        graph = materialize(
            _normalize_edges(_relabel(_relabel(graph, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)

    labels = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels))
    return labels.select("node", "component")


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by following ``head`` pointers. The graph must be acyclic.

    Pointer jumping doubles the distance covered per iteration, so a chain of n nodes takes about log2(n) joins.
    """
    while True:
        next_hops = edges.selectExpr("node AS head", "head AS further")
        joined = materialize(edges.join(next_hops, "head", "left"))
        edges = joined.selectExpr("node", "nvl(further, head) AS head")
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower_end"
    )
    endpoints = graph.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
    min_hash_neighbour = F.expr(
        f"min_by(lower_end, xxhash64({seed}, lower_end)) AS component"
    )
    return endpoints.groupBy("node").agg(min_hash_neighbour)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS label")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.nvl("label", column))
        .drop("label")
    )
