"""Graph reachability over edge tables with `source` and `target` columns.

Iterations use only joins and partial aggregates, so the edges of a high-degree node are never collected into a
list. Each iteration is materialized in place of the previous one, so losing an executor costs at most one
iteration. There is no depth limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from tallyhouse.operators.joins import skewed_lookup_join, tiled_join, semi_join
from tallyhouse.sources.scratch import materialize, replace_materialized


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return one row per `source` and reachable `target` other than itself, with the minimum hop count as `depth`.

    Each iteration doubles the depth covered. Nodes with no incoming edges, usually the vast majority, can only
    start a path, so they are excluded from the iterations and joined once at the end.
    """
    edges = materialize(
        edges.filter("source <> target").select(
            "source", "target", lit(1).alias("depth")
        )
    )
    paths = materialize(
        semi_join(edges, edges.selectExpr("target AS source"), "source")
    )
    covered_depth = 1
    while not (frontier := paths.filter(col("depth") == covered_depth)).isEmpty():
        paths = replace_materialized(
            paths, _keep_shortest_paths(paths.union(_join_paths(frontier, paths)))
        )
        covered_depth *= 2
    return _keep_shortest_paths(edges.union(_join_paths(edges, paths)))


def _join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    joined = tiled_join(
        prefixes.toDF("source", "via", "there"),
        suffixes.toDF("via", "target", "onward"),
        "via",
    )
    return joined.filter("source <> target").selectExpr(
        "source", "target", "there + onward AS depth"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("depth").alias("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` of an undirected graph, with its component's minimum node ID as `component`.

    Edges are repeatedly redirected to smaller node IDs until each component is a star. This is the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose iteration count grows
    with the logarithm of a component's size rather than with its diameter.
    """
    canonical_edges = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    canonical_edges = materialize(canonical_edges.distinct())
    current_edges = canonical_edges.filter("high <> low")
    while not _is_star_forest(current_edges):
        current_edges = replace_materialized(
            current_edges,
            _merge_lower_neighbors(_shortcut_edges(current_edges)).distinct(),
        )
    members = current_edges.union(current_edges.select("low", "low")).union(
        canonical_edges.filter("high = low")
    )
    return members.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("component")
    )


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbor, if it has a smaller one."""
    with_min_neighbor = skewed_lookup_join(
        edges, _get_min_neighbors(edges).withColumnRenamed("high", "low"), "low"
    )
    return with_min_neighbor.selectExpr("high", "coalesce(lowest, low) AS low")


def _merge_lower_neighbors(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor (the small-star step)."""
    with_min_neighbor = skewed_lookup_join(edges, _get_min_neighbors(edges), "high")
    return with_min_neighbor.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_high) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
