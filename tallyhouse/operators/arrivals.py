"""Temporal graph reachability, where each edge from `source` to `target` exists only at its timestamp `at`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tallyhouse.operators.joins import lookup_join, skewed_lookup_join
from tallyhouse.sources.scratch import materialize, replace_materialized


def compute_earliest_arrivals(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per reachable `node` with its earliest arrival time `at`.

    `seeds` holds the starting nodes and their initial arrival times. An edge can be traversed only if its source
    was reached strictly earlier. `edges` is scanned in every iteration, so pass a materialized DataFrame.

    Each iteration expands the frontier, the nodes whose arrival time just improved; if it is small, the edges aren't
    shuffled. It also applies pointer jumping along each node's earliest incoming edge, doubling the distance each
    time, so a chain of n transfers converges in O(log n) iterations.
    """
    state = materialize(
        _merge_arrivals(_get_earliest_edges(edges), seeds.select("node", "at"))
    )
    while not (frontier := state.filter("improved")).isEmpty():
        traversed_edges = edges.join(
            frontier.selectExpr("node AS source", "at AS since"), "source"
        ).filter("at > since")
        ancestors = state.selectExpr(
            "node AS jump", "jump AS further", "at <= first_at AS is_open"
        )
        jumped_state = lookup_join(state, ancestors, "jump").selectExpr(
            "node",
            "first_at",
            "further AS jump",
            "at AS known",
            "IF(is_open, least(at, first_at), at) AS at",
        )
        state = replace_materialized(
            state,
            _merge_arrivals(
                jumped_state, traversed_edges.selectExpr("target AS node", "at")
            ),
        )
    return state.filter("at IS NOT NULL").select("node", "at")


def _get_earliest_edges(edges: DataFrame) -> DataFrame:
    """Return the time `first_at` of each node's earliest incoming edge, and a `jump` pointer to its source.

    The edge is traversable if the `jump` node is reached no later than that node's own `first_at`.
    """
    earliest = edges.dropna(subset=["source", "target", "at"]).groupBy(
        col("target").alias("node")
    )
    earliest = earliest.agg(F.min(struct("at", "source")).alias("edge")).select(
        "node", "edge.*"
    )
    return skewed_lookup_join(
        earliest, earliest.selectExpr("node AS source", "at AS since"), "source"
    ).selectExpr(
        "node",
        "at AS first_at",
        "IF(since < at, source, NULL) AS jump",
        "IF(false, at, NULL) AS known",
    )


def _merge_arrivals(nodes: DataFrame, arrivals: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("at", "first_at", "jump"))
    combined_df = nodes.unionByName(arrivals, allowMissingColumns=True)
    return combined_df.groupBy("node").agg(
        *min_exprs, expr("NOT min(at) <=> min(known) AS improved")
    )
