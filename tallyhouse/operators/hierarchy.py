"""Compute node positions in a parent-child hierarchy that may contain cycles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.joins import lookup_join, skewed_lookup_join
from tallyhouse.sources.scratch import materialize


def compute_hierarchy_positions(nodes: DataFrame) -> DataFrame:
    """Return the root (`top`), `depth` and number of `descendants` for rows of a unique `node` and its `parent`.

    A root is a node whose parent is null or unknown. Nodes in or below a cycle have null `top` and `depth`. For a
    node in a cycle, every other node that leads to the cycle counts as a descendant.

    Uses pointer jumping: each node's `jump` points to the ancestor 1, 2, 4, ... levels up, so the iteration count is
    logarithmic in the depth. Counts propagate along the same pointers, without enumerating ancestor-descendant pairs.
    """
    parent_lookup = nodes.selectExpr("node AS parent", "node AS jump")
    active = materialize(
        lookup_join(nodes, parent_lookup, "parent").selectExpr(
            "node",
            "jump",
            "node AS top",
            "1L AS passed",
            "1L AS below",
            "node AS lowest",
        )
    )
    finished, prev_target_count = [], None
    while True:
        state = materialize(_double_pointers(active))
        finished.append(state.filter("jump IS NULL AND NOT landed_on"))
        active = state.filter("jump IS NOT NULL OR landed_on")
        pointer_count, target_count, unlabeled_count = state.selectExpr(
            "count(jump)",
            "count_if(landed_on)",
            "count_if(landed_on AND cycle <> lowest_before)",
        ).first()
        # The set of jump targets shrinks until only cycles remain. Each cycle is labeled with its minimum node ID.
        if pointer_count == 0 or (
            target_count == prev_target_count and unlabeled_count == 0
        ):
            break
        prev_target_count = target_count

    rooted = reduce(DataFrame.union, finished, active.filter("jump IS NULL"))
    rootless = active.filter("jump IS NOT NULL")
    cycle_sizes = rootless.groupBy("cycle").count()
    in_cycle = skewed_lookup_join(rootless.filter("landed_on"), cycle_sizes, "cycle")
    return (
        rooted.selectExpr(
            "node", "top", "int(passed - 1) AS depth", "below - 1 AS descendants"
        )
        .union(
            rootless.filter("NOT landed_on").selectExpr(
                "node", "NULL", "NULL", "below - 1"
            )
        )
        .union(in_cycle.selectExpr("node", "NULL", "NULL", "count - 1"))
    )


def _double_pointers(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, doubling the distance of every `jump`.

    For the path from a node (inclusive) to its jump target (exclusive), `passed` is the node count, `top` the last
    node and `lowest` the minimum node ID. `below` counts the nodes whose path includes this node.
    """
    target_state = state.selectExpr(
        "node AS jump", "struct(jump, top, passed, lowest) AS ahead"
    )
    incoming_counts = state.groupBy(col("jump").alias("node")).agg(
        F.sum("below").alias("arriving")
    )
    return lookup_join(
        state.join(incoming_counts, "node", "left"), target_state, "jump"
    ).selectExpr(
        "node",
        "ahead.jump AS jump",
        "coalesce(ahead.top, top) AS top",
        "passed + coalesce(ahead.passed, 0) AS passed",
        "below + coalesce(arriving, 0) AS below",
        "least(lowest, ahead.lowest) AS lowest",
        "arriving IS NOT NULL AS landed_on",
        "lowest AS lowest_before",
        "ahead.lowest AS cycle",
    )
