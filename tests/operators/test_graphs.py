"""Test the graph operators against reference implementations such as a breadth-first search from each node."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tallyhouse.operators import arrivals
from tallyhouse.operators.graphs import connected_components, shortest_paths
from tallyhouse.operators.hierarchy import compute_hierarchy_positions
from tallyhouse.sources.scratch import materialize
from tests.support import collect_multiset, collect_dict, live_scratch_tables


def reference_depths(start, edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    depths, frontier = {start: 0}, [start]
    for node in frontier:
        for target in adjacency[node] - depths.keys():
            depths[target] = depths[node] + 1
            frontier.append(target)
    return depths


def make_edge_case_graph():
    """Build a graph with random edges, a long chain of shuffled IDs, a cycle, a hub, a self-loop and a duplicate edge."""
    rng = random.Random(6)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(70)]
    edges += pairwise(rng.sample(range(100, 170), 70))
    edges += pairwise([200, 201, 202, 200])
    edges += [(spoke, 399) for spoke in range(300, 380)]
    return [*edges, (-5, -5), edges[0]]


def test_shortest_paths(spark):
    edges = make_edge_case_graph()
    sources = {source for source, _ in edges}
    expected = [
        (s, target, depth)
        for s in sources
        for target, depth in reference_depths(s, edges).items()
        if depth
    ]
    assert collect_multiset(
        shortest_paths(spark.createDataFrame(edges, "source long, target long"))
    ) == collect_multiset(expected)


def test_connected_components(spark):
    edges = make_edge_case_graph()
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {
        node: min(reference_depths(node, undirected_edges))
        for node, _ in undirected_edges
    }
    components_df = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert collect_dict(components_df, "node", "component") == expected


@pytest.mark.parametrize("chain", [0, 20, 5_000])
def test_earliest_arrivals(spark, chain):
    rng = random.Random(7)
    starts = [(0, 10), (0, 3), (1, 20), (100, 0)]
    edges = [
        (rng.choice([None, *range(60)]), rng.randrange(60), rng.randrange(40))
        for _ in range(260)
    ]
    edges += [(100 + step, 101 + step, 1 + step) for step in range(chain)]
    expected = {0: 3, 1: 20, 100: 0}
    for source, target, edge_time in sorted(edges, key=lambda edge: edge[2]):
        if expected.get(source, edge_time) < edge_time:
            expected[target] = min(expected.get(target, edge_time), edge_time)
    edges = materialize(
        spark.createDataFrame(edges, "source long, target long, at int")
    )
    with live_scratch_tables() as scratch_table_counts:
        arrivals_df = arrivals.compute_earliest_arrivals(
            spark.createDataFrame(starts, "node long, at int"), edges
        )
    assert collect_dict(arrivals_df, "node", "at") == expected
    assert len(scratch_table_counts) < 20
    assert max(scratch_table_counts) == 2


def make_random_parents():
    rng = random.Random(8)
    parents = {node: rng.choice([None, 999, *range(120)]) for node in range(120)}
    return parents | {node: node + 1 for node in range(200, 330)} | {400: 400, 401: 400}


def make_cycles_with_tails():
    cycle = random.Random(9).sample(range(37), 37)
    return dict(pairwise([*cycle, cycle[0]])) | {
        50: 51,
        51: 52,
        52: 53,
        53: 50,
        60: 5,
        61: 60,
        62: 51,
    }


@pytest.mark.parametrize(
    "parents", [make_random_parents(), make_cycles_with_tails(), {1: None, 2: 1, 3: 1}]
)
def test_hierarchy_positions(spark, parents):
    edges = [(node, parent) for node, parent in parents.items() if parent in parents]
    ancestors_by_node = {node: reference_depths(node, edges) for node in parents}
    subtree_sizes = Counter(
        ancestor for ancestors in ancestors_by_node.values() for ancestor in ancestors
    )
    expected = []
    for node, ancestors in ancestors_by_node.items():
        root = next(
            (ancestor for ancestor in ancestors if parents[ancestor] not in parents),
            None,
        )
        expected.append((node, root, ancestors.get(root), subtree_sizes[node] - 1))
    assert collect_multiset(
        compute_hierarchy_positions(
            spark.createDataFrame(parents.items(), "node long, parent long")
        )
    ) == collect_multiset(expected)
