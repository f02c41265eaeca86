import random
from functools import cache
from pathlib import Path

import pytest

from millrace.operators import graph
from millrace.tables.scratch import noting_pins
from tests.support import to_multiset

NODES = "node bigint"
EDGES = "node bigint, parent bigint"


def random_graph(seed, size=40):
    """Return random directed edges, including duplicates and self-loops."""
    rng = random.Random(seed)
    edges = [(rng.randrange(size), rng.randrange(size)) for _ in range(size + 10)]
    return [*edges, *edges[:3], (size, size), (size + 1, size)]


def linked_cycles(count):
    """Return the edges of a chain of two-node cycles with randomly ordered node IDs."""
    ids = random.Random(count).sample(range(-50, 50), 2 * count)
    pairs = list(zip(ids[::2], ids[1::2]))
    return [*pairs, *[(b, a) for a, b in pairs], *zip(ids[::2], ids[2::2])]


def disjoint_union(*graphs):
    return [
        (node + 200 * n, parent + 200 * n)
        for n, edges in enumerate(graphs)
        for node, parent in edges
    ]


LADDER_EDGES = [(node, node - step) for node in range(2, 9) for step in (1, 2)]
GRAPHS = {
    "no edges": [],
    "many shapes": disjoint_union(
        linked_cycles(6), LADDER_EDGES, random_graph(1), random_graph(2, size=12)
    ),
}
parametrize_graphs = pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)


def get_nodes(edges):
    return sorted({1000, *(node for edge in edges for node in edge)})


def reference_ancestor_distances(edges, start):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            parent for node, parent in edges if node in frontier
        } - distances.keys(), depth + 1
    return distances


def is_on_cycle(edges, start):
    return any(
        start in reference_ancestor_distances(edges, parent)
        for node, parent in edges
        if node == start
    )


@parametrize_graphs
def test_levels_are_longest_paths(frame, edges):
    @cache
    def get_level(start):
        if any(
            is_on_cycle(edges, node)
            for node in reference_ancestor_distances(edges, start)
        ):
            return None
        return max(
            (get_level(parent) + 1 for node, parent in edges if node == start),
            default=0,
        )

    nodes = get_nodes(edges)
    assert to_multiset(
        graph.levels(frame(zip(nodes), NODES), frame(edges, EDGES))
    ) == to_multiset((n, get_level(n)) for n in nodes)


@parametrize_graphs
def test_cycles_are_strongly_connected_components(frame, edges):
    def get_component(start):
        return [
            node
            for node in reference_ancestor_distances(edges, start)
            if start in reference_ancestor_distances(edges, node)
        ]

    expected = [
        (n, min(get_component(n)), len(get_component(n)))
        for n in get_nodes(edges)
        if is_on_cycle(edges, n)
    ]
    assert to_multiset(graph.cycles(frame(edges, EDGES))) == to_multiset(expected)


@parametrize_graphs
def test_distances_are_shortest_paths(frame, edges):
    nodes = get_nodes(edges)
    origins = nodes[::4]
    distances = {
        n: sorted(
            (hops, o)
            for o, hops in reference_ancestor_distances(edges, n).items()
            if o in origins
        )
        for n in nodes
    }
    origins_df = frame(zip(origins), NODES)
    edges_df = frame(edges, EDGES)
    assert to_multiset(graph.compute_distances(origins_df, edges_df)) == to_multiset(
        (n, o, hops) for n in nodes for hops, o in distances[n]
    )
    assert to_multiset(graph.find_nearest_origins(origins_df, edges_df)) == to_multiset(
        (n, o, hops) for n in nodes for hops, o in distances[n][:1]
    )
    assert to_multiset(graph.find_reachable_nodes(origins_df, edges_df)) == to_multiset(
        (n,) for n in nodes if distances[n]
    )


@pytest.fixture
def passes(monkeypatch):
    pinned_dfs, original_pin = [], graph.pin
    monkeypatch.setattr(
        graph, "pin", lambda df: pinned_dfs.append(df) or original_pin(df)
    )
    return pinned_dfs


def test_long_chain_with_hub_converges_in_few_iterations(spark, passes):
    nodes_df = spark.range(5_000).toDF("node")
    edges_df = nodes_df.filter("node > 0").selectExpr(
        "node", "explode(array(node - 1, 0)) AS parent"
    )
    assert to_multiset(graph.levels(nodes_df, edges_df)) == to_multiset(
        (node, node) for node in range(5_000)
    )
    assert len(passes) <= 16


def test_long_cycle_converges_in_few_iterations(spark, passes):
    edges_df = spark.range(1_000).selectExpr("id AS node", "(id + 7) % 1000 AS parent")
    assert to_multiset(graph.cycles(edges_df)) == to_multiset(
        (node, 0, 1_000) for node in range(1_000)
    )
    assert len(passes) <= 30


def test_node_with_many_parents_avoids_quadratic_blowup(spark):
    star_df = spark.range(1, 100_000).selectExpr("0L AS node", "id AS parent")
    edges_df = star_df.union(spark.range(1).selectExpr("7L", "0L"))
    assert to_multiset(graph.cycles(edges_df)) == to_multiset([(0, 0, 2), (7, 0, 2)])


def test_deep_subgraph_converges_without_rewriting_resolved_nodes(
    spark, frame, monkeypatch
):
    row_counts, original_pin = [], graph.pin

    def counting_pin(df):
        row_counts.append((pinned_df := original_pin(df)).count())
        return pinned_df

    monkeypatch.setattr(graph, "pin", counting_pin)
    edges_df = (
        spark.range(9, 5_000)
        .selectExpr("id AS node", "0L AS parent")
        .union(frame(LADDER_EDGES, EDGES))
    )
    levels_df = graph.levels(spark.range(5_000).toDF("node"), edges_df)
    assert to_multiset(levels_df) == to_multiset(
        (node, max(node - 1, 0) if node < 9 else 1) for node in range(5_000)
    )
    assert max(row_counts[1:]) < 30
    nearest_df = graph.find_nearest_origins(frame([(0,)], NODES), edges_df)
    assert to_multiset(nearest_df) == to_multiset(
        (node, 0, (node + 1) // 2 if node < 9 else 1)
        for node in range(5_000)
        if node != 1
    )


def test_superseded_iteration_files_are_deleted(spark):
    nodes_df = spark.range(64).toDF("node")
    with noting_pins() as pinned_dfs:
        graph.levels(
            nodes_df,
            nodes_df.filter("node > 0").selectExpr("node", "node - 1 AS parent"),
        )
    *earlier_exist, last_exists = [
        Path(df.inputFiles()[0].removeprefix("file://")).exists() for df in pinned_dfs
    ]
    assert last_exists and len(earlier_exist) > 4 and not any(earlier_exist)


def test_hub_edges_are_labelled_across_multiple_tasks(spark, as_if_large):
    edges_df = spark.range(1, 20_000, 1, 16).selectExpr("id AS node", "0L AS parent")
    labelled_df = graph._label_edges(
        edges_df, spark.range(20_000).selectExpr("id AS node", "id AS origin")
    )
    assert (
        max(to_multiset(labelled_df.selectExpr("spark_partition_id()")).values())
        < 0.8 * 20_000
    )
