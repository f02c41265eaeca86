"""Iterative join-based algorithms for dependency and lineage graphs of any size and depth.

A graph is a DataFrame of edges ``(node, parent)``, where the node is downstream of the parent.

All algorithms iterate over a table of *paths* ``(node, parent, origin, length)``. A path with an
origin is a resolved *label*; one with a parent is still *open*. Each iteration propagates labels
along the open paths. It also closes paths whose parent has no open path, and extends those whose
parent has exactly one (pointer jumping). This halves every chain without adding rows, so a chain
of n nodes takes about log n iterations.

Each iteration is checkpointed to truncate its lineage and give Spark accurate size statistics, and
is released by the next. Once labels far outnumber open paths, the checkpoint is retained instead,
and only labels at the endpoints of open paths are carried forward. A deep subgraph of a large graph
therefore needs further iterations over that subgraph only. Joins on high-degree nodes are salted.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.skew import salted_lookup_join
from millrace.tables.scratch import pin, unpin

# Cap on path length, which would otherwise double indefinitely on a cycle. No acyclic path is this long.
LONGEST_PATH = 2**31 - 1
# Above this ratio, most labels are not at an endpoint of any open path and can be pruned.
LABELS_PER_OPEN_PATH = 4


class _IterationState(NamedTuple):
    """The open paths and all labels found so far, possibly including superseded labels."""

    paths: DataFrame
    open_paths: int
    better_labels: int


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its ``distance`` per reachable ``node``; ties go to the smallest origin."""
    return _compute_shortest_paths(
        origins.selectExpr("node", "node AS origin"), edges, step=1, per_origin=False
    )


def compute_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``distance`` in edges from each ``origin`` to itself and every downstream ``node``."""
    return _compute_shortest_paths(
        origins.selectExpr("node", "node AS origin"), edges, step=1, per_origin=True
    )


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` in or downstream of ``origins``."""
    return _propagate_min_labels(
        origins.selectExpr("node", "0 AS origin"), edges
    ).select("node")


def levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``level`` (longest upstream path), or null if on or downstream of a cycle.

    Only paths that lead into a cycle stay open forever, so the loop stops once an iteration closes no paths.
    """
    prev_open_paths = None
    for paths, open_paths, _ in _iterate_paths(
        nodes.selectExpr("node", "0 AS origin"), edges, 1, F.max, per_origin=True
    ):
        if open_paths in (0, prev_open_paths):
            return paths.groupBy("node").agg(
                F.expr("if(count(parent) = 0, int(max(length)), NULL) AS level")
            )
        prev_open_paths = open_paths


def cycles(edges: DataFrame) -> DataFrame:
    """Return each integer ``node`` on a cycle, with its strongly connected component's ``least_node`` and ``size``.

    Uses the colouring algorithm: each node is coloured by the lowest-ranked node downstream of it,
    and nodes of that colour that are also downstream of that node form its component. These
    components and all edges between colours are removed, and the remaining graph is recoloured.
    Ranking by id converges fastest when most edges lead to smaller ids; alternate iterations rank
    by hash to handle graphs where it converges slowly.
    """
    edges, may_have_cycle = _checkpoint_edges(edges)
    # A node with a self-loop is its own component unless it is later assigned to a larger one.
    member_dfs = [
        edges.filter("node = parent").selectExpr(
            "node", "-1 AS attempt", "bigint(node) AS origin"
        )
    ]
    edges = edges.filter("node != parent")
    attempts = count()
    while may_have_cycle:
        attempt = next(attempts)
        rank_expr = f"xxhash64({attempt}, node)" if attempt & 1 else "bigint(node)"
        reversed_edges = edges.selectExpr("parent AS node", "node AS parent")
        colours = _propagate_min_labels(
            edges.selectExpr("node", f"{rank_expr} AS origin").distinct(),
            reversed_edges,
        )
        edges, may_have_cycle = _checkpoint_edges(
            _label_edges(edges, colours).filter("origin = parent_origin")
        )
        if may_have_cycle:
            component_labels = _propagate_min_labels(
                colours.filter(f"origin = {rank_expr}"), edges
            )
            member_dfs.append(
                component_labels.selectExpr("node", f"{attempt} AS attempt", "origin")
            )
            remaining_edges = _label_edges(edges, component_labels).filter(
                "origin IS NULL AND parent_origin IS NULL"
            )
            edges, may_have_cycle = _checkpoint_edges(remaining_edges)
    assignments = pin(
        reduce(DataFrame.unionByName, member_dfs)
        .groupBy("node")
        .agg(
            F.expr("max(struct(attempt, origin)) AS component"),
            F.expr("min(attempt) < 0 AS has_loop"),
        )
    )
    components = pin(
        assignments.groupBy("component")
        .agg(
            F.min("node").alias("least_node"),
            F.count("*").alias("size"),
            F.bool_or("has_loop").alias("has_loop"),
        )
        .filter("size > 1 OR has_loop")
    )
    return salted_lookup_join(assignments, components, ["component"], "inner").select(
        "node", "least_node", "size"
    )


def _propagate_min_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum ``origin`` label of itself and its ancestors, regardless of distance."""
    return _compute_shortest_paths(labels, edges, step=0, per_origin=False).drop(
        "distance"
    )


def _compute_shortest_paths(
    labels: DataFrame, edges: DataFrame, step: int, per_origin: bool
) -> DataFrame:
    iterations = _iterate_paths(
        labels, edges.filter("node != parent"), step, F.min, per_origin
    )
    final_state = next(
        state
        for state in iterations
        if state.open_paths == 0 or state.better_labels == 0
    )
    grouped_labels = final_state.paths.filter("parent IS NULL").groupBy(
        ["node", "origin"] if per_origin else ["node"]
    )
    shortest_paths = grouped_labels.agg(
        F.min(F.struct("length", "origin")).alias("best")
    )
    return shortest_paths.selectExpr(
        "node", "best.origin", "int(best.length) AS distance"
    )


def _iterate_paths(
    labels: DataFrame,
    edges: DataFrame,
    step: int,
    agg_func: Callable[[Column], Column],
    per_origin: bool,
) -> Iterator[_IterationState]:
    """Yield each iteration's state; ``agg_func`` selects one path per node, parent and, optionally, origin."""
    paths = edges.selectExpr("node", "parent", f"bigint({step}) AS length").unionByName(
        labels.selectExpr("node", "origin", "bigint(0) AS length"),
        allowMissingColumns=True,
    )
    next_hop_aggs = [
        F.expr("if(count(*) = 1, min(parent), node)"),
        F.expr("NULL"),
        F.expr("if(count(*) = 1, min(length), 0)"),
    ]
    group_columns = ["node", "parent", "origin"] if per_origin else ["node", "parent"]
    best_path = agg_func(F.struct("length", "origin", "is_new")).alias("winner")
    metrics = F.expr("count(parent) AS open_paths"), F.expr(
        "count_if(parent IS NULL AND is_new) AS better_labels"
    )
    retained_labels, should_prune = [], False
    while True:
        resolved = paths.filter("parent IS NULL")
        unresolved = paths.filter("parent IS NOT NULL")
        if should_prune:
            retained_labels.append(resolved)
            endpoints = unresolved.selectExpr(
                "explode(array(node, parent)) AS node"
            ).distinct()
            resolved = resolved.join(endpoints, "node", "left_semi")
        next_hops = resolved.selectExpr(
            "node AS via", "parent", "origin", "length AS further"
        ).union(unresolved.groupBy("node").agg(*next_hop_aggs))
        extended = salted_lookup_join(
            unresolved.selectExpr("node", "parent AS via", "length"),
            next_hops,
            ["via"],
            "inner",
        )
        extended = extended.selectExpr(
            "node",
            "parent",
            "origin",
            f"least(length + further, {LONGEST_PATH})",
            "true",
        )
        prev_paths, observation = paths, Observation()
        paths = pin(
            resolved.selectExpr("node", "parent", "origin", "length", "false AS is_new")
            .union(extended)
            .groupBy(group_columns)
            .agg(best_path)
            .selectExpr("node", "parent", "winner.*")
            .observe(
                observation, *metrics, F.expr("count_if(parent IS NULL) AS labels")
            )
        )
        if not should_prune:
            unpin(prev_paths)
        counts = observation.get
        should_prune = counts["labels"] > LABELS_PER_OPEN_PATH * counts["open_paths"]
        yield _IterationState(
            reduce(DataFrame.union, retained_labels, paths),
            counts["open_paths"],
            counts["better_labels"],
        )


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint edges and report whether a cycle is possible, which requires edges to both higher and lower ids."""
    observation = Observation()
    has_both_directions = F.expr(
        "bool_or(parent > node) AND bool_or(parent < node) AS both_ways"
    )
    return pin(
        edges.select("node", "parent").observe(observation, has_both_directions)
    ), bool(observation.get["both_ways"])


def _label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the labels of both endpoints to each edge as ``origin`` and ``parent_origin``, null if unlabelled."""
    with_node_labels = salted_lookup_join(edges, labels, ["node"])
    return salted_lookup_join(
        with_node_labels,
        labels.toDF("parent", "parent_origin"),
        ["parent"],
        probe=edges,
    )
