"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.llm.corpus import stored
from millrace.operators.skew import salted_lookup_join
from millrace.tables.scratch import unpin


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``id`` in the edges ``(a, b)`` with its ``component``, the smallest id connected to it.

    Component roots are omitted. No step increases the edge count or collects an adjacency list, and the number
    of steps is logarithmic in component size. Iteration stops once a step of each kind has changed no edges.
    """
    edges = stored(
        edges_df.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        observation = Observation()
        next_edges = (
            next(steps)(edges)
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        previous_edges = edges
        edges = stored(
            next_edges.observe(observation, F.count_if("moved").alias("moved")).drop(
                "moved"
            )
        )
        unpin(previous_edges)
        unchanged_steps = 0 if observation.get["moved"] else unchanged_steps + 1
    return edges.selectExpr("high AS id", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined_df = salted_lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to only the minimum among them."""
    joined_df = salted_lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low", "low != least AS moved"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
