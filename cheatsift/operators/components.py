"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The iteration count grows with the logarithm of a component's size rather than its diameter, and
no step adds edges. Adjacency lists are never collected: only the minimum neighbour is joined back.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.operators.skew import salted_join
from cheatsift.runtime import fits_broadcast, materialize

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in edges (``a``, ``b``) to ``root``, its component's minimum."""
    graph = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    while not _is_star_forest(graph):
        # In both steps, the minimum-neighbour table is no larger than the graph.
        if fits_broadcast(graph):
            small_star_edges = _small_star(graph, _broadcast_join)
            graph = materialize(
                _large_star(small_star_edges, _broadcast_join)
                .distinct()
                .coalesce(n_cores)
            )
        else:
            small_star_edges = materialize(_small_star(graph, salted_join))
            graph = materialize(_large_star(small_star_edges, salted_join).distinct())
    return graph.toDF("node", "root")


def find_local_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given a symmetric adjacency matrix.

    Runs in memory within a single task.
    """
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        root = np.argmax(unvisited)
        frontier = [root]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return rows.join(F.broadcast(lookup), list(keys), how)


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(graph: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(graph).withColumnRenamed("high", "low")
    joined = join_fn(graph, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(graph: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_fn(graph, _min_neighbours(graph), ["high"], "inner")
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = graph.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    violates_star = F.bool_or("hangs") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
