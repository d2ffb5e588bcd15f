"""Connected components of an edge list, computed in Spark or locally within a task in NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import explode_rows
from nightledger.llm.frames import materialize_lookup, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its connected component.

    ``edges`` has the long columns ``node`` and ``other``. The root is the smallest node in its
    component and has no output row of its own.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) until every component is a star, which in practice takes a logarithmic number
    of iterations. No step increases the edge count or collects a node's adjacency list.
    """
    edges = stored(_orient_edges(edges, "node", "other"))
    while True:
        symmetric_edges = edges.select(
            explode_rows(
                [{"node": "high", "other": "low"}, {"node": "low", "other": "high"}]
            )
        )
        neighbour_bounds = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("lowest"), F.max("other").alias("highest")
        )
        neighbour_bounds = materialize_lookup(neighbour_bounds.filter("lowest < node"))
        if neighbour_bounds.filter("lowest != highest").isEmpty():
            return neighbour_bounds.select("node", F.col("lowest").alias("root"))

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges = edges.join(neighbour_bounds, F.col("low") == F.col("node"), "left")
        edges = edges.select("high", F.coalesce("lowest", "low").alias("low"))
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = materialize_lookup(
            edges.groupBy("high").agg(F.min("low").alias("least"))
        )
        new_src = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = edges.join(min_neighbours, "high").withColumn("handed", new_src)
        edges = stored(_orient_edges(edges, "handed", "least").distinct())


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return oriented.filter("high != low")


def local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
