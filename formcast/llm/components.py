"""Distributed connected components.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). It takes about log n iterations, even on a chain of n nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.sources.scratch import Materializer


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").count() == 0


def _with_min_neighbour(
    edges: DataFrame, node_col: str, materializer: Materializer
) -> DataFrame:
    """Add ``parent``: the minimum of the node in ``node_col`` and its neighbours."""
    parents = materializer(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("parent"))
    )
    return edges.join(parents, node_col, "left").withColumn(
        "parent", F.coalesce("parent", node_col)
    )


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to its ``component``.

    A component is identified by its smallest node, which is omitted from the output. Neighbours
    are partially aggregated before each shuffle and never collected, so node degree is unbounded.
    """
    low = F.least("left", "right").alias("low")
    high = F.greatest("left", "right").alias("high")
    edges = materializer(input_edges.select(low, high).filter("low < high").distinct())
    while not _is_star_forest(edges):
        child = F.expr("if(low = parent, high, low) AS high")
        small_star = _with_min_neighbour(edges, "high", materializer).select(
            F.col("parent").alias("low"), child
        )
        large_star = _with_min_neighbour(small_star, "low", materializer).select(
            F.col("parent").alias("low"), "high"
        )
        edges = materializer(large_star.distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
