"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the algorithm takes O(log^2 n) steps regardless of graph diameter, where n is the
size of the largest component. Each step needs only the minimum neighbour of each node, which
supports partial aggregation, so a high-degree node's neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from greenlane.operators.joins import spread_join
from greenlane.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``edges`` must have two columns of non-null nodes. Direction, duplicate edges and self-loops
    are ignored.
    """
    src, dst = edges.columns
    graph = materialise(
        _to_distinct_edges(edges.select(greatest(src, dst), least(src, dst)))
    )
    while not _is_star_forest(graph):
        graph = materialise(_small_star(_large_star(graph)))
    return graph.toDF("node", "root")


def _to_distinct_edges(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("high", "low").filter(col("high") != col("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = spread_join(edges, min_neighbours, ["low"], "left")
    return _to_distinct_edges(joined.select("high", coalesce("lowest", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    src = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _to_distinct_edges(
        spread_join(edges, min_neighbours, ["high"]).select(src, "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.sum("is_high") > 0) & (count("*") > 1)).alias("loose")
    )
    return nodes.filter("loose").isEmpty()
