"""Connected components of a graph stored as a DataFrame of edges.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows logarithmically with chain length, and
a node's neighbours are only ever aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import skew_join
from auditlake.scratch import IterationState


def shared_key_edges(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build ``(high, low)`` edges from each node to the minimum node with the same key, avoiding pairwise edges."""
    min_nodes = df.groupBy(key_col).agg(F.min(node_col).alias("low"))
    edges = skew_join(df, min_nodes, key_col).select(
        F.col(node_col).alias("high"), "low"
    )
    return edges.where(F.col("high") > F.col("low"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the ``(high, low)`` edges.

    The root of a component is its minimum node.
    """
    state = IterationState()
    edges, metrics = state.advance(edges.distinct(), moved=F.count("*"))
    while metrics["moved"]:
        next_edges = _small_star(_large_star(edges))
        edges, metrics = state.advance(next_edges, moved=F.count_if("moved"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, parents, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    is_min_neighbour = F.col("low") == F.col("least")
    return (
        skew_join(edges, _min_neighbours(edges), "high")
        .select(
            F.when(is_min_neighbour, F.col("high"))
            .otherwise(F.col("low"))
            .alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
