"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the graph's diameter, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import skew_join
from skyledger.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = map(F.col, edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst), F.least(src, dst)
    )
    current_edges = oriented_edges.toDF("node", "root")
    checkpointer = IterationCheckpointer()
    while True:
        current_edges = checkpointer.materialize(
            _small_star(_large_star(current_edges))
        )
        if _has_converged(current_edges):
            return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("node").alias("centre"), F.col("root").alias("neighbour"))
    reverse = F.struct(F.col("root").alias("centre"), F.col("node").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to the smallest node that root points to, if any."""
    joined = skew_join(
        edges, _min_root_per_node(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest root, and point its other roots to that root."""
    new_src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    new_edges = skew_join(edges, _min_root_per_node(edges), "node").select(
        new_src, "lowest"
    )
    return new_edges.toDF("node", "root").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("centre")) & (F.col("degree") > 1)
    ).isEmpty()
