"""Connected components by alternating star contraction.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tickloom.plans.workspace import materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Contract edges from a ``node`` to a smaller ``root`` until each node points to its component's minimum node.

    The minimum node itself has no output row.
    """
    edges = materialize_parquet(edges.select("node", "root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize_parquet(_small_star(_large_star(edges)), "links")
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter((col("degree") > 1) & (col("least") < col("node"))).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = edges.join(min_neighbours, col("root") == col("via"), "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(source.alias("node"), col("least").alias("root"))
        .distinct()
    )
