"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.operators.skew import estimate_byte_size, join_lookup_table
from eventweir.scratch import checkpoint_with_metrics


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes are omitted."""
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges, metrics = checkpoint_with_metrics(
        edges.distinct(), moved=F.count("*"), bytes=estimate_byte_size(edges)
    )
    while metrics["moved"]:
        # Each lookup table holds at most one edge per node, so the edge list's size is an upper bound.
        next_edges = _small_star(_large_star(edges, metrics["bytes"]), metrics["bytes"])
        edges, metrics = checkpoint_with_metrics(
            next_edges, moved=F.count_if("moved"), bytes=estimate_byte_size(next_edges)
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame, edge_bytes: int) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_lookup_table(
        edges.select("high", "low"), min_neighbours, ["low"], "left", edge_bytes
    ).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, edge_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_rewired = F.col("low") != F.col("least")
    return (
        join_lookup_table(edges, min_neighbours, ["high"], "inner", edge_bytes)
        .select(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
