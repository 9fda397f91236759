"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from nextbuy.operators.joins import lookup_join
from nextbuy.scratch import spool


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    joined = lookup_join(
        edges, _min_parents(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_parents(edges), "node", "inner")
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("node", "is_larger")
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("is_larger") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Nodes may be of any orderable type. The edge count never grows, the number of iterations is roughly logarithmic,
    and each iteration is materialized. High-degree nodes are handled by partial aggregation and Spark's skew joins.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = spool(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = spool(_small_star(_large_star(edges)))
    return edges
