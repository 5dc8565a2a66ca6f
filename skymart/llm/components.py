"""Skew-tolerant connected components for graphs that may contain a giant component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators.joins import broadcast_if_small
from skymart.workspace import checkpoint_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column ``edges`` with ``root``, the smallest node in its component.

    Roots have no row of their own, and self-loops and edges with a null endpoint are ignored. Each iteration
    attaches every node to its smallest neighbour's parent and moves its other edges to the parents (Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019), so the edge count never grows
    and path lengths halve. No task collects a node's neighbours: minima are aggregated before the shuffle, and the
    joins are either broadcast joins or plain sort-merge joins, whose skewed partitions Spark splits.
    """
    edges, active_count = checkpoint_and_measure(
        _orient_edges(edges.toDF("a", "b")).distinct(), F.count("*")
    )
    while active_count:
        edges, active_count = checkpoint_and_measure(
            _rewire_edges(edges), F.count_if("moved")
        )
    return edges.select("node", "root")


def _orient_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints, *extra_columns)


def _rewire_edges(edges: DataFrame) -> DataFrame:
    parents = broadcast_if_small(edges.groupBy("node").agg(F.min("root")))
    node = F.col("node")
    root = F.col("root")
    parent = F.col("parent")
    rewired = (
        edges.join(parents.toDF("node", "parent"), "node")
        .join(parents.toDF("root", "above_root"), "root", "left")
        .select(
            F.when(root == parent, node).otherwise(parent).alias("a"),
            F.coalesce("above_root", root).alias("b"),
            ((root != parent) | F.col("above_root").isNotNull()).alias("moved"),
        )
    )
    return (
        _orient_edges(rewired, "moved")
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
