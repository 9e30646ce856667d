"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tallycast.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Roots themselves are omitted. In each iteration a node's parent is its smallest neighbour. The edge to the parent
    is redirected to the grandparent, and every other edge to the parents of both endpoints. This halves path lengths
    without increasing the edge count, until every component is a star. Both sides of each join are materialized,
    which lets Spark split the skewed partition of a high-degree node.
    """
    edges = _distinct_edges(edge_list, *map(col, edge_list.columns), moved=lit(True))
    while not edges.filter("moved").isEmpty():
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        )
        edges_with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("high_parent")
        edges = _distinct_edges(
            edges_with_parents,
            when(is_parent_edge, col("high")).otherwise(col("high_parent")),
            coalesce("low_parent", "low"),
            moved=~is_parent_edge | isnotnull("low_parent"),
        )
    return edges.selectExpr("high AS node", "low AS root")


def _distinct_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return materialize(
        edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
    )
