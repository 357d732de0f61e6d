"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.skew import lookup_join
from tillstar.storage import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `parent`) edges, return each `node` with the smallest node in its component as `parent`.

    The smallest node of each component is omitted, as are nodes connected only to themselves or to null.

    Each iteration makes every node's smallest neighbour its parent, reattaches its other edges to that parent, and
    shortcuts every edge by one level (pointer jumping). The edge count never grows, and paths shrink by a constant
    factor per iteration. Every iteration is materialized, so losing an executor recomputes at most part of one.
    """
    edges = _orient_edges(
        input_edges, F.col("node"), F.col("parent"), moved=F.lit(True)
    )
    while not edges.filter("moved").isEmpty():
        parents = materialize(
            edges.groupBy("node").agg(F.min("lower").alias("parent")), "parents"
        )
        grandparents = parents.toDF("lower", "grandparent")
        with_parent = edges.select("node", "lower").join(parents, "node")
        with_grandparent = lookup_join(
            with_parent,
            grandparents,
            ["lower"],
            "left",
            probed=edges,
            unique_column="node",
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        edges = _orient_edges(
            with_grandparent,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("grandparent", "lower"),
            moved=~is_parent_edge | F.col("grandparent").isNotNull(),
        )
    return edges.select("node", F.col("lower").alias("parent"))


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the higher `node` to `lower` and deduplicate. `moved` flags changes in the last iteration."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    return materialize(
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved")),
        "edges",
    )
