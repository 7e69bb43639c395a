"""Connected components by alternating star operations.

The graph is kept as a list of edges that is rewired until every node points
at the least node of its component. One operation links a node's larger
neighbours to its least neighbour, the other its smaller ones; together they
flatten a chain of any length in a number of passes that grows with its
logarithm, so there is no limit on passes. The edges never outnumber those
given.

Nodes that share a group are linked through the group's least node, so a group
of many members costs one edge per member. Each pass is checkpointed to the
session's shared folder, which keeps plans short and lets a lost executor
resume from the last pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.storage import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components_of_edges(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge between two different
    nodes, the component being the least node that edges lead to."""
    a, b = F.col(left), F.col(right)
    edges = materialize(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        edges = materialize(
            both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        least = materialize(edges.groupBy("u").agg(F.min("v").alias("m")))
        near = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(near.unionByName(least.withColumnRenamed("m", "v")).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component)`` for every node in ``memberships``, the component
    being the least node of its connected component."""
    links = materialize(memberships.select(node, group).distinct())
    centers = materialize(links.groupBy(group).agg(F.min(node).alias("_center")))
    linked = components_of_edges(links.join(centers, group), node, "_center").withColumnRenamed("node", node)
    return links.select(node).distinct().join(linked, node, "left").select(
        node, F.coalesce("component", node).alias("component"))
