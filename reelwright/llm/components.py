"""Connected components of a document graph, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.joins import broadcast_or_salted_join
from reelwright.runtime import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `doc_id` in the graph with `component_id`, the smallest id in its connected component.

    `edges` must be materialized and point from `doc_id` to a smaller `parent_id`. Each iteration links a
    node's other parents to its smallest parent, and the node itself to that parent's smallest parent
    (pointer jumping), until every component is a star graph. Path lengths halve with each iteration.
    """
    child = F.col("doc_id")
    parent = F.col("parent_id")
    min_parent = F.col("component_id")
    while True:
        endpoints = edges.select(
            F.explode(F.array(child, parent)).alias("doc_id"), parent
        )
        nodes = scratch_table(
            endpoints.groupBy("doc_id").agg(
                F.min(parent).alias("component_id"), F.count("*").alias("n_rows")
            )
        )
        if nodes.filter((min_parent != child) & (F.col("n_rows") > 1)).isEmpty():
            return nodes.drop("n_rows")
        grandparents = nodes.select(
            child.alias("parent_id"), min_parent.alias("grandparent_id"), "n_rows"
        )
        joined = broadcast_or_salted_join(
            broadcast_or_salted_join(edges, nodes, "doc_id", "parent_id"),
            grandparents,
            "parent_id",
            "doc_id",
        )
        next_edges = joined.select(
            F.when(parent == min_parent, child).otherwise(parent).alias("doc_id"),
            F.when(parent == min_parent, F.col("grandparent_id"))
            .otherwise(min_parent)
            .alias("parent_id"),
        )
        edges = scratch_table(next_edges.distinct())
