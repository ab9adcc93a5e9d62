"""Connected components of a graph given by its edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.store import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``edges`` (a, b: long); a component is one of its nodes.

    In each round every node moves to the smallest of itself and its neighbours, and the edges move with them.
    Nodes should be hashes: in random order, the number of rounds grows with the logarithm of the longest path.
    """
    edges = saved(edges.where("a != b").distinct(), "edges")
    moved = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = saved(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("to")), "moves")
        left = step.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        right = step.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        edges = saved(edges.join(left, "a").join(right, "b").where("a_to != b_to")
                      .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "edges")
        if moved is None:
            moved = step.withColumnRenamed("to", "component")
        else:
            later = step.withColumnRenamed("node", "component")
            moved = saved(moved.join(later, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components")
    if moved is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return moved
