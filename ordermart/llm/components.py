"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.shared import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round points every node to its smallest neighbour and merges the two, which leaves a smaller graph
    with the same components; then the rounds' pointers are followed back.  Minima are combined before the
    shuffle, so a node with very many neighbours does no harm.
    """
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        towards = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "towards")
        rounds.append(towards)
        merged = edges.join(towards.toDF("a", "to_a"), "a").join(towards.toDF("b", "to_b"), "b").where("to_a <> to_b")
        edges = stored(merged.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    if not rounds:
        return edges.toDF("node", "component")
    found = rounds.pop()
    while rounds:
        found = rounds.pop().join(found.toDF("component", "root"), "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    return found
