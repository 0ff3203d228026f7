"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as ``node`` and ``component``.

    ``edges`` has two columns of node ids.  In each pass, every node is merged into its
    smallest neighbour, if that is smaller, and the edges are drawn between the merged
    nodes.  Edges within a merged node go, so that later passes read ever fewer of them.
    Tables are written after each pass, so the plan and what a lost executor has to redo
    stay short.
    """
    a, b = edges.columns

    def between(pairs: DataFrame) -> DataFrame:
        """Each edge once, from its smaller to its larger end."""
        ends = pairs.select(F.least(*pairs.columns).alias("low"), F.greatest(*pairs.columns).alias("high"))
        return materialize(ends.where("low != high").distinct(), "edges")

    pairs = between(edges.select(a, b))
    nodes = pairs.select(F.col("low").alias("node")).union(pairs.select("high")).distinct()
    labels = materialize(nodes.withColumn("component", F.col("node")), "labels")
    while not pairs.isEmpty():
        nearest = pairs.groupBy("high").agg(F.min("low").alias("into"))
        further = nearest.select(F.col("high").alias("into"), F.col("into").alias("next"))
        merged = nearest.join(further, "into", "left").select("high", F.coalesce("next", "into").alias("into"))
        merged = materialize(merged, "merged")

        def moved(table: DataFrame, column: str) -> DataFrame:
            return table.join(merged.withColumnRenamed("high", column), column, "left").withColumn(column, F.coalesce("into", column)).drop("into")

        labels = materialize(moved(labels, "component").select("node", "component"), "labels")
        pairs = between(moved(moved(pairs, "low"), "high"))
    return labels
