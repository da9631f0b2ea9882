"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.shared import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Every round links each node to the smallest of its neighbours, and then to
    that node's own smallest one, so long chains settle in few rounds. Nodes
    without an edge are not in the output.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        offers = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("offer"))
        stepped = labels.join(offers, labels["node"] == offers["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("component")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("jump"))
        moved = stored(
            stepped.join(jump, "component").select("node", "old", F.least("component", "jump").alias("component"))
        )
        labels = moved.select("node", "component")
        if moved.filter("component < old").isEmpty():
            return labels
