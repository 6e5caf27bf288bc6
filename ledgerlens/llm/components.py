"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Every node repeatedly takes the smallest name among its own and its neighbours', then the name which that node has
    itself, so chains shorten by half or more in each pass. Each pass is checkpointed, which keeps the lineage short
    and survives lost executors. Nothing but the number of changed names reaches the driver.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    names = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        heard = (edges.join(names, edges.b == names.node).groupBy("a").agg(F.min("component").alias("heard")))
        nearer = names.join(heard, names.node == heard.a).select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("near"))
        onward = names.select(F.col("node").alias("near"), F.col("component").alias("far"))
        passed = nearer.join(onward, "near", "left").select(
            "node", "before", F.least("near", "far").alias("component")).checkpoint()
        names = passed.select("node", "component")
        if passed.where("component <> before").isEmpty():
            return names
