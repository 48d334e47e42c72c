"""Connected components of links between nodes, and of nodes that share a key.

Nodes that share a key are linked to the key's smallest node only, so a key shared by a
third of all nodes adds one link per node, never all pairs. Every round merges each node into the
smallest node among its neighbours' smallest ones and keeps only the links between merged
nodes, so the graph shrinks by a factor each round, long chains included. The rounds'
tables are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.sources.tables import stage, unstage


def pair_components(pairs: DataFrame) -> DataFrame:
    """``pairs(a, b)`` to ``(node, component)`` for every node in a pair, where ``component``
    is the smallest node that can be reached from it. Pairs with a NULL end are ignored."""
    pairs = pairs.where(F.col("a") != F.col("b")).select("a", "b")
    links = stage(pairs.union(pairs.select("b", "a")).distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    written = []
    while not links.isEmpty():
        parent = links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b"))
        parent = stage(parent.join(parent.toDF("b", "c"), "b").select("a", F.col("c").alias("b")), "parents")
        labels = stage(labels.join(parent.toDF("component", "_parent"), "component", "left")
                       .select("node", F.coalesce("_parent", "component").alias("component")), "labels")
        merged = stage(links.join(parent.toDF("a", "_a"), "a").join(parent.toDF("b", "_b"), "b")
                       .where(F.col("_a") != F.col("_b"))
                       .select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct(), "links")
        for old in (parent, links, *written):
            unstage(old)
        links, written = merged, [labels]
    return labels


def connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``links(node, key)`` and ``nodes(node)`` to ``(node, component)`` where ``component``
    is the smallest node id in the node's component. Nodes without links are alone."""
    first = links.groupBy("key").agg(F.min("node").alias("b")).where(F.col("key").isNotNull())
    found = pair_components(links.join(first, "key").select(F.col("node").alias("a"), "b"))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
