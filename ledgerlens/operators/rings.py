"""Strongly connected components of many directed graphs at once.

Nodes of a component reach each other along the links.  The search repeats four
steps (Orzan, 2004) until no link is left: drop nodes that nothing leads to
or from; give each node the smallest node that reaches it; from each node that
kept its own number, go back over the links whose ends share that number, which
finds its component; remove the nodes found.

Every step is a join and an aggregation by graph and node, so a graph that holds
most of the links is spread over all tasks.  The joins are merge joins: there are
as many as the longest chain has links, and a broadcast would take one side of
each through the driver.  Steps are written to the checkpoint folder, so a lost
executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

HOPS = 3  # links followed between two writes


def strong_components(links: DataFrame) -> DataFrame:
    """``(graph, node, component)`` of every component of two or more nodes.

    ``links`` has ``graph, a, b`` for a link from ``a`` to ``b``.  ``component``
    is the smallest node in it.  Repeated links, links from a node to itself and
    links with a NULL change nothing.
    """
    links = materialize(links.where("graph IS NOT NULL AND a != b").select("graph", "a", "b").distinct())
    found = links.select("graph", F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    while True:
        links = _trimmed(links)
        if links.isEmpty():
            sizes = found.groupBy("graph", "component").agg(F.count("*").alias("size")).where("size > 1")
            return found.join(sizes.drop("size").hint("merge"), ["graph", "component"]).select("graph", "node", "component")
        labels = _smallest_reaching(links)
        own = links.join(labels.withColumnsRenamed({"node": "a"}).hint("merge"), ["graph", "a"]).join(
            labels.withColumnsRenamed({"node": "b", "label": "other"}).hint("merge"), ["graph", "b"]).where("label = other").select("graph", "a", "b", "label")
        members = _leading_to(materialize(own), labels.where("node = label"))
        found = materialize(found.unionByName(members.select("graph", "node", F.col("label").alias("component"))))
        for end in ("a", "b"):
            links = links.join(members.select("graph", F.col("node").alias(end)).hint("merge"), ["graph", end], "left_anti")


def _trimmed(links: DataFrame) -> DataFrame:
    """Links whose first node has a way in and whose second has a way out."""
    links, before = materialize(links), -1
    while (count := links.count()) != before:
        before = count
        for _ in range(HOPS):
            starts, ends = links.select("graph", F.col("a").alias("b")), links.select("graph", F.col("b").alias("a"))
            links = links.join(starts.hint("merge"), ["graph", "b"], "left_semi").join(ends.hint("merge"), ["graph", "a"], "left_semi").select("graph", "a", "b")
        links = materialize(links)
    return links


def _smallest_reaching(links: DataFrame) -> DataFrame:
    """``(graph, node, label)``: the smallest node that reaches a node, itself included."""
    labels = materialize(links.select("graph", F.col("a").alias("node"), F.col("a").alias("label")).distinct())
    while True:
        now = labels.withColumn("old", F.col("label"))
        for _ in range(HOPS):
            sent = links.join(now.select("graph", F.col("node").alias("a"), "label").hint("merge"), ["graph", "a"]).select(
                "graph", F.col("b").alias("node"), "label", F.lit(None).cast("long").alias("old"))
            now = now.unionByName(sent).groupBy("graph", "node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        now = materialize(now)
        labels = now.drop("old")
        if now.where("old IS NULL OR old != label").isEmpty():
            return labels


def _leading_to(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The roots and all nodes that lead to them over ``links``."""
    reached, before = materialize(roots), -1
    while (count := reached.count()) != before:
        before = count
        for _ in range(HOPS):
            back = links.join(reached.select("graph", F.col("node").alias("b")).hint("merge"), ["graph", "b"]).select("graph", F.col("a").alias("node"), "label")
            reached = reached.unionByName(back).distinct()
        reached = materialize(reached)
    return reached
