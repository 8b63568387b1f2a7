"""Connected components of a large graph by alternating stars.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) rewire every node to the smallest node it can
see until the graph is a set of stars.  Each step is one aggregation and one
join over the edges; nothing is gathered on the driver, and the edges are
written to the checkpoint folder after every pair of steps, so a lost
executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node that has a link.

    ``component`` is the smallest node reachable from ``node``, itself
    included.  Links have no direction; repeated links, links from a node to
    itself and links with a NULL end change nothing.
    """
    edges = _oriented(links.select(F.col(a).alias("hi"), F.col(b).alias("lo")))
    edges, mark = _settled(edges)
    while mark[0]:
        edges, now = _settled(_small_star(_large_star(edges)))
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("hi") != F.col("lo"))
            .select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).distinct())


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write the edges and return them with a mark that changes when they do."""
    edges = materialize(edges)
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")),
                    F.sum(F.xxhash64("lo", "hi") % (1 << 31))).first()
    return edges, tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where(F.col("near") > F.col("node")).join(least, "node")
            .select(F.col("near").alias("hi"), F.col("least").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (edges.join(least, "hi").where(F.col("lo") != F.col("least"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()
