"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.storage import Scratch

LINKS_PER_FILE = 100_000


def _with_least(links: DataFrame) -> DataFrame:
    """Links with ``least``, the smallest neighbour of ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        _with_least(both)
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    near = _with_least(links)
    return (
        near.where("b <> least")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(near.select("a", F.col("least").alias("b")))
        .distinct()
    )


def _links_and_odd_nodes(links: DataFrame) -> tuple[int, int]:
    """The number of links, and of nodes that hang under several others or under one that hangs itself."""
    up = links.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below"))
    down = links.select(F.col("b").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))
    nodes = up.unionByName(down).groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return tuple(nodes.agg(F.sum("above"), F.count_if(F.col("above") + F.col("below") > 1)).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is its component's least node.

    Roots themselves are left out.  Large-star and small-star steps alternate
    until only stars are left; each handles one row per link, however many links
    meet in a node.
    """
    links = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    cores = links.sparkSession.sparkContext.defaultParallelism
    while True:
        n, odd = _links_and_odd_nodes(links)
        if not odd:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        # Links never become more, so few are not written to a file for every shuffle partition.
        links = scratch.keep(_small_star(_large_star(links)).coalesce(max(cores, n // LINKS_PER_FILE)))


def with_roots(roots: DataFrame) -> DataFrame:
    """``(id, cluster)`` of every node in a component, its root included."""
    nodes = roots.select(F.col("node").alias("id"), F.col("root").alias("cluster"))
    return nodes.unionByName(nodes.select(F.col("cluster").alias("id"), "cluster").distinct())
