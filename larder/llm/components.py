"""Connected components of a graph of links, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    The number of steps grows with the logarithm of the number of nodes. Each
    step's links are stored; no task holds the links of a node or component.
    """
    links = stored(links.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        ways = _both_ways(links)
        smallest = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = ways.filter(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = larger.filter(F.col("a") != F.col("b")).distinct()
        root = down.groupBy("a").agg(F.min("b").alias("root"))
        smaller = down.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        to_root = root.select("a", F.col("root").alias("b"))
        links = stored(smaller.filter(F.col("a") != F.col("b")).union(to_root).distinct(), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)
