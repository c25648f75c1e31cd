"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.sources.sinks import cut_lineage


def _to_smallest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links ``(a, b)`` and, per node ``a``, the smallest node among it and its neighbours."""
    low = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links, low


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``: the smallest node reachable.

    Each round hangs the larger neighbours of every node below its smallest neighbour, then
    all its smaller neighbours too.  The rounds, about the logarithm of the longest chain,
    end when every node hangs below the root of its component.  Rounds are saved under the
    checkpoint folder; no node's neighbours are ever gathered in one place.
    """
    def proper(table: DataFrame) -> DataFrame:
        """Links from the larger to the smaller node, once each."""
        return table.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = cut_lineage(proper(links))
    before = state(current)
    while before[0]:
        around, low = _to_smallest(current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        larger = proper(around.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        below, low = _to_smallest(larger)
        smaller = below.join(low, "a")
        current = cut_lineage(proper(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                     .unionByName(low.select("a", F.col("low").alias("b")))))
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, component, size)`` for every node named in ``(a, b)``, those linked only to themselves
    included: the smallest node of its component, and how many nodes that has."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    joined = nodes.join(components(links), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = joined.groupBy("component").agg(F.count("node").alias("size"))
    return joined.join(sizes, "component").select("node", "component", "size")


def common_neighbours(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """``(a, b, common)`` for the distinct ``pairs`` ``(a, b)`` whose nodes have neighbours in common, and how
    many.  ``links`` ``(a, b)`` name each link once, none from a node to itself.

    The neighbours of the node that has fewer are looked up among those of the other, so a node
    with very many neighbours is not walked through for each of its pairs.
    """
    around = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    degrees = around.groupBy("a").agg(F.count("b").alias("degree"))
    of_b = degrees.select(F.col("a").alias("b"), F.col("degree").alias("degree_b"))
    fewer = F.col("degree") <= F.col("degree_b")
    asked = pairs.join(degrees, "a").join(of_b, "b").select(
        "a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("walked"),
        F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("probed"))
    third = asked.join(around.select(F.col("a").alias("walked"), F.col("b").alias("third")), "walked")
    met = third.join(around.select(F.col("a").alias("probed"), F.col("b").alias("third")), ["probed", "third"])
    return met.groupBy("a", "b").agg(F.count("third").alias("common"))
