"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodica.llm.batches import joinable


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge; the root is the smallest node of its component.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops do not matter.  Each pass hangs every node's neighbours on the smallest
    of them, first the larger ones, then the smaller ones, until only stars are
    left: a number of passes that grows with the logarithm of the longest chain.
    Minima are combined before the shuffle, so a node with very many neighbours
    is no single task's work.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(joinable(least), "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least).distinct().checkpoint())
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select("b", "b").distinct()))
