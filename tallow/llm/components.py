"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallow.session import shared_dir


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; null ends and loops
    are ignored and an empty table gives an empty result.  Returns ``(node, component)``.

    Each step hangs a node's larger neighbours, then its smaller ones, below its smallest
    neighbour, until every component is a star.  The number of steps grows with the
    logarithm of the number of nodes.  A node with very many links costs one combinable
    minimum and a join that adaptive execution can split; no neighbour list is built.
    Every step is checkpointed in the shared folder, so a lost executor costs one step.
    """
    shared_dir(links.sparkSession)
    edges = (links.filter(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct().checkpoint())
    before = _signature(edges)
    while before[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(lowest, "u")
                     .select(F.col("v").alias("hi"), F.col("m").alias("lo")).filter("hi != lo").distinct())
        below = large.groupBy("hi").agg(F.min("lo").alias("m"))
        pairs = large.join(below, "hi")
        edges = (pairs.select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                                F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                      .select("e.hi", "e.lo").filter("hi != lo").distinct().checkpoint())
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
