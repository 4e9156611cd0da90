"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrec.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; equal components are connected.

    Each pass gives every node the first of its neighbours and itself in a
    random order drawn anew, and contracts the links to those nodes.  A constant
    share of the nodes goes in each pass, so the number of passes grows with the
    logarithm of the longest chain.  A node's minimum is pre-aggregated, so a
    node with very many links costs no task more than others.  Node ids are
    longs; links with a null end and from a node to itself join nothing.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels, turn = nodes.withColumn("component", F.col("node")), 0
    while not links.isEmpty():
        turn += 1
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), c.alias("node"))
        both = links.union(links.select("b", "a"))
        moves = stored(
            both.groupBy(F.col("a").alias("from")).agg(F.min(first(F.col("b"))).alias("other"))
            .select("from", F.least(first(F.col("from")), F.col("other")).getField("node").alias("to")),
            "moves",
        )
        links = stored(
            links.join(moves, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
            .join(moves, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "links",
        )
        labels = labels.join(moves, F.col("component") == F.col("from"), "left").select("node", F.coalesce("to", "component").alias("component"))
    return labels
