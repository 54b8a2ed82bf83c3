"""Connected groups of nodes that are joined by links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.session import materialise


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of ``links`` (columns ``a`` and ``b``); ``group`` is its smallest node.

    In every round each node moves to the first node of its neighbourhood and
    the links move along, until only loops are left.  The first round takes
    nodes in their own order, which settles groups around their smallest node;
    later ones take them in a new pseudo-random order each, so that the nodes
    of any group, also of a long sorted chain, about halve in a round.  Each
    round is written to the shared work folder, and no link reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = materialise(both, "group-links")
    found, rounds = None, 0
    while True:
        def placed(node: str) -> Column:
            return F.struct((F.xxhash64(F.lit(rounds), node) if rounds else F.lit(0)).alias("place"), F.col(node).alias("node"))

        moves = edges.groupBy("a").agg(F.min(placed("b")).alias("first"))
        moves = materialise(moves.select("a", F.least("first", placed("a"))["node"].alias("to")), "group-moves")
        rounds += 1
        if found is None:
            found = moves.select(F.col("a").alias("node"), F.col("to").alias("group"))
        else:
            found = found.join(moves, found["group"] == moves["a"], "left").select(
                "node", F.coalesce("to", "group").alias("group")
            )
            found = materialise(found, "group-members")
        moved = (
            edges.join(moves, "a")
            .select(F.col("to").alias("from"), "b")
            .join(moves.select(F.col("a").alias("b"), "to"), "b")
            .filter(F.col("from") != F.col("to"))
            .select(F.col("from").alias("a"), F.col("to").alias("b"))
            .distinct()
        )
        edges = materialise(moved, "group-links")
        if edges.isEmpty():
            break
    if rounds == 1:
        return found
    smallest = found.groupBy("group").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "group").select("node", F.col("smallest").alias("group"))
