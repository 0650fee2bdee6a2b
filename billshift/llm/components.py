"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    In each round every node joins its first neighbour, and the links left
    between the joined nodes form the next, much smaller table.  Nodes come in
    the order of their ids in even rounds, which settles a star around its
    smallest node at once, and in a shuffled order in odd ones, which also
    shortens chains by a share of their length.  So rounds grow with the
    logarithm of a component's size.  Only counts reach the driver.
    """
    links = saved(links.where("a <> b").select("a", "b"), "links")
    nodes = None
    turn = 0
    while not links.isEmpty():
        order = (lambda c: F.xxhash64(c, F.lit(turn))) if turn % 2 else F.col
        both = links.union(links.select("b", "a"))
        first = both.groupBy(F.col("a").alias("from")).agg(F.min_by("b", order("b")).alias("to"))
        joined = saved(first.select("from", F.when(order("to") < order("from"), F.col("to")).otherwise(F.col("from")).alias("to")), "joined")
        if nodes is None:
            nodes = joined.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            moved = nodes.join(joined, nodes["component"] == joined["from"], "left")
            nodes = moved.select("node", F.coalesce("to", "component").alias("component"))
        nodes = saved(nodes, "components")
        one_end = links.join(joined, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        both_ends = one_end.join(joined, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        links = saved(both_ends.where("a <> b").distinct(), "links")
        turn += 1
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = saved(nodes.groupBy("component").agg(F.min("node").alias("smallest")), "smallest")
    return nodes.join(smallest, "component").select("node", F.col("smallest").alias("component"))
