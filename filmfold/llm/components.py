"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; nodes have the same root if links join them.

    In each round every node moves to the neighbour that comes first in that round's hash order, or stays if it comes
    first itself.  Links move with their ends, and those whose ends meet are done.  What was joined stays joined, and the
    nodes left become fewer by a share each round, whatever the graph's shape.  A node with very many links is no
    burden: only the first of its neighbours is kept in aggregating.
    """
    a, b = F.col("a"), F.col("b")
    apart = saved(links.filter(a != b).select("a", "b").distinct(), "links")
    nodes = apart.select(a.alias("node")).union(apart.select(b.alias("node"))).distinct()
    roots = saved(nodes.withColumn("root", F.col("node")), "roots")
    turn = 0
    while not apart.isEmpty():
        turn += 1
        ranked = lambda c: F.struct(F.xxhash64(c, F.lit(turn)), c.alias("to"))
        ends = apart.select(a.alias("node"), b.alias("other")).union(apart.select(b.alias("node"), a.alias("other")))
        first = ends.groupBy("node").agg(F.min(ranked(F.col("other"))).alias("first"))
        moves = saved(
            first.select("node", F.least("first", ranked(F.col("node")))["to"].alias("to")).filter("node != to"), "moves"
        )
        moved = lambda df, c: (
            df.join(moves.select(F.col("node").alias(c), F.col("to").alias("_to")), c, "left")
            .withColumn(c, F.coalesce("_to", c))
            .drop("_to")
        )
        roots = saved(moved(roots, "root"), "roots")
        apart = saved(moved(moved(apart, "a"), "b").filter(a != b).select("a", "b").distinct(), "links")
    return roots
