"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.text import staged

MOST_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a long, b long) can reach: node, root.

    In each round every node takes the smallest root among its neighbors, then the root of
    that root, so far nodes come together in few rounds even along a chain. Minima are
    taken before rows are exchanged, so a node with very many neighbors is no burden.
    Edges with a null end and edges of a node to itself link nothing; a node that occurs in
    no other edge is not returned.

    Both directions of an edge are made from one row: ``edges`` is computed once, so it may
    return other edges for the same graph each time it runs.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = staged(edges.where("a <> b").select(F.explode(ways).alias("way")).select("way.a", "way.b").distinct(), "edges")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    for _ in range(MOST_ROUNDS):
        near = both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        upper = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = staged(lower.join(upper, "root").select("node", "old", F.least("root", "next").alias("root")), "roots")
        roots = new.select("node", "root")
        if new.where("root <> old").isEmpty():
            return roots
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
