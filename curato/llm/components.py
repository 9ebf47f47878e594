"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, root) for every vertex of `edges` (a, b): root is the component's smallest vertex.

    Vertices form trees that point to smaller ones. In each round a vertex looks up the least
    grandparent among its neighbours and hangs itself and its parent there, so whole trees
    merge at once: a chain of 1,000 takes about 12 rounds, one of 100,000 about 18. Every
    round is written, and the driver only learns whether any grandparent changed.
    """
    both = edges.select(F.col("a").alias("v"), F.col("b").alias("w")).union(edges.select("b", "a"))
    both = staged(both.where("v != w").distinct(), "edges")
    least = F.least("v", F.min("w"))
    trees = staged(both.groupBy("v").agg(least.alias("parent"), least.alias("grand")), "trees")
    while True:
        near = both.join(trees.select(F.col("v").alias("w"), "grand"), "w").groupBy("v").agg(F.min("grand").alias("near"))
        own = F.struct("v", F.least("parent", "grand", "near").alias("parent"), F.col("grand").alias("old"))
        above = F.struct(F.col("parent").alias("v"), F.col("near").alias("parent"), F.nullif("grand", "grand").alias("old"))
        hung = trees.join(near, "v").select(F.inline(F.array(own, above)))
        # Written before it is joined with itself, so that Spark can split the children of a large tree.
        parents = staged(hung.groupBy("v").agg(F.min("parent").alias("parent"), F.max("old").alias("old")), "parents")
        up = parents.select(F.col("v").alias("parent"), F.col("parent").alias("grand"))
        trees = staged(parents.join(up, "parent").select("v", "parent", "grand", (F.col("grand") != F.col("old")).alias("moved")), "trees")
        if trees.where("moved").isEmpty():
            return trees.select("v", F.col("grand").alias("root"))
