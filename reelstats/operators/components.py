"""Connected components of an edge list, with few rounds however long the chains.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): the first links every larger neighbour
of a node to the node's least neighbour, the second does the same for the
smaller ones. Paths shorten in each round, so the number of rounds grows with
the logarithm of the longest chain. A node with very many neighbours is one
join key, which adaptive execution splits; its minimum is combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per node that has an edge to another node: ``node`` and ``component``, its component's least node.

    ``edges`` holds undirected links in columns ``a`` and ``b`` of one
    orderable type. Links with a null end or from a node to itself are left
    out; nodes without other links don't appear. An empty edge list gives an
    empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def settled(links: DataFrame) -> tuple[DataFrame, tuple]:
        links = links.where("a != b").distinct().checkpoint(eager=True)
        mark = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        return links, tuple(mark)

    current, mark = settled(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL"))
    while mark[0]:
        current, after = settled(_small_star(_large_star(current)))
        if after == mark:
            break
        mark = after
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionAll(roots)
