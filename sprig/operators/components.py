"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprig.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node's smallest reachable node: ``node``, ``root``.

    ``edges`` has ``a`` and ``b``; direction, repeats and order do not matter. Every
    round hangs each node's larger neighbours below its smallest one, then its smaller
    neighbours, until nothing changes; the number of rounds grows with the logarithm of
    the longest path. Rounds are joins and aggregates over the edges, stored between
    rounds, so no component has to fit into one task.
    """
    def least(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(lowest.select("a", F.least("a", "least").alias("least")), "a")

    def outcome(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    loops = F.col("a") != F.col("b")
    pairs = stored(edges.select("a", "b").where(loops).distinct(), "edges")
    state = outcome(pairs)
    while state[0]:
        both = pairs.union(pairs.select("b", "a"))
        larger = least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(loops)
        hung = least(down)
        smaller = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(hung.select("a", "least"))
        pairs = stored(smaller.where(loops).distinct(), "edges")
        before, state = state, outcome(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(pairs.select(F.col("b"), F.col("b"))).distinct()
