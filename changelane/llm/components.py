"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """(node, root): the smallest node of the component of every node in ``edges`` (a, b).

    Each round every node hands its smallest neighbour to its larger neighbours, then to its smaller
    ones, until the edges are stars around the smallest nodes; the number of rounds grows with the
    logarithm of the longest path. Every round is written under ``work``, so a lost executor costs no
    more than the round, and minima are combined before the shuffle.
    """
    spark = edges.sparkSession
    least, most = F.least("a", "b").alias("node"), F.greatest("a", "b").alias("other")
    now, before, step = edges.where("a != b").select(most.alias("a"), least.alias("b")).distinct(), None, 0
    while True:
        path = f"{work}/round-{step}"
        now.write.parquet(path)
        now = spark.read.parquet(path)
        mark = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", F.col("b").alias("b2")).distinct())
        before, step = mark, step + 1
        both = now.union(now.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        # a > b holds in every row now.
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = small.where("a != b").union(down).distinct()
