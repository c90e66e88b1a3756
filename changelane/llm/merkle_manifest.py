"""Merkle manifest of a table: one digest for all rows, and for every row the path that proves it.

Rows are leaves of one tree per group (a language, a source); the roots of these trees are the leaves of a
last tree, whose root stands for the table. At every level each node is joined with its siblings by their
computed places, and the first of them emits the parent. So a level is one equijoin of keys that occur
once, however large a group is, and takes ``fanout`` times fewer rows than the level below.

A path lists, from the leaf up, what is hashed ``before`` and ``after`` the digest at hand. Whoever has a
row, its path and the root can check the row without any other row.

Defined results for odd input: a null value has a digest of its own, other than that of an empty text; a
null group is a group of its own and comes first; repeated rows are leaves of their own; rows without an id
come first; an empty table gives an empty manifest; further columns pass through unless they bear the name
of an output column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.llm.numbering import number_rows
from changelane.session import new_work_dir

PATH = "array<struct<before string, after string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_of(*values: Column) -> Column:
    """Digest of a row's values. Each goes with its length, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda so_far, step: digest(step["before"], so_far, step["after"]))


def siblings_text(path: Column) -> Column:
    """The digests on a path, joined from the leaf up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _level(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (tree, at, n, hash) with the digests of their siblings, ``before`` and ``after`` them."""
    slot = F.col("at") % fanout
    out, texts = nodes, {"before": [], "after": []}
    for offset in range(1, fanout):
        place = F.col("at").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("at") - slot + (slot + offset) % fanout
        other = nodes.select("tree", F.col("at").alias("_place"), F.col("hash").alias(f"_s{offset}"))
        out = out.withColumn("_place", place).join(other, ["tree", "_place"], "left").drop("_place")
        # The offset runs past the last slot where siblings before this one begin.
        wraps = slot + offset >= fanout
        texts["after"].append(F.when(~wraps, F.col(f"_s{offset}")))
        texts["before"].append(F.when(wraps, F.col(f"_s{offset}")))
    return out.select(*nodes.columns, *[F.concat_ws("", *t).alias(side) for side, t in texts.items()])


def _trees(leaves: DataFrame, most: int, fanout: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, at, n, hash), the leaves first. Each is written before
    the next one reads it. A tree ends at the level where it has one node."""
    spark, work, levels, nodes = leaves.sparkSession, new_work_dir(leaves.sparkSession, "merkle"), [], leaves
    while True:
        path = f"{work}/{len(levels)}"
        (_level(nodes, fanout) if most > 1 else nodes.select("*", F.lit("").alias("before"), F.lit("").alias("after"))
         ).write.parquet(path)
        levels.append(spark.read.parquet(path))
        if most <= 1:
            return levels
        most = -(-most // fanout)
        nodes = levels[-1].where((F.col("n") > 1) & (F.col("at") % fanout == 0)).select(
            "tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("n") / fanout).alias("n"),
            digest(F.col("hash"), F.col("after")).alias("hash"))


def _paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(tree, at, top, path) of every leaf. ``tops`` has the way on from each tree's root: (tree, top, path)."""
    down = None
    for level in reversed(levels):
        here = level.where("n = 1").select("tree", "at").join(tops, "tree")
        if down is not None:
            step = F.array(F.struct("before", "after"))
            inner = (level.where("n > 1").select("tree", "at", "before", "after", F.floor(F.col("at") / fanout).alias("_up"))
                     .join(down.withColumnRenamed("at", "_up"), ["tree", "_up"])
                     .select("tree", "at", "top", F.concat(step, "path").alias("path")))
            here = here.unionByName(inner)
        down = here
    return down


def build(rows: DataFrame, leaf: Column, group: str, order: Sequence[str], fanout: int = 2) -> DataFrame:
    """``rows`` with ``leaf``, ``subroot`` (the root of the group's tree), ``root`` and ``path``.

    The leaves of a group ascend by ``order``, groups ascend by their UTF-8 bytes. Only the root and the
    size of the largest group come to the driver.
    """
    made = ["leaf", "subroot", "root", "path", "tree", "at", "n"]
    kept = [F.col(c) for c in rows.columns if c.lower() not in made]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = number_rows(rows.select(*kept, leaf.alias("leaf"), name.alias("tree")), "tree", [*order, "leaf"])
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "merkle-leaves")
    placed.write.parquet(path)
    placed = spark.read.parquet(path)

    most = placed.agg(F.max("n")).first()[0] or 0
    levels = _trees(placed.select("tree", "at", "n", F.col("leaf").alias("hash")), most, fanout)
    roots = [level.where("n = 1").select("tree", F.col("hash").alias("top")) for level in levels]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)

    last = number_rows(roots[0].select(F.lit("").alias("all"), "tree", "top"), "all", ["tree"])
    groups = last.agg(F.max("n")).first()[0] or 0
    above = _trees(last.select(F.col("all").alias("tree"), "at", "n", F.col("top").alias("hash")), groups, fanout)
    root = above[-1].select("hash").first()
    end = spark.range(1).select(F.lit("").alias("tree"), F.lit("").alias("top"), F.array().cast(PATH).alias("path"))
    path = new_work_dir(spark, "merkle-tops")
    last.select("tree", "top", "at").join(_paths(above, end, fanout).select("at", "path"), "at").drop("at").write.parquet(path)
    tops = spark.read.parquet(path)

    return (placed.join(_paths(levels, tops, fanout), ["tree", "at"]).withColumnRenamed("top", "subroot")
            .withColumn("root", F.lit(root and root[0])).drop("tree", "at", "n"))
