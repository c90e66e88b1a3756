"""Sharding by a weighted hash tree: region, rack, shard.

Every row walks down from the root. At each level every child draws ``-ln(u) / weight`` from a
hash of the row's key and the child's name, and the smallest draw wins, so a child gets rows in
proportion to its weight. A draw depends on nothing but key, name and weight: changing one weight
moves rows only into or out of that child's subtree, and a shard added as a region of its own takes
rows from others and moves none between them.

Only DataFrame functions are used; the tree is small configuration compiled into expressions.

Defined results for odd input: a null key is a key like any other; rows with equal keys share a
shard and get slots of their own; an empty table gives an empty result; further columns pass
through unless they bear the name of an output column or are called ``_part``, ``_k`` or ``_start``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A subtree; a leaf has a shard number. The weight of an inner node is its children's sum."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> Node:
    """``shards`` equal leaves dealt over ``regions`` with ``racks`` each."""
    made = []
    for g in range(regions):
        rack_nodes = []
        for r in range(racks):
            leaves = tuple(Node(f"shard{s}", shard=s) for s in range(shards)
                           if s % (regions * racks) == g * racks + r)
            if leaves:
                rack_nodes.append(Node(f"region{g}/rack{r}", leaves))
        if rack_nodes:
            made.append(Node(f"region{g}", tuple(rack_nodes)))
    return Node("root", tuple(made))


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """``tree`` with one more shard in a new region, which takes rows only into itself."""
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    rack = Node(f"region-of-{shard}/rack0", (leaf,))
    return Node(tree.name, (*tree.children, Node(f"region-of-{shard}", (rack,))))


def _draw(key: Column, node: Node) -> Column:
    """-ln(u) / weight, with u in (0, 1) from 52 bits of the hash of key and name."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 12).cast("double")
    return -F.log((bits + 0.5) / float(2 ** 52)) / node.weight


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` reaches; one nested expression, evaluated only along its path."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])
    least = F.least(*[F.struct(_draw(key, c).alias("d"), F.lit(k).alias("k"))
                      for k, c in enumerate(tree.children)])["k"]
    out = shard_of(key, tree.children[-1])
    for k, child in list(enumerate(tree.children))[-2::-1]:
        out = F.when(least == k, shard_of(key, child)).otherwise(out)
    return out


def assign(rows: DataFrame, key: str, tree: Node, grown: Node | None = None) -> DataFrame:
    """``rows`` with ``shard``, and ``grown_shard`` under the grown tree if one is given."""
    out = rows.withColumn("shard", shard_of(F.col(key), tree).cast("int"))
    return out.withColumn("grown_shard", shard_of(F.col(key), grown).cast("int")) if grown else out


def number_slots(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... within each shard.

    A shard is cut by key hash into ``parts`` pieces that are numbered in parallel; a piece starts
    where the pieces before it end. Their sizes are one row for each shard and piece.
    """
    cut = rows.drop("_k", "_start").withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (cut.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
             .select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_part").orderBy(key)
    return (cut.withColumn("_k", F.row_number().over(inside)).join(sizes, ["shard", "_part"])
            .withColumn("slot", (F.col("_start") + F.col("_k") - 1).cast("long"))
            .drop("_part", "_k", "_start"))
