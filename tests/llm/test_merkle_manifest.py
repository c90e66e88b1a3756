"""The manifest against a tree built row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from changelane.llm import merkle_manifest

SCHEMA = "doc_id long, lang string, text string, path int, at int"  # two columns that clash with inner names


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and every node's path to it."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, place, strict=True):
            first = at - at % fanout
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
        place = [at // fanout for at in place]
        nodes = [sha("".join(nodes[k:k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0], paths


def brute(rows: list[tuple], fanout: int) -> list[tuple]:
    def by_id(r):
        return (r[0] is not None, r[0] or 0, leaf(r))

    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf(r) for r in sorted((r for r in rows if r[1] == g), key=by_id)], fanout) for g in groups]
    root, above = climb([t[0] for t in trees], fanout)
    out = []
    for g, (top, paths), way in zip(groups, trees, above, strict=True):
        for r, path in zip(sorted((r for r in rows if r[1] == g), key=by_id), paths, strict=True):
            out.append((r[0], leaf(r), top, root, path + way))
    return sorted(out, key=str)


ROWS = [(k, ("de", "en", None, "", "é")[k % 7 % 5], None if k % 9 == 4 else "t" * (k % 5), 1, 2) for k in range(45)]
ODD = [(3, "en", "t", 1, 2)] * 3 + [(None, "en", None, 1, 2), (None, None, "", 1, 2)]


@pytest.mark.parametrize(("rows", "fanout"), [(ROWS + ODD, 2), (ROWS + ODD, 3), (ROWS[:1], 2), (ROWS[:2], 4)])
def test_equals_a_tree_built_row_by_row(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    made = merkle_manifest.build(docs, merkle_manifest.leaf_of(*map(F.col, ("doc_id", "lang", "text"))), "lang", ["doc_id"], fanout)
    found = made.withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found), key=str) == brute(rows, fanout)
    assert all(r.folded == r.root for r in found)


def test_a_changed_row_does_not_verify(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    row = merkle_manifest.build(docs, merkle_manifest.leaf_of(F.col("text")), "lang", ["doc_id"])
    other = merkle_manifest.fold(merkle_manifest.leaf_of(F.concat(F.col("text"), F.lit("."))), F.col("path"))
    assert row.where(F.col("text").isNotNull() & (other == F.col("root"))).isEmpty()


def test_empty_table(spark):
    made = merkle_manifest.build(spark.createDataFrame([], SCHEMA), merkle_manifest.leaf_of(F.col("text")), "lang", ["doc_id"])
    assert made.collect() == [] and {"leaf", "subroot", "root", "path"} <= set(made.columns)
