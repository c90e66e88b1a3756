"""Sketches against whole sets of shingles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from changelane.llm import shingle_sketch as sk

WORDS = [a + b for a in "bdfgklmnprst" for b in ("an", "ero", "ix", "ul")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = (text or "").lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def figures(spark, pairs: list[tuple]) -> list:
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    both = rows.select("id", "a", "b", sk.sketch(F.col("a")).alias("x"), sk.sketch(F.col("b")).alias("y"))
    x, y = F.col("x"), F.col("y")
    return both.select("*", sk.resemblance(x, y).alias("alike"), sk.containment(x, y).alias("inside"),
                       sk.shingle_count(x).alias("count"), sk.fingerprint(x).alias("print")).orderBy("id").collect()


def test_small_sets_are_exact(spark):
    long = prose(1, 90)
    pairs = [(long, long[:200]), (long[:100], prose(2, 60)), ("one two", "ONE \n two"), ("one two", "two one"),
             (long, long + " " + long), ("a b c d e f", "b c d e f a")]
    for r in figures(spark, pairs):
        a, b = shingles(r.a), shingles(r.b)
        assert (r.alike, r.inside, r["count"]) == (len(a & b) / len(a | b), len(a & b) / len(a), len(a))


def test_odd_texts(spark):
    rows = figures(spark, [(None, ""), (" \n", None), ("", "word"), ("word", None), (None, None)])
    assert [(r.alike, r.inside, r["count"], r.print == "") for r in rows] == [
        (1, 1, 0, True), (1, 1, 0, True), (0, 1, 0, True), (0, 0, 1, False), (1, 1, 0, True)]


def test_large_sets_are_estimated(spark):
    common = prose(3, 6000)
    pairs = [(common + " " + prose(s, 2000), common[:s * 4000] + " " + prose(s + 50, 3000)) for s in range(1, 9)]
    pairs.append((prose(99, 200_000), common))
    for r in figures(spark, pairs):
        a, b = shingles(r.a), shingles(r.b)
        assert abs(r.alike - len(a & b) / len(a | b)) < 0.15 and abs(r.inside - len(a & b) / len(a)) < 0.2
        assert abs(r["count"] / len(a) - 1) < 0.35 and len(r.x) == sk.K == len(r.print) / 16


def test_merged_parts_are_the_sketch_of_the_whole(spark):
    parts = [(k % 3, prose(k % 40, 30 + k)) for k in range(200)] + [(5, None), (5, "")]
    rows = spark.createDataFrame(parts, "source int, text string").select("source", sk.sketch(F.col("text")).alias("s"))
    merged = {r.source: r.s for r in sk.merge_groups(rows, ["source"], "s").collect()}
    for source in range(3):
        every = sorted({h for r in rows.where(F.col("source") == source).collect() for h in r.s})
        assert merged[source] == every[:sk.K]
    assert set(merged) == {0, 1, 2}
    two = rows.limit(2).agg(F.min("s").alias("a"), F.max("s").alias("b")).select("a", "b", sk.merge(F.col("a"), F.col("b")).alias("m")).first()
    assert two.m == sorted(set(two.a) | set(two.b))[:sk.K]
