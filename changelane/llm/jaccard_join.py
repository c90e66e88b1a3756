"""Similarity join of documents by the Jaccard coefficient of their word shingles.

Two sets with at least the wanted similarity differ in at most ``d`` elements, where ``d`` follows from
their sizes. Sizes fall into bands; within a band the hash range is cut into more than ``d`` parts, so that
some part must be equal in both sets. Sets that share an equal part form a cluster of candidates, which is the only
place where sets meet. A cluster is cut into tiles of bounded size. In a tile each set is held against the
others: hashed bitmaps bound the overlap from above by counting bits, and what passes is intersected
exactly as sorted arrays. Sets linked to what was already read are not compared again, so a group of
copies costs one comparison for each member. The links give the classes.

Nothing is sampled or capped: every link between different sets joins their classes. For similarities
under 90 percent, drawn keys take the place of the parts (see ``keys_of``).

Defined results for odd input: null texts and texts without words have an empty set and are linked with
nothing, with themselves as class; texts of fewer words than a shingle are one shingle; equal texts and
repeated rows share a class; an empty table gives an empty result; further columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changelane.llm.components import connected_components
from changelane.llm.prefilter import likely
from changelane.session import new_work_dir

ODD = np.uint64(0x9E3779B97F4A7C15)
BAND = 1.25  # sizes of a band differ by at most this factor


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; A-Z count as a-z, and words end at ASCII white space."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    out = np.full(len(parts) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * ODD + codes[k:k + len(out)]
    return np.unique(mixed(out))


def band_of(size: int) -> int:
    return int(np.log(size) / np.log(BAND) + 1e-9)


def most_different(band: int, percent: int) -> int:
    """How many elements two sets of this band, or of this and the one below, can differ in at most."""
    largest = int(BAND ** (band + 1) + 1)
    return 2 * largest * (100 - percent) // (100 + percent)


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys for the parts of the set, in the scheme of its own band and in those of larger partners.

    Parts with one element or none are thin: unrelated sets have equal ones by chance. With ``spare`` parts
    more than needed, similar sets have ``spare + 1`` equal parts at least. One of these is not thin unless both
    sets have more than ``spare`` thin parts, and only such sets get keys for them: where parts are few, one for
    each combination of up to three.
    """
    keys = [np.zeros(0, np.uint64)]
    for band in range(band_of(len(found)), band_of(max(1, len(found) * 100 // percent)) + 1):
        differ = most_different(band, percent)
        spare = min(differ, 2) + differ // 16
        parts = differ + 1 + spare
        place = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(found ^ ODD), dtype=np.uint64)])
        ends = np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64))
        salt = np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)
        own, thin = mixed(np.diff(sums[ends]) ^ mixed(salt * ODD)), np.diff(ends) < 2
        keys.append(own[~thin])
        if thin.sum() > spare:
            together = min(spare + 1, 3) if parts <= 24 else 1
            keys.append(mixed(np.array(list(combinations(own[thin], together)), np.uint64).sum(1, dtype=np.uint64)))
    return np.concatenate(keys)


DRAWS = mixed(np.arange(1, 129, dtype=np.uint64) * ODD)


def drawn_keys(found: np.ndarray) -> np.ndarray:
    """32 keys of four minima each under different hash orders."""
    least = np.array([mixed(found ^ salt).min() for salt in DRAWS]).reshape(32, 4)
    return mixed(least @ DRAWS[:4] + np.arange(32, dtype=np.uint64))


def keys_of(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which similar sets share at least one.

    From 90 percent on the parts of a set are large enough to tell sets apart, and sharing one is
    certain. Below, parts of one or two shingles would tie together all documents with a common
    passage; drawn keys do not, and miss a pair at 80 percent less than once in ten million.
    """
    return part_keys(found, percent) if percent >= 90 else drawn_keys(found)


def shingle_sets(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the whole set (null if empty), and the keys of its parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column(text).to_pylist()]
            sums = np.array([np.bitwise_xor.reduce(mixed(s + ODD)) for s in sets], np.uint64)
            prints = mixed(sums + np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)
            keys = [keys_of(s, percent).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.int64(), mask=np.array([not len(s) for s in sets])),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "print", "keys"])

    return docs.select("doc_id", text).mapInArrow(
        run, "doc_id long, n_shingles long, print long, keys array<long>")


def tile_links(prints: np.ndarray, sets: list[np.ndarray], side: np.ndarray | None, percent: int) -> list[tuple]:
    """Links (a, b) that connect whatever is similar in a tile; with ``side``, only across the sides."""
    size = np.array([len(s) for s in sets])
    bits = 1 << max(8, int(size.max()).bit_length())
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for k, s in enumerate(sets):
        flags = np.zeros(bits, np.uint8)
        flags[(s & np.uint64(bits - 1)).astype(np.int64)] = 1
        maps[k] = np.packbits(flags).view(np.uint64)
    waiting, links = np.ones(len(sets), bool), []
    for first in np.argsort(prints):
        if not waiting[first]:
            continue
        waiting[first], front = False, [first]
        while front:
            a = front.pop()
            rest = np.flatnonzero(waiting if side is None else waiting & (side != side[a]))
            # A bit that only one map has stands for an element that only its set has.
            over = np.minimum(size[a] - np.bitwise_count(maps[a] & ~maps[rest]).sum(1, dtype=np.int64),
                              size[rest] - np.bitwise_count(maps[rest] & ~maps[a]).sum(1, dtype=np.int64))
            rest = rest[100 * over >= percent * (size[a] + size[rest] - over)]
            if not len(rest):
                continue
            for part in np.array_split(rest, -(-len(rest) // 1000)):
                joined = np.concatenate([sets[b] for b in part])
                at = np.minimum(np.searchsorted(sets[a], joined), size[a] - 1)
                starts = np.concatenate([[0], np.cumsum(size[part])[:-1]])
                both = np.add.reduceat((sets[a][at] == joined).astype(np.int64), starts)
                linked = part[100 * both >= percent * (size[a] + size[part] - both)]
                waiting[linked] = False
                front.extend(linked)
                links.extend((int(prints[a]), int(prints[b])) for b in linked)
    return links


def similarity_classes(docs: DataFrame, text: str = "text", words: int = 3, percent: int = 90,
                       tile: int = 4096) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to.

    Documents are linked if their sets share at least ``percent`` hundredths of their union. A tile holds
    at most about twice ``tile`` sets.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "jaccard")
    shingle_sets(docs, text, words, percent).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    known = sets.where(F.col("print").isNotNull())
    rows = known.select("print", F.explode("keys").alias("key"))
    # Equal sets count once here, as the least and the greatest fingerprint of a key are then the same.
    shared = (rows.groupBy("key").agg(F.min("print").alias("a"), F.max("print").alias("z"))
              .where("a != z").select("key", "a"))
    candidates = rows.join(shared, "key").select("a", F.col("print").alias("b")).where("a != b").distinct()
    clusters = connected_components(candidates, f"{work}/clusters")

    first = known.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    members = clusters.select(F.col("node").alias("print"), "root").join(first, "print")
    members.write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")
    blocks = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "root").select("root", "print", "doc_id", "blocks", mine.alias("block"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, words).tobytes() for t in batch.column(text).to_pylist()]
            kept = ["root", "print", "blocks", "block"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(found, pa.binary())],
                                             names=[*kept, "content"])

    full = likely(docs.select("doc_id", text), members, "doc_id").join(placed, "doc_id").select("root", "print", "blocks", "block", text).mapInArrow(
        read, "root long, print long, blocks int, block int, content binary")
    tiles = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "print", "content")

    def compare(group: pa.Table) -> pa.Table:
        prints = group.column("print").to_numpy()
        content = [np.frombuffer(c, np.uint64) for c in group.column("content").to_pylist()]
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        links = tile_links(prints, content, None if i == j else group.column("block").to_numpy(), percent)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    links = tiles.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")
    classes = connected_components(links, f"{work}/classes")
    # The smallest document of each class, from the smallest of each set.
    named = classes.select(F.col("node").alias("print"), "root").join(first, "print")
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = first.join(classes.select(F.col("node").alias("print")), "print", "left_anti")
    names = named.join(least, "root").select("print", "component_id").union(alone.select("print", "doc_id"))
    return sets.select("doc_id", "n_shingles", "print").join(names, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
