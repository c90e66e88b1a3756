"""Removal of long byte strings that occur more than once in a corpus, with suffix arrays.

Wanted are all bytes covered by a string of ``length`` bytes that also starts anywhere else.

1. Anchors. Of each such string the run of 48 bytes with the smallest hash is its anchor. Equal strings
   have equal anchors, and neighbouring strings mostly share one, so anchors are few; those that occur
   once in the corpus rule out all strings around them. Only the rest is looked at further.
2. Shards. Documents with the same first anchor lie together. Shards of bounded size get a suffix array
   by Larsson-Sadakane refinement: suffixes are sorted by their first 8 bytes, and groups that are still
   equal are refined by the rank of what follows, doubling the compared length. Groups that agree in
   ``length`` bytes are repeated strings.
3. Merging. An anchor that also occurs outside its shard leaves its strings open. Each shard gives one
   fingerprint for each distinct open string; these are merged by value, and binary search finds those
   that other shards have too.
4. The strings found are joined to spans and cut out.

Defined results for odd input: null and empty texts, and those under ``length`` bytes, lose nothing;
equal texts of at least that size all lose everything; repeated rows count as texts of their own; an
empty table gives an empty result; further columns are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.llm.prefilter import likely
from changelane.session import new_work_dir

GRAM = 48
PRINTS_PER_BUCKET = 500_000
# Hashes that are made at a time, and rows that a task has as Python objects: they bound its memory.
BLOCK = 1 << 16
ROWS_AT_ONCE = 500
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2^64; kept and grown as texts need them."""
    have = _POWERS.get(base, np.ones(1, np.uint64))
    if len(have) < n:
        size = 1 << (n - 1).bit_length()
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes."""
    hashes = np.empty(len(data) - size + 1, np.uint64)
    for at in range(0, len(hashes), BLOCK):
        part = data[at:at + BLOCK + size - 1]
        n = len(part)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n), out=sums[1:])
        out = (sums[size:] - sums[:-size]) * _powers(INVERSE, n - size + 1)
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes[at:at + BLOCK] = out ^ (out >> np.uint64(32))
    return hashes


def sliding(values: np.ndarray, size: int, best: np.ufunc, fill: int) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours, from running values of blocks of that size."""
    n = len(values)
    blocks = np.full((-(-n // size), size), fill, values.dtype)
    blocks.reshape(-1)[:n] = values
    ahead = best.accumulate(blocks, axis=1).reshape(-1)
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return best(back[:n - size + 1], ahead[size - 1:n])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first start, last start, places) for each run of strings with one anchor. ``places``
    counts where the anchor occurs as one, on the first of its runs, so that sums count each place once."""
    hashes = rolling(data, GRAM)
    width = length - GRAM + 1
    least = sliding(hashes, width, np.minimum, 2 ** 64 - 1)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = hashes[sliding(padded, width, np.maximum, 0) == hashes]
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    values, at, places = least[first], *np.unique(chosen, return_counts=True)
    _, once = np.unique(values, return_index=True)
    count = np.zeros(len(values), np.int64)
    count[once] = places[np.searchsorted(at, values[once])]
    return values, first, last, count


def refined(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A rank for each of ``starts``, equal for those whose next ``length`` bytes are equal.

    ``data`` goes on for at least ``length`` bytes after each start.
    """
    # Places and ranks take 4 bytes each, as a shard is far smaller than 4 GB.
    n = len(data)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key <<= np.uint64(8)
        key[:n - k] |= data[k:]
    order = np.argsort(key, kind="stable").astype(np.uint32)
    rank = np.zeros(n, np.uint32)
    slots, size = np.arange(n, dtype=np.uint32), 8
    key = key[order]
    while True:
        head = np.concatenate([[True], key[1:] != key[:-1]])
        group = slots[np.maximum.accumulate(np.where(head, np.arange(len(head), dtype=np.uint32), np.uint32(0)))]
        rank[order] = group  # a group is named by its first slot in the suffix array
        open_ = ~(head & np.append(head[1:], True))
        slots, order = slots[open_], order[open_]
        if size == length or not len(order):
            return rank[starts]
        step = min(size, length - size)
        key = rank[order].astype(np.uint64)
        key <<= np.uint64(32)
        key |= rank[np.minimum(order + np.uint32(step), np.uint32(n - 1))]
        sorted_ = np.argsort(key, kind="stable")
        order, key, size = order[sorted_], key[sorted_], size + step


def spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring ``starts`` (sorted)."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.concatenate([[0], cut + 1])], starts[np.append(cut, len(starts) - 1)]


class Shard:
    """Strings of some documents: pieces of text with the starts that their anchors leave in question."""

    def __init__(self, length: int):
        self.length, self.size = length, 0
        self.pieces: list[tuple] = []  # row, place in the text, bytes, anchors of the starts

    def add(self, row: int, text: bytes, runs: list[dict]) -> None:
        """``runs``: the document's anchors that occur more than once, as (anchor, first, last, places, total)."""
        runs = sorted(runs, key=lambda r: r["first"])
        k = 0
        while k < len(runs):
            end = k + 1
            while end < len(runs) and runs[end]["first"] == runs[end - 1]["last"] + 1:
                end += 1
            low, high = runs[k]["first"], runs[end - 1]["last"]
            self.pieces.append((row, low, text[low:high + self.length], runs[k:end]))
            self.size += high + self.length - low
            k = end

    def solve(self) -> Iterator[tuple[int, int, int, list[int] | None]]:
        """(row, first, last, None) for runs of repeated strings, and (row, first, last, fingerprints) for
        runs of strings that other shards may have. Each distinct string is given once."""
        data = np.frombuffer(b"".join(p[2] for p in self.pieces), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(p[2]) for p in self.pieces])])
        runs = [(offset + r["first"] - low, offset + r["last"] - low, r["anchor"], r["places"], r["total"], row, low - offset)
                for offset, (row, low, _, own) in zip(offsets, self.pieces, strict=False) for r in own]
        first, last, anchor, places, total, row, shift = (np.array(c, np.int64) for c in zip(*runs, strict=True))
        size = last - first + 1
        run = np.repeat(np.arange(len(size), dtype=np.uint32), size)
        starts = np.arange(size.sum()) + (first - np.cumsum(size) + size)[run]
        rank = refined(data, starts, self.length)
        again = np.bincount(rank)[rank] > 1
        yield from self._runs(starts[again], run[again], row, shift, None)
        # An anchor with all its places here cannot lead to strings elsewhere.
        _, name = np.unique(anchor, return_inverse=True)
        elsewhere = np.bincount(name, places)[name] < total
        places_of = np.arange(len(rank), dtype=np.uint32)
        earliest = np.empty(len(data), np.uint32)
        earliest[rank[::-1]] = places_of[::-1]
        one = np.flatnonzero(earliest[rank] == places_of)
        one = one[elsewhere[run[one]]]
        yield from self._runs(starts[one], run[one], row, shift, rolling(data, self.length))

    def _runs(self, starts, run, row, shift, prints) -> Iterator[tuple]:
        if not len(starts):
            return
        cut = np.flatnonzero((np.diff(starts) > 1) | (np.diff(row[run]) != 0) | (np.diff(shift[run]) != 0))
        for a, b in zip(np.concatenate([[0], cut + 1]), np.append(cut, len(starts) - 1), strict=True):
            low, high = starts[a], starts[b]
            by = shift[run[a]]
            yield (int(row[run[a]]), int(low + by), int(high + by),
                   None if prints is None else prints[low:high + 1].view(np.int64))


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``ROWS_AT_ONCE`` at most."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _row_key(text: str):
    return F.xxhash64(text)


def repeated_spans(docs: DataFrame, text: str, length: int, shard_bytes: int, work: str) -> DataFrame:
    """(row, first, last): runs of starts of repeated strings; ``row`` is a hash of the text.

    Equal texts repeat as a whole. For all others one of them stands for the rest, so that places count once.
    """
    spark = docs.sparkSession
    runs_type = "array<struct<anchor:long,first:long,last:long,places:long>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            made = []
            for t in batch.column(1).to_pylist():
                found = anchors(np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8), length)
                made.append([dict(zip(("anchor", "first", "last", "places"), r, strict=True)) for r in
                             zip(found[0].view(np.int64).tolist(), *[c.tolist() for c in found[1:]], strict=True)])
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("anchor", "first", "last", "places")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, kind)], names=["row", "runs"])

    rows = docs.where(F.octet_length(text) >= length).select(_row_key(text).alias("row"), text)
    rows.mapInArrow(find, f"row long, runs {runs_type}").dropDuplicates(["row"]).write.parquet(f"{work}/anchors")
    runs = spark.read.parquet(f"{work}/anchors").select("row", F.inline("runs"))
    often = runs.groupBy("anchor").agg(F.sum("places").alias("total")).where("total > 1")
    kept = runs.join(often, "anchor").groupBy("row").agg(
        F.collect_list(F.struct("anchor", "first", "last", "places", "total")).alias("runs"),
        F.min("anchor").alias("shard"))
    kept.write.parquet(f"{work}/questions")
    kept = spark.read.parquet(f"{work}/questions")
    # Large groups of documents are dealt over several tasks.
    groups = kept.groupBy("shard").agg((F.count(F.lit(1)) / 1000).cast("int").alias("more")).where("more > 0")
    kept = kept.join(groups, "shard", "left").withColumn(
        "deal", F.when(F.col("more") > 0, F.pmod("row", F.col("more") + 1)).otherwise(0)).drop("more")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(shard: Shard) -> pa.RecordBatch:
            found = list(shard.solve()) if shard.pieces else []
            columns = list(zip(*found, strict=True)) or [[], [], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())),
                                                strict=True)], names=["row", "first", "last", "prints"])

        shard = Shard(length)
        for batch in batches:
            for k in range(batch.num_rows):
                row, own, body = (batch.column(n)[k].as_py() for n in ("row", "runs", text))
                shard.add(row, body.encode("utf-8", "surrogatepass"), own)
                if shard.size >= shard_bytes:
                    yield solved(shard)
                    shard = Shard(length)
        yield solved(shard)

    one_each = likely(rows, kept, "row").groupBy("row").agg(F.first(text).alias(text))
    pieces = one_each.join(kept, "row").repartition("shard", "deal").sortWithinPartitions("shard")
    pieces.select("row", "runs", text).mapInArrow(
        solve, "row long, first long, last long, prints array<long>").write.parquet(f"{work}/shards")
    found = spark.read.parquet(f"{work}/shards")
    copies = (rows.select("row", (F.octet_length(text) - length).cast("long").alias("last")).groupBy("row")
              .agg(F.count(F.lit(1)).alias("n"), F.first("last").alias("last")).where("n > 1").select("row", F.lit(0).cast("long").alias("first"), "last"))
    return found.where(F.col("prints").isNull()).select("row", "first", "last").union(merged(found)).union(copies)


def merged(found: DataFrame) -> DataFrame:
    """(row, first, last) of open strings that more than one shard has.

    Fingerprints are dealt over buckets by value. In each, binary search in the sorted bucket gives the
    number of shards that have a fingerprint, as every shard names a string once.
    """
    def search(group: pa.Table) -> pa.Table:
        prints = group.column("print").to_numpy()
        ordered = np.sort(prints)
        twice = np.searchsorted(ordered, prints, "right") - np.searchsorted(ordered, prints, "left") > 1
        return group.select(["row", "first"]).filter(pa.array(twice))

    total = found.agg(F.sum(F.size("prints"))).first()[0] or 0
    buckets = 1 + max(total, 0) // PRINTS_PER_BUCKET
    opened = found.where(F.col("prints").isNotNull()).select(
        "row", F.col("first").alias("low"), F.posexplode("prints").alias("k", "print"))
    return (opened.select("row", (F.col("low") + F.col("k")).alias("first"), "print",
                          F.pmod("print", F.lit(buckets)).alias("bucket"))
            .groupBy("bucket").applyInArrow(search, "row long, first long")
            .select("row", "first", F.col("first").alias("last")))


def cut(text: str | None, found: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """What is left of ``text``, the number of bytes removed, and that of the removed runs."""
    data = (text or "").encode("utf-8", "surrogatepass")
    left, end, removed, runs = [], 0, 0, 0
    for low, high in sorted((s["first"], s["last"] + length) for s in found or []):
        if low > end or not runs:
            left.append(data[end:low])
            runs += 1
        removed += max(0, high - max(low, end))
        end = max(end, high)
    return b"".join([*left, data[end:]]), removed, runs


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400,
                   shard_bytes: int = 2_000_000) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the bytes that are left. ``text`` has them
    as text, without characters that lost some of their bytes."""
    work = new_work_dir(docs.sparkSession, "suffixes")
    found = repeated_spans(docs, text, length, shard_bytes, work).groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("found"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = batch.column(text).to_pylist()
            made = [cut(t, f, length) for t, f in zip(texts, batch.column("found").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(m[0]) + m[1] for m in made], pa.int64()),
                 pa.array([m[1] for m in made], pa.int64()), pa.array([m[2] for m in made], pa.int64()),
                 pa.array([hashlib.sha256(m[0]).hexdigest() for m in made]), pa.array([m[0] for m in made], pa.binary()),
                 pa.array([m[0].decode("utf-8", "ignore") for m in made], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "text"])

    return docs.select("doc_id", text, _row_key(text).alias("row")).join(found, "row", "left").select(
        "doc_id", text, "found").mapInArrow(
        apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, text string")
