"""Benchmark passages found in documents by q-gram filtering and banded alignment.

A passage that occurs with at most ``e`` edits shares at least ``n - q + 1 - q * e`` of its character
q-grams with the document, all of them within ``e + 1`` neighbouring diagonals (document position minus
passage position). Shared q-grams are counted in diagonal bands that overlap by half, so that one band
holds them all; only bands that reach the bound are aligned. Both sides are compared in lower case with
everything but letters and digits read as single spaces.

The passages are sent to the executors in blocks of bounded size; every document is held against every
block. Defined results for odd input: null or empty texts and passages match nothing, nor do passages of
fewer than ``q`` characters; repeated documents or passages give repeated matches; empty tables give an
empty result; further columns of either table are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ODD = np.uint64(0x9E3779B97F4A7C15)
_WORDS: list[np.ndarray] = []


def _is_word() -> np.ndarray:
    """Whether each character code is a letter or digit."""
    if not _WORDS:
        _WORDS.append(np.frombuffer(bytes(chr(c).isalnum() for c in range(0x110000)), bool))
    return _WORDS[0]


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Character codes in the compared form, and the place of each in ``text``."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower()[0] for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    word = _is_word()[codes]
    keep = word.copy()
    keep[1:] |= word[:-1]  # the first character after a word stands for all that follow
    at = np.flatnonzero(keep)
    return np.where(word[at], codes[at], np.uint32(32)), at


def qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of each run of ``q`` characters."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(q):
        out = out * ODD + codes[k:k + n]
    return out ^ (out >> np.uint64(29))


def _text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le", "surrogatepass")


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best occurrence of ``passage`` in ``region``, or None over ``budget``.

    The region is a band: the passage starts at one of its first ``len(region) - len(passage)`` places.
    """
    width = len(region) - len(passage) + budget + 1
    if width <= 0:
        return None
    exact = _text(region).find(_text(passage))
    if exact >= 0:
        return 0, exact, exact + len(passage)
    # Cell k of row i stands for region place i + k - budget; starts ride along in the low bits.
    place = np.arange(width) - budget
    step = np.arange(width, dtype=np.int64) << 32
    row = np.where(place >= 0, np.maximum(place, 0), np.int64(1) << 50)
    one, far = np.int64(1) << 32, np.int64(1) << 50
    for i, c in enumerate(passage):
        at = place + i
        inside = (at >= 0) & (at < len(region))
        hit = np.zeros(width, bool)
        hit[inside] = region[at[inside]] == c
        best = np.minimum(row + np.where(hit, 0, one), np.append(row[1:], far) + one)
        best[(at < -1) | (at >= len(region))] = far
        row = np.minimum.accumulate(best - step) + step
    k = int(np.argmin(row >> 32))
    edits, start = int(row[k] >> 32), int(row[k] & 0xFFFFFFFF)
    return (edits, start, min(len(region), len(passage) + k - budget)) if edits <= budget else None


class Passages:
    """Passages of one block and an index of their q-grams."""

    def __init__(self, rows: list[tuple], q: int, share: float):
        self.q, self.items, codes = q, [], []
        for item, text in rows:
            code = normalised(text or "")[0]
            code = code[:-1] if len(code) and code[-1] == 32 else code
            if len(code) >= q:
                grams = len(code) - q + 1
                budget = min(int(share * len(code)), (grams - 1) // q)
                self.items.append((item, code, budget, grams - q * budget))
                codes.append(qgrams(code, q))
        size = [len(c) for c in codes]
        grams = np.concatenate([np.zeros(0, np.uint64), *codes])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.item = np.repeat(np.arange(len(size)), size)[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, size)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.grams >> np.uint64(44)] = True
        self.stride = np.array([b + 1 for _, _, b, _ in self.items], np.int64)
        self.least = np.array([n for *_, n in self.items], np.int64)

    def find(self, text: str) -> Iterator[tuple]:
        """(item, start, end, edits) of each occurrence in ``text``."""
        codes, origin = normalised(text)
        grams = qgrams(codes, self.q)
        at = np.flatnonzero(self.seen[grams >> np.uint64(44)])
        low = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - low
        if not count.any():
            return
        hit = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        item = self.item[hit]
        stride = self.stride[item]
        half = (np.repeat(at, count) - self.place[hit] + (1 << 20)) // stride  # halves of bands
        span = np.int64(1) << 33
        keys, n = np.unique(np.concatenate([item * span + half, item * span + half + 1]), return_counts=True)
        good = n >= self.least[keys // span]
        last: dict[int, int] = {}
        for key in keys[good]:
            k, band = int(key // span), int(key % span)
            name, passage, budget, _ = self.items[k]
            first = (band - 1) * (budget + 1) - (1 << 20)  # the lowest diagonal of the band
            low_end = max(0, first - budget)
            region = codes[low_end:max(0, first + 2 * (budget + 1) + len(passage) + budget)]
            if low_end + len(region) - len(passage) < last.get(k, 0):
                continue  # any occurrence here would start inside the last one
            found = align(passage, region, budget)
            if found and low_end + found[1] >= last.get(k, 0):
                last[k] = low_end + found[2]
                yield name, int(origin[low_end + found[1]]), int(origin[last[k] - 1]) + 1, found[0]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id",
                  item_col: str = "item_id", q: int = 8, edit_share: float = 0.08,
                  block_chars: int = 2_000_000) -> DataFrame:
    """One row for each occurrence: ``doc_id, item_id, start, end, edits``; places count characters.

    ``edit_share`` is the edit budget as a share of the passage's length. At most about ``block_chars``
    characters of passages are sent to the executors at a time.
    """
    spark = docs.sparkSession
    schema = T.StructType([docs.schema[id_col], benchmark.schema[item_col], T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType()), T.StructField("edits", T.IntegerType())])
    arrow = to_arrow_schema(schema)
    size = benchmark.agg(F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("n")).first()["n"]
    blocks = size // block_chars + 1
    texts = docs.select(id_col, text)
    out = None
    for block in range(blocks):
        mine = F.pmod(F.xxhash64(item_col, text), F.lit(blocks)) == block
        rows = spark.sparkContext.broadcast([tuple(r) for r in benchmark.where(mine).select(item_col, text).collect()])

        def run(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            index = Passages(rows.value, q, edit_share)
            for batch in batches:
                found = [(doc, *match) for doc, body in zip(*[c.to_pylist() for c in batch.columns], strict=True)
                         if body for match in index.find(body)]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in found],
                                                 schema=arrow)

        part = texts.mapInArrow(run, schema)
        out = part if out is None else out.unionByName(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = find_passages(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")
