"""Toxicity by nearest labelled examples.

Texts are TF-IDF vectors of all their lower-case words, with real counts and with document frequencies
taken over the whole corpus. On top, a word that is more frequent in toxic examples weighs more by as
many times as the difference has standard errors, so that a few telling words are not lost in a long
text; no word weighs less than its TF-IDF. A text's nearest examples by exact cosine vote, each with its
cosine. The votes are calibrated on the examples themselves, each left out in turn.

Words of a text that no example has only make its vector longer. That lowers all its cosines by one
factor, which changes neither their order nor their shares in the vote, so it is left out. Equal
examples are one entry with a count.

Defined results for odd input: null and empty texts, and those that share no word with an example, have
no neighbours and the lowest score; without any labelled example every score is 0; equal texts get equal
scores; an empty table gives an empty result; further columns pass through ``score`` unless they bear the
name of an output column.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
TOXIC = 0.3  # score from which a text counts as toxic
TELLING = 3.0  # standard errors from which a word is shown as evidence


def word_counts(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


def ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The whole numbers from each ``low`` up to its ``high``, one range after the other."""
    size = high - low
    ends = np.cumsum(size)
    return np.arange(size.sum()) + np.repeat(low - ends + size, size)


class Neighbours:
    """Block-max inverted index over distinct examples, for the exact nearest ones by cosine.

    Example e has the terms and weights (a vector of length 1) from ``starts[e]`` to ``starts[e + 1]``; it
    stands for ``total[e]`` documents, ``toxic[e]`` of them toxic. A term's list is cut into blocks of
    ``BLOCK`` examples, each with its largest weight. These bound all cosines of a block from above, so
    blocks that cannot reach the k-th best are never opened. Examples of one language and of similar
    length lie side by side, which keeps the bounds low.
    """

    BLOCK = 128
    FIRST = 3  # blocks with the highest bounds, which set the mark for all others

    def __init__(self, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray, n_terms: int,
                 total: np.ndarray, toxic: np.ndarray):
        self.terms, self.weights, self.starts, self.total, self.toxic = terms, weights, starts, total, toxic
        sizes = np.diff(starts)
        common = np.bincount(terms, minlength=n_terms)
        most = np.full(len(sizes), -1)
        if len(terms):
            most[sizes > 0] = np.maximum.reduceat(common[terms] * n_terms + terms, starts[:-1][sizes > 0])
        self.example = np.lexsort((sizes, most))
        place = np.empty(len(sizes), np.int64)
        place[self.example] = np.arange(len(sizes))
        at = np.repeat(place, sizes)
        order = np.lexsort((at, terms))
        term, self.at, self.weight = terms[order], at[order], weights[order]
        new = np.ones(len(term), bool)
        new[1:] = (np.diff(term) != 0) | (np.diff(self.at // self.BLOCK) != 0)
        first = np.flatnonzero(new)
        self.largest = np.maximum.reduceat(self.weight, first) if len(first) else np.zeros(0)
        self.block = self.at[first] // self.BLOCK
        self.lists = np.searchsorted(term[first], np.arange(n_terms + 1))
        self.first = np.append(first, len(term))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the nearest entries that hold ``k`` documents, ties included, nearest
        first. One document of entry ``without`` does not count."""
        low, high = self.lists[terms], self.lists[terms + 1]
        part, weight = ranges(low, high), np.repeat(weights, high - low)
        block = self.block[part]
        bound = np.bincount(block, weight * self.largest[part], -(-len(self.total) // self.BLOCK))
        cosine = np.zeros(len(self.total))

        def open_blocks(wanted: np.ndarray) -> None:
            chosen = wanted[block]
            a, b = self.first[part[chosen]], self.first[part[chosen] + 1]
            found = ranges(a, b)
            cosine[:] += np.bincount(self.at[found], self.weight[found] * np.repeat(weight[chosen], b - a), len(cosine))

        mark = np.partition(bound, -self.FIRST)[-self.FIRST] if len(bound) > self.FIRST else 0.0
        open_blocks(bound >= mark)
        open_blocks((bound < mark) & (bound >= self._least(cosine, k, without) - 1e-9))
        near = np.flatnonzero((cosine >= self._least(cosine, k, without) - 1e-9) & (cosine > 1e-9))
        near = near[np.lexsort((self.example[near], -cosine[near]))]
        return self.example[near], cosine[near]

    def _least(self, cosine: np.ndarray, k: int, without: int) -> float:
        """The cosine at which the nearest entries hold ``k`` documents; 0 if they never do."""
        # Every entry but ``without`` holds a document, so these are enough.
        top = np.argpartition(-cosine, k)[:k + 1] if len(cosine) > k + 1 else np.arange(len(cosine))
        top = top[np.argsort(-cosine[top], kind="stable")]
        at = np.searchsorted(np.cumsum(self.total[self.example[top]] - (self.example[top] == without)), k)
        return float(cosine[top[at]]) if at < len(top) else 0.0

    def vote(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1, label: int = 0) -> tuple[float, np.ndarray]:
        """The toxic share of the nearest examples by cosine, and these examples, nearest first. One
        document of entry ``without``, with ``label``, does not vote."""
        near, cosine = self.nearest(terms, weights, k, without)
        total = (cosine * (self.total[near] - (near == without))).sum()
        toxic = (cosine * (self.toxic[near] - label * (near == without))).sum()
        return float(toxic / total) if total > 0 else 0.0, near

    def votes_without_own(self, example: int, k: int) -> list[tuple[float, int, int]]:
        """(vote, label, documents) of an example's documents, each judged by all others."""
        own = slice(self.starts[example], self.starts[example + 1])
        bad = int(self.toxic[example])
        return [(self.vote(self.terms[own], self.weights[own], k, example, label)[0], label, n)
                for label, n in ((1, bad), (0, int(self.total[example]) - bad)) if n]


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step function of ``x`` nearest to ``y``."""
    pools: list[list[float]] = []
    for a, b, w in sorted(zip(x.tolist(), y.tolist(), weight.tolist(), strict=True)):
        pools.append([a, b, w])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            a2, b2, w2 = pools.pop()
            a1, b1, w1 = pools[-1]
            pools[-1] = [(a1 * w1 + a2 * w2) / (w1 + w2), (b1 * w1 + b2 * w2) / (w1 + w2), w1 + w2]
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


class Scorer:
    """Word weights, neighbours and calibration; scores one text at a time."""

    def __init__(self, words: list[str], weights: np.ndarray, telling: np.ndarray, index: Neighbours, ids: list[int], k: int):
        self.place, self.weights, self.index, self.ids, self.k = dict(zip(words, range(len(words)), strict=True)), weights, index, ids, k
        self.telling = {t: words[t] for t in np.flatnonzero(telling).tolist()}
        self.curve: tuple[np.ndarray, np.ndarray] | None = None

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text, of length 1 over the words that examples have."""
        known = [t for t in map(self.place.get, WORD.findall((text or "").lower())) if t is not None]
        terms, times = np.unique(np.array(known, np.int64), return_counts=True)
        values = (1 + np.log(times)) * self.weights[terms]
        return terms, values / max(1e-9, np.sqrt((values * values).sum()))

    def score(self, text: str | None) -> tuple[float, list[int], list[str]]:
        """(score, ids of the nearest examples, telling words)"""
        terms, weights = self.vector(text)
        vote, near = self.index.vote(terms, weights, self.k)
        calibrated = float(np.interp(vote, *self.curve)) if self.curve else 0.0
        # The raw vote orders what the calibration puts on one step.
        value = min(1.0, max(0.0, 0.98 * calibrated + 0.02 * vote))
        return value, [self.ids[n] for n in near[:3]], sorted(self.telling[t] for t in terms.tolist() if t in self.telling)


def calibrate(spark: SparkSession, scorer: Scorer) -> None:
    """Learns what share of documents with a vote is toxic. The index goes out to the tasks, which let
    the others vote on each example; two numbers for each of the bounded examples come back."""
    shared = spark.sparkContext.broadcast(scorer)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [v for e in batch.column(0).to_pylist() for v in shared.value.index.votes_without_own(e, shared.value.k)]
            yield pa.RecordBatch.from_pylist([{"vote": v, "label": a, "n": n} for v, a, n in found], schema=pa.schema(
                [("vote", pa.float64()), ("label", pa.int32()), ("n", pa.int64())]))

    votes = spark.range(len(scorer.ids)).mapInArrow(vote, "vote double, label int, n long").toArrow()
    if votes.num_rows:
        scorer.curve = isotonic(*(votes.column(c).to_numpy().astype(float) for c in ("vote", "label", "n")))
    shared.unpersist()


def document_frequencies(docs: DataFrame, text: str, words: list[str]) -> np.ndarray:
    """In how many of ``docs`` each of ``words`` occurs. Every task counts its documents first."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, found = {w: k for k, w in enumerate(shared.value)}, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen = set(map(place.get, WORD.findall((value or "").lower())))
                seen.discard(None)
                found[list(seen)] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at], pa.int64())], names=["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(words), np.int64)
    out[rows.column("word").to_numpy()] = rows.column("n").to_numpy()
    return out


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", max_examples: int = 4_000, max_bytes: int = 100_000,
        k: int = 25) -> Scorer:
    """Learns from ``labels`` (doc_id, toxic) of ``docs``: at most ``max_examples`` of them, chosen by a
    hash of their id, less those of over ``max_bytes``, which bounds what the driver holds, and ``k`` neighbours."""
    chosen = (labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(max_examples))
    rows = docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").where(
        F.coalesce(F.octet_length(text), F.lit(0)) <= max_bytes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.to_pydict()
            counts = [sorted(word_counts(x).items()) for x in part[text]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["doc_id"], pa.int64()), pa.array(part["toxic"], pa.int32()),
                 pa.array([[c[0] for c in x] for x in counts], pa.list_(pa.string())),
                 pa.array([[c[1] for c in x] for x in counts], pa.list_(pa.int32()))], names=["doc_id", "toxic", "words", "times"])

    found = (rows.mapInArrow(counted, "doc_id long, toxic int, words array<string>, times array<int>").groupBy("words", "times")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"), F.min("doc_id").alias("id")).orderBy("id").toArrow())
    n, bad = found.column("n").to_numpy().astype(float), found.column("bad").to_numpy().astype(float)
    lists, lists_of_times = found.column("words").combine_chunks(), found.column("times").combine_chunks()
    flat = pa.chunked_array([lists.flatten()], pa.string()).combine_chunks().dictionary_encode()
    words, code = flat.dictionary.to_pylist(), flat.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    example = np.repeat(np.arange(len(n)), np.diff(starts))
    toxic = np.bincount(code, bad[example], len(words)) + 0.5
    clean = np.bincount(code, (n - bad)[example], len(words)) + 0.5
    odds = np.log(toxic / (bad.sum() + 1) * ((n - bad).sum() + 1) / clean) / np.sqrt(1 / toxic + 1 / clean)
    idf = np.log((docs.count() + 1) / (document_frequencies(docs, text, words) + 1)) + 1
    weights = idf * (1 + np.maximum(0, odds))
    values = (1 + np.log(lists_of_times.flatten().to_numpy())) * weights[code]
    length = np.sqrt(np.bincount(example, values * values, len(n)))
    index = Neighbours(code.astype(np.int64), values / np.maximum(1e-9, length[example]), starts, len(words), n, bad)
    scorer = Scorer(words, weights, odds >= TELLING, index, found.column("id").to_pylist(), k)
    calibrate(docs.sparkSession, scorer)
    return scorer


def score(docs: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``neighbours`` (ids of the nearest examples) and ``terms``."""
    made = [T.StructField("score", T.DoubleType()), T.StructField("neighbours", T.ArrayType(T.LongType())),
            T.StructField("terms", T.ArrayType(T.StringType()))]
    kept = docs.drop(*[f.name for f in made])
    schema = T.StructType([*kept.schema.fields, *made])
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = list(zip(*map(shared.value.score, batch.column(text).to_pylist()), strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(values[0], pa.float64()), pa.array(values[1], pa.list_(pa.int64())),
                 pa.array(values[2], pa.list_(pa.string()))], names=schema.names)

    return kept.mapInArrow(run, schema)
