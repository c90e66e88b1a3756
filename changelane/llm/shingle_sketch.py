"""Document fingerprints: the k least hashes of a text's word shingles.

Two sketches tell how much two texts have in common without the texts: the k least hashes of both are a
random sample of all their shingles. Sketches of parts merge into that of the whole, so a source or a
corpus has one as well. Everything is plain column expressions.

A sketch is an ascending array of distinct 64-bit hashes. With up to k shingles it is the whole set, and all
figures are exact; with more, their standard error is at most 1 / (2 sqrt(k)), and that of a count 1 / sqrt(k).

Defined results for odd input: null and empty texts, and texts of spaces only, have an empty sketch; texts
with fewer words than a shingle have one shingle; two empty sketches resemble each other fully, an empty and
another one not at all; an empty sketch is contained in every other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
WORDS = 5
SPACE = r"[\x20\x09-\x0D]"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _least(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def sketch(text: Column, k: int = K, words: int = WORDS) -> Column:
    """The ``k`` least hashes of all runs of ``words`` words, whatever their case."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), lambda w: w != "")

    def shingles(hashed: Column) -> Column:
        # Past the end of a short text there are nulls, which leave a hash as it is.
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashed) - words, F.lit(0)))
        every = F.transform(starts, lambda at: F.xxhash64(*[F.get(hashed, at + j) for j in range(words)]))
        return F.when(F.size(hashed) > 0, _least(F.array_distinct(every), k)).otherwise(F.array().cast("array<bigint>"))

    return _with(F.transform(found, lambda w: F.xxhash64(w)), shingles)


def fingerprint(sketched: Column) -> Column:
    """A sketch as text, 16 hex digits a hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of both texts' shingles together."""
    return _least(F.array_union(a, b), k)


def merge_groups(rows: DataFrame, keys: Sequence[str], sketched: str, k: int = K) -> DataFrame:
    """One sketch for all rows of each group, under the same name; groups without a shingle have no row.

    Equal hashes of a group are combined before they are shuffled, and every task passes on only the k
    least of a group, so a group of any size ends as a few short lists.
    """
    each = rows.select(*keys, F.explode(sketched).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))
    return (each.withColumn("_place", place).where(F.col("_place") <= k)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketched)))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Shared shingles as a part of all shingles of both."""
    def share(both: Column) -> Column:
        common = F.filter(F.array_intersect(a, b), lambda h: h <= F.element_at(both, -1))
        return F.when(F.size(both) > 0, F.size(common) / F.size(both)).otherwise(1.0)

    return _with(merge(a, b, k), share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """The part of a's shingles that b has too."""
    # Up to the last hash of a full sketch, that sketch knows every shingle.
    def last(s: Column) -> Column:
        return F.when(F.size(s) >= k, F.element_at(s, -1)).otherwise(F.lit(2**63 - 1))

    def share(known: Column) -> Column:
        return F.when(F.size(known) > 0, F.size(F.array_intersect(known, b)) / F.size(known)).otherwise(
            F.when(F.size(a) == 0, 1.0).otherwise(0.0))

    return _with(F.least(last(a), last(b)), lambda end: _with(F.filter(a, lambda h: h <= end), share))


def shingle_count(sketched: Column, k: int = K) -> Column:
    """Number of distinct shingles."""
    part = (F.element_at(sketched, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketched) < k, F.size(sketched).cast("double")).otherwise((k - 1) / part)
