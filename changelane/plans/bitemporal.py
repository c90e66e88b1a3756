"""History along two time axes: when a version was valid, and when it was known.

Late changes end, split, merge or bring back versions that were reported before. An audit has to tell
what the history table said at any time K, which is the history of the changes that had arrived by K.
Building that history again for every arrival would take the square of the log. Here a user's log is
cut where no late change ever reaches across, and each piece, mostly a handful of changes, is played
through once in order of arrival.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.operators import keyed_order as ko
from changelane.sources.tables import user_changes

USER, SEQ = ["user_id"], "sequence_num"
Change = tuple[int, int, bool, str | None, str | None]  # arrival, sequence, deletes, name, city


class Timeline:
    """The versions of one piece of a user's log as its changes arrive.

    A name that differs opens a version; the city is that of the version's last change. ``borders`` are
    the known changes that open a version or delete, so an arrival looks at its neighbours only.
    """

    def __init__(self) -> None:
        self.line: list[int] = []
        self.borders: list[int] = []
        self.change: dict[int, tuple[bool, str | None, str | None]] = {}
        self.standing: dict[int, tuple[tuple, int]] = {}

    def _mark(self, at: int) -> None:
        """Sets whether the change at place ``at`` is a border."""
        sequence = self.line[at]
        deletes, name, _ = self.change[sequence]
        before = self.change[self.line[at - 1]] if at else None
        border = deletes or before is None or before[0] or before[1] != name
        place = bisect_left(self.borders, sequence)
        known = self.borders[place:place + 1] == [sequence]
        if border and not known:
            self.borders.insert(place, sequence)
        elif known and not border:
            del self.borders[place]

    def _version(self, start: int) -> tuple | None:
        """(name, city, valid_from, valid_to) of the version that opens at ``start``, if one does."""
        place = bisect_left(self.borders, start)
        if self.borders[place:place + 1] != [start] or self.change[start][0]:
            return None
        end = self.borders[place + 1] if place + 1 < len(self.borders) else None
        last = self.line[(len(self.line) if end is None else bisect_left(self.line, end)) - 1]
        return self.change[start][1], self.change[last][2], start, end

    def arrive(self, time: int, changes: Iterable[Change]) -> Iterator[tuple]:
        """Takes in the changes of one arrival time; yields the versions that they alter or remove."""
        touched = set()
        for _, sequence, *change in changes:
            insort(self.line, sequence)
            self.change[sequence] = tuple(change)
            at = bisect_left(self.line, sequence)
            self._mark(at)
            touched.add(sequence)
            if at + 1 < len(self.line):
                self._mark(at + 1)
                touched.add(self.line[at + 1])
            if at:
                touched.add(self.borders[bisect_right(self.borders, self.line[at - 1]) - 1])
        for start in sorted(touched):
            old, new = self.standing.get(start), self._version(start)
            if old and old[0] == new:
                continue
            if old:
                yield *old[0], old[1], time
                del self.standing[start]
            if new:
                self.standing[start] = new, time

    def remaining(self) -> Iterator[tuple]:
        for version, since in self.standing.values():
            yield *version, since, None


def known_versions(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Versions (user, name, city, valid_from, valid_to, known_from, known_to) from rows (user, piece,
    *change) that are sorted by user, piece and arrival."""
    for (user, _), piece in groupby(rows, key=itemgetter(0, 1)):
        timeline = Timeline()
        for time, changes in groupby((r[2:] for r in piece), key=itemgetter(0)):
            for version in timeline.arrive(time, changes):
                yield user, *version
        for version in timeline.remaining():
            yield user, *version


def independent_pieces(changes: DataFrame, arrival: Column, rows_per_chunk: int | None = ko.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Distinct changes with the piece of their user's log that they belong to. ``arrival`` is a whole number;
    a change that is delivered again later counts from its first arrival.

    A change is settled if nothing that comes after it in sequence arrived before it. Between two
    neighbours that are both settled and always belong to different versions, the log can be cut: whenever
    anything behind the cut is known, so are both, and the versions on either side can't touch each other.
    The first change behind a cut also ends the piece before it, as a delete would.
    """
    log = changes.select("user_id", SEQ, arrival.cast("long").alias("arrived"), "name", "city",
                         F.coalesce(F.col("operation") == "DELETE", F.lit(False)).alias("_deletes"))
    chunked, rows = ko.ordered_distinct(log, USER, [SEQ], rows_per_chunk, first_by="arrived")
    w = ko.chunk_window(USER, [SEQ])
    # Backwards, as a frame that ends with the last row would be gone through again for every row.
    back = ko.chunk_window(USER, [F.desc(SEQ)]).rowsBetween(ko.Window.unboundedPreceding, 0)
    after = rows.withColumn("_local", F.min("arrived").over(back))
    after = ko.with_chunk_carry(after, USER, chunked, "arrived", "_local", "_first", agg="min", descending=True)
    settled = after.withColumn("_settled", F.col("arrived") <= F.col("_first"))
    near = ko.with_neighbors(settled, USER, [SEQ], ["_settled", "_deletes", "name"])
    apart = F.col("_deletes") | F.col("_prev._deletes") | ~F.col("name").eqNullSafe(F.col("_prev.name"))
    cut = near.withColumn("_cut", F.when(F.col("_settled") & F.col("_prev._settled") & apart, F.col(SEQ)))
    both = (cut.withColumn("_own", F.max("_cut").over(w.rowsBetween(ko.Window.unboundedPreceding, 0)))
            .withColumn("_last", F.max("_cut").over(w.rowsBetween(ko.Window.unboundedPreceding, -1))))
    both = ko.with_chunk_carry(both, USER, cut, "_cut", "_own", "_piece")
    both = ko.with_chunk_carry(both, USER, cut, "_cut", "_last", "_piece_before")
    cuts = F.col("_cut").isNotNull()
    places = F.array_compact(F.array(
        F.when(cuts & ~F.col("_prev._deletes"), F.struct(F.col("_piece_before").alias("piece"), F.lit(True).alias("deletes"))),
        F.when(~(cuts & F.col("_deletes")), F.struct(F.col("_piece").alias("piece"), F.col("_deletes").alias("deletes")))))
    return both.select("user_id", SEQ, "arrived", "name", "city", F.inline(places))


def versions_by_arrival(changes: DataFrame, arrival: Column, rows_per_chunk: int | None = ko.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every version that the users' history (city untracked) ever held while changes were applied in order of
    ``arrival``, a whole number; equal ones take effect together. ``known_from`` is the arrival that brought a
    version in, ``known_to`` the one that altered or removed it.

    A task holds the changes of one piece at a time; a piece grows long only if a user keeps one name through
    all of them.
    """
    pieces = independent_pieces(changes, arrival, rows_per_chunk).select("user_id", "piece", "arrived", SEQ, "deletes", "name", "city")
    dealt = pieces.repartition("user_id", "piece").sortWithinPartitions("user_id", "piece", "arrived", SEQ)
    made = pa.schema([("user_id", pa.int64()), ("name", pa.string()), ("city", pa.string()), ("valid_from", pa.int64()),
                      ("valid_to", pa.int64()), ("known_from", pa.int64()), ("known_to", pa.int64())])

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        ready: list[tuple] = []
        for version in known_versions(rows):
            ready.append(version)
            if len(ready) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready, strict=True), made.types, strict=True)], schema=made)
                ready = []
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready, strict=True), made.types, strict=True)], schema=made)

    return dealt.mapInArrow(play, "user_id long, name string, city string, valid_from long, valid_to long, known_from long, known_to long")


def bitemporal_history(changes: DataFrame, rows_per_chunk: int | None = ko.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every version that the users' history ever held, with the time in which it was known.

    The rows with ``known_from`` <= K and ``known_to`` null or > K are the history of the changes that had
    arrived by K.
    """
    found = versions_by_arrival(changes, F.unix_micros("arrived_at"), rows_per_chunk)
    return found.select("user_id", "name", "city", "valid_from", "valid_to",
                        *[F.timestamp_micros(c).alias(c) for c in ("known_from", "known_to")])


def users_bitemporal_history(spark: SparkSession, root: str) -> DataFrame:
    """The audit history of all users: what was valid when, and when that was known."""
    return bitemporal_history(user_changes(spark, root))
