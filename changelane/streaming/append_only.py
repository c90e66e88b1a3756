"""Stop a stream when a table it requires to be append-only is updated or deleted from.

Downstream streams that only understand inserts read the table's change feed; a micro-batch
holding any update or delete row fails the stream with an error naming the first violating
commit version, so nothing is produced from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TYPE = "_change_type"
VERSION = "_commit_version"


class AppendOnlyViolation(RuntimeError):
    def __init__(self, version: int):
        super().__init__(f"table is not append-only: commit version {version} updates or deletes rows")
        self.version = version


def check_insert_only(batch: DataFrame) -> None:
    """Raise :class:`AppendOnlyViolation` for the smallest version holding a non-insert row.
    One aggregate; only the version number reaches the driver."""
    first = batch.where(F.col(TYPE) != "insert").agg(F.min(VERSION)).collect()[0][0]
    if first is not None:
        raise AppendOnlyViolation(int(first))


def insert_only_sink(apply: Callable[[DataFrame, int], None] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that checks each batch, then hands its inserts to ``apply``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        check_insert_only(batch)
        if apply is not None:
            apply(batch, batch_id)

    return sink


def watch(feed_stream: DataFrame, checkpoint: str,
          apply: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Drain a change-feed stream through :func:`insert_only_sink`; the query fails on the
    first batch with an update or delete."""
    q = (feed_stream.writeStream.foreachBatch(insert_only_sink(apply))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
