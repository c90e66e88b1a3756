"""Per-key ordered scans that stay parallel when one key holds a large share of all rows.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one task. When a single
key (a service account, a bulk loader) holds a third of a 100 TB log, that task never finishes.
The helpers here split such hot keys into contiguous ranges of the order column ("chunks"),
run the windows per ``(key, chunk)``, and repair the few values that cross a chunk edge from
small per-chunk summaries:

* :func:`assign_chunks` counts rows per key with a partial (map-side) aggregate, marks keys
  above a threshold as hot and broadcasts their order range. The threshold is at least
  ``total / max_chunks``, so at most ``max_chunks`` keys are hot and the broadcast has a proven
  bound whatever the data size.
* :func:`with_neighbors` adds the previous and next row of the same key (like ``lag``/``lead``),
  correct across chunk edges.
* :func:`with_chunk_carry` combines a chunk-local running maximum or minimum with that of the
  key's other chunks before (or after) it.

Ordinary keys get chunk 0 and are processed exactly like a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelane.session import new_work_dir

CHUNK = "_chunk"
HOT = "_hot"

# Rows of one key processed by one window task before the key is split.
DEFAULT_ROWS_PER_CHUNK = 2_000_000
# Upper bound on the number of hot keys, and so on the rows of the broadcast range table.
DEFAULT_MAX_CHUNKS = 50_000
# Ranges that one hot key is cut into at most.
MAX_RANGES = 1000


def order_value(df: DataFrame, col: str) -> Column:
    """A 64-bit number that orders like ``col`` (integers, timestamps or dates)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    return c.cast("long")


def split_keys(df: DataFrame, keys: Sequence[str], order_col: str,
               rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
               max_chunks: int = DEFAULT_MAX_CHUNKS) -> tuple[DataFrame, bool]:
    """Add ``_chunk`` (0 for ordinary keys) and ``_hot`` (true for split keys).

    A hot key with ``n`` rows is cut at quantiles of its order value into up to ``n / size``
    ranges of about equal row counts, ``MAX_RANGES`` at most, so chunk numbers grow with the order
    column inside each key. The borders are computed once and written to the session's shared
    folder, so every branch of a plan sees the same ranges. Without hot keys the plan is a plain
    window over ``key``, which gives the same rows. Returns the DataFrame and whether any key was
    split.
    """
    keys = list(keys)
    if rows_per_chunk is None:
        # Splitting turned off: every key is one chunk, and the edge and carry steps below
        # reduce to empty relations that the optimizer removes.
        return df.withColumn(CHUNK, F.lit(0).cast("long")).withColumn(HOT, F.lit(False)), False
    o = order_value(df, order_col)
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    most, total = stats.agg(F.max("_n"), F.sum("_n")).first()
    size = max(rows_per_chunk, -(-(total or 0) // max_chunks))
    if (most or 0) <= size:
        return split_keys(df, keys, order_col, None)
    # At most max_chunks keys pass this filter: safe to broadcast at any data size.
    hot = (stats.where(F.col("_n") > size)
           .select(*keys, F.least(F.ceil(F.col("_n") / size), F.lit(MAX_RANGES)).alias("_pieces")))
    steps = [k / MAX_RANGES for k in range(1, MAX_RANGES)]
    cuts = (df.select(*keys, o.alias("_o")).join(F.broadcast(hot), keys).groupBy(*keys, "_pieces")
            .agg(F.percentile_approx("_o", steps, 10 * MAX_RANGES).alias("_cuts")))
    # Of the MAX_RANGES - 1 quantiles every piece keeps the one at its end.
    ends = F.filter("_cuts", lambda _, k: F.floor((k + 1) * F.col("_pieces") / MAX_RANGES)
                    > F.floor(k * F.col("_pieces") / MAX_RANGES))
    path = new_work_dir(df.sparkSession, "key-ranges")
    cuts.select(*keys, ends.alias("_cuts")).write.parquet(path)
    ranges = df.sparkSession.read.parquet(path)
    out = df.join(F.broadcast(ranges), keys, "left")
    chunk = F.coalesce(F.size(F.filter("_cuts", lambda c: c < o)), F.lit(0)).cast("long")
    return (out.withColumn(HOT, F.col("_cuts").isNotNull())
            .withColumn(CHUNK, F.when(F.col(HOT), chunk).otherwise(0)).drop("_cuts")), True


def assign_chunks(df: DataFrame, keys: Sequence[str], order_col: str,
                  rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
                  max_chunks: int = DEFAULT_MAX_CHUNKS) -> DataFrame:
    """:func:`split_keys` without the flag."""
    return split_keys(df, keys, order_col, rows_per_chunk, max_chunks)[0]


def chunk_window(keys: Sequence[str], order: Sequence[Column | str]):
    """One chunk of a key. ``_hot`` is the same all through it, and is named so that a filter on it reaches below
    the window: summaries of split keys then don't go through all others again."""
    return Window.partitionBy(*keys, CHUNK, HOT).orderBy(*order)


def with_neighbors(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   fields: Sequence[str], prev_name: str = "_prev",
                   next_name: str = "_next", edges_of: DataFrame | None = None,
                   split: bool = True) -> DataFrame:
    """Add structs ``_prev`` and ``_next`` holding ``order_cols + fields`` of the adjacent rows.

    ``df`` must carry ``_chunk``/``_hot`` from :func:`assign_chunks` and hold one row per
    ``keys + order_cols``. The first row of a key has a null ``_prev``; the last a null ``_next``.
    ``edges_of`` may name an earlier form of ``df`` that still holds exact repeats; the chunk
    edges are minima and maxima, which repeats do not change, and taking them before the
    window lets the aggregate combine rows before its shuffle. With ``split=False`` (no key was
    split) the edge repair is left out of the plan.
    """
    keys = list(keys)
    cols = list(order_cols) + [f for f in fields if f not in order_cols]
    s = F.struct(*[F.col(c) for c in cols])
    if not split:
        w = chunk_window(keys, order_cols)
        return df.withColumn(prev_name, F.lag(s).over(w)).withColumn(next_name, F.lead(s).over(w))
    # First and last row of every chunk of a hot key: at most a few rows per chunk.
    edges = ((edges_of if edges_of is not None else df).where(F.col(HOT))
             .groupBy(*keys, CHUNK, HOT)
             .agg(F.min(s).alias("_first"), F.max(s).alias("_last")))
    ew = Window.partitionBy(*keys).orderBy(CHUNK)
    edges = edges.select(*keys, CHUNK, HOT,
                         F.lag("_last").over(ew).alias("_edge_prev"),
                         F.lead("_first").over(ew).alias("_edge_next"))
    joined = df.join(edges, [*keys, CHUNK, HOT], "left")
    w = chunk_window(keys, order_cols)
    return (joined
            .withColumn(prev_name, F.coalesce(F.lag(s).over(w), F.col("_edge_prev")))
            .withColumn(next_name, F.coalesce(F.lead(s).over(w), F.col("_edge_next")))
            .drop("_edge_prev", "_edge_next"))


def with_chunk_carry(df: DataFrame, keys: Sequence[str], summary_of: DataFrame, value_col: str,
                     local_col: str, out_col: str, agg: str = "max",
                     descending: bool = False, split: bool = True) -> DataFrame:
    """Set ``out_col`` to the ``agg`` (``max`` or ``min``) of ``local_col`` and of ``value_col``
    over the key's earlier chunks (later chunks with ``descending``); nulls do not count.

    The per-chunk aggregates come from ``summary_of`` (all rows) while the result keeps only the
    rows of ``df`` (for example, output rows). The carry table has one row per chunk of a hot
    key; the join is on ``(key, chunk, hot)``, which windowed input is already partitioned by, so the
    large side is not shuffled again.
    """
    if not split:
        return df.withColumn(out_col, F.col(local_col))
    keys = list(keys)
    fn = F.max if agg == "max" else F.min
    per_chunk = (summary_of.where(F.col(HOT)).groupBy(*keys, CHUNK, HOT)
                 .agg(fn(value_col).alias("_chunk_agg")))
    order = F.col(CHUNK).desc() if descending else F.col(CHUNK).asc()
    cw = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, CHUNK, HOT, fn("_chunk_agg").over(cw).alias("_carry"))
    return (df.join(carry, [*keys, CHUNK, HOT], "left")
            .withColumn(out_col, (F.greatest if agg == "max" else F.least)(F.col(local_col), F.col("_carry")))
            .drop("_carry"))


def ordered_distinct(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                     max_chunks: int = DEFAULT_MAX_CHUNKS, first_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Chunk ``df`` by its first order column and keep one row per ``keys + order_cols``.

    Rows sharing a key and order value must be exact copies; a different row there fails the
    job. The copies are dropped inside the ``(key, chunk)`` window, so deduplication costs no
    shuffle of its own. Copies may differ in ``first_by``; the one with the least is kept.
    Returns ``(chunked, distinct)``; ``chunked`` still holds the copies and can feed
    :func:`with_neighbors` edges.
    """
    keys = list(keys)
    chunked = assign_chunks(df, keys, order_cols[0], rows_per_chunk, max_chunks)
    data_cols = [c for c in df.columns if c != first_by]
    full = F.struct(*[F.col(c) for c in data_cols])
    w = chunk_window(keys, [*order_cols, first_by] if first_by else order_cols)
    pos = F.struct(*[F.col(c) for c in order_cols])
    prev_pos = F.lag(pos).over(w)
    same = prev_pos.isNotNull() & (prev_pos == pos)
    conflict = same & ~F.lag(full).over(w).eqNullSafe(full)
    distinct = (chunked
                .withColumn("_dup", F.when(conflict, F.raise_error(F.lit(
                    "two different rows share one key and order value"))).otherwise(same))
                .where(~F.col("_dup")).drop("_dup"))
    return chunked, distinct
