"""Apply a change log to a current-state (SCD type 1) or history (SCD type 2) table.

A change log row carries a key, a sequence that orders the key's changes, a delete flag and a
payload. Results depend only on the set of changes, never on arrival order or batching:

* Exact repeats collapse; two different rows with one key and sequence, a null key or a null
  sequence make the job fail.
* Only deletes are singled out; every other row is an upsert, also for a key never seen.
* SCD 1 keeps, per key, the change with the highest sequence, and hides the key when that
  change is a delete. It is a partial (map-side combined) aggregate, so a key holding a large
  share of the log never lands in one task.
* SCD 2 opens a version when an upsert is the key's first change, follows a delete, or changes a
  tracked column (null-safe). A version lasts until the next change that opens one or deletes;
  untracked columns take the value of the version's last upsert. Deletes add no row. The
  per-key ordered scan splits hot keys into sequence ranges (see ``keyed_order``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.operators import keyed_order as ko

DEL = "_del"


@dataclass(frozen=True)
class ChangeSpec:
    """How to read a DataFrame as a change log.

    keys: key columns. sequence_by: one column, or several compared in order (later ones break
    ties). apply_as_deletes: SQL text or Column marking deletes (null counts as not a delete);
    None for an upsert-only log. except_columns: columns left out of the target.
    track_history_except: columns that overwrite the current version instead of opening one.
    """

    keys: Sequence[str]
    sequence_by: str | Sequence[str]
    apply_as_deletes: str | Column | None = None
    except_columns: Sequence[str] = field(default_factory=tuple)
    track_history_except: Sequence[str] = field(default_factory=tuple)

    @property
    def sequence_cols(self) -> list[str]:
        return [self.sequence_by] if isinstance(self.sequence_by, str) else list(self.sequence_by)


def resolve(df: DataFrame, name: str) -> str:
    """Column names match ignoring case, as Spark resolves them."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name!r} not found among {df.columns}")


def _as_column(x: str | Column) -> Column:
    return F.expr(x) if isinstance(x, str) else x


@dataclass(frozen=True)
class PreparedLog:
    df: DataFrame
    keys: list[str]
    seq: list[str]
    payload: list[str]
    tracked: list[str]
    untracked: list[str]


def prepare(df: DataFrame, spec: ChangeSpec) -> PreparedLog:
    """Project the log to keys, sequence, delete flag and payload, guarding nulls.

    The guard is part of the projection that every later step reads, so it cannot be pruned.
    """
    keys = [resolve(df, k) for k in spec.keys]
    seq = [resolve(df, s) for s in spec.sequence_cols]
    excluded = {resolve(df, c).lower() for c in spec.except_columns}
    delete = (F.coalesce(_as_column(spec.apply_as_deletes), F.lit(False))
              if spec.apply_as_deletes is not None else F.lit(False))
    reserved = {c.lower() for c in keys + seq}
    payload = [c for c in df.columns if c.lower() not in reserved | excluded]
    # A sequence column stays an ordinary tracked payload column unless excluded.
    payload = [s for s in seq if s.lower() not in excluded] + payload
    untracked_l = {resolve(df, c).lower() for c in spec.track_history_except}
    tracked = [c for c in payload if c.lower() not in untracked_l]
    untracked = [c for c in payload if c.lower() in untracked_l]
    key_cols = [F.when(F.col(k).isNull(), F.raise_error(F.lit(f"null key in column {k}")))
                .otherwise(F.col(k)).alias(k) for k in keys]
    seq_cols = [F.when(F.col(s).isNull(), F.raise_error(F.lit(f"null sequence in column {s}")))
                .otherwise(F.col(s)).alias(s) for s in seq]
    extra = [F.col(c) for c in payload if c not in seq]
    out = df.select(*key_cols, *seq_cols, delete.alias(DEL), *extra)
    return PreparedLog(out, keys, seq, payload, tracked, untracked)


def apply_scd1(df: DataFrame, spec: ChangeSpec, keep_state: bool = False) -> DataFrame:
    """Current state: per key, the payload of the highest-sequence change unless it deletes.

    With ``keep_state`` the result keeps tombstones and the winning sequence (``_del`` and the
    sequence columns), which is what an incremental merge needs to stay correct.
    """
    log = prepare(df, spec)
    winner = F.max(F.struct(*[F.col(s) for s in log.seq], F.col(DEL),
                            *[F.col(c) for c in log.payload if c not in log.seq]))
    agg = log.df.groupBy(*log.keys).agg(winner.alias("_w"))
    cols = [F.col(k) for k in log.keys]
    if keep_state:
        state = agg.select(*cols, *[F.col(f"_w.{s}").alias(s) for s in log.seq],
                           F.col(f"_w.{DEL}").alias(DEL),
                           *[F.col(f"_w.{c}").alias(c) for c in log.payload if c not in log.seq])
        return state
    return (agg.where(~F.col(f"_w.{DEL}"))
            .select(*cols, *[F.col(f"_w.{c}").alias(c) for c in log.payload]))


def scd1_from_state(state: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The visible target of a state kept by ``apply_scd1(keep_state=True)``."""
    excluded = {c.lower() for c in spec.except_columns}
    seq = [resolve(state, s) for s in spec.sequence_cols]
    drop = [DEL] + [s for s in seq if s.lower() in excluded]
    return state.where(~F.col(DEL)).drop(*drop)


def apply_scd2(df: DataFrame, spec: ChangeSpec, valid_from: str = "valid_from",
               valid_to: str = "valid_to",
               rows_per_chunk: int | None = ko.DEFAULT_ROWS_PER_CHUNK,
               max_chunks: int = ko.DEFAULT_MAX_CHUNKS) -> DataFrame:
    """History: one row per version with ``valid_from`` and ``valid_to`` (null while open).

    Both bounds have the type of the (first) sequence column. The plan shuffles the log once,
    by ``(key, chunk)``; every window then shares that partitioning. Keys with more than
    ``rows_per_chunk`` changes are split into sequence ranges (``keyed_order``);
    ``rows_per_chunk=None`` turns splitting off for inputs known to be small per key.
    """
    log = prepare(df, spec)
    keys, seq = log.keys, log.seq
    seq0 = seq[0]
    chunked, split = ko.split_keys(log.df, keys, seq0, rows_per_chunk, max_chunks)
    full = F.struct(*[F.col(c) for c in [*seq, DEL, *[p for p in log.payload if p not in seq]]])
    w = ko.chunk_window(keys, seq)
    seq_struct = F.struct(*[F.col(s) for s in seq])
    prev_seq = F.lag(seq_struct).over(w)
    same_seq = prev_seq.isNotNull() & (prev_seq == seq_struct)
    conflict = same_seq & ~F.lag(full).over(w).eqNullSafe(full)
    # One row per (key, sequence); a different row at the same position fails the job.
    dedup = (chunked
             .withColumn("_dup", F.when(conflict, F.raise_error(F.lit(
                 "two different changes share one key and sequence"))).otherwise(same_seq))
             .where(~F.col("_dup")).drop("_dup"))
    fields = [DEL, *log.tracked]
    nb = ko.with_neighbors(dedup, keys, seq, fields, edges_of=chunked, split=split)

    def differs(other: str) -> Column:
        """True when a tracked column of the neighbour ``other`` differs from this row."""
        out = F.lit(False)
        for c in log.tracked:
            out = out | ~F.col(f"{other}.{c}").eqNullSafe(F.col(c))
        return out

    prev_is_null = F.col("_prev").isNull()
    opens = ~F.col(DEL) & (prev_is_null | F.col(f"_prev.{DEL}") | differs("_prev"))
    nxt = F.col("_next")
    next_opens = ~F.col(f"_next.{DEL}") & (F.col(DEL) | differs("_next"))
    ends = nxt.isNotNull() & (F.col(f"_next.{DEL}") | next_opens)
    scan = (nb.withColumn("_open_seq", F.when(opens, F.col(seq0)))
            .withColumn("_local_start", F.max("_open_seq").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_closes", ~F.col(DEL) & (nxt.isNull() | ends))
            .withColumn("_valid_to", F.when(ends, F.col(f"_next.{seq0}"))))
    closing = scan.where(F.col("_closes"))
    out = ko.with_chunk_carry(closing, keys, summary_of=scan, value_col="_open_seq",
                              local_col="_local_start", out_col="_valid_from", split=split)
    return out.select(*[F.col(k) for k in keys], *[F.col(c) for c in log.payload],
                      F.col("_valid_from").alias(valid_from),
                      F.col("_valid_to").alias(valid_to))


def truncate_cutoff(df: DataFrame, marker: str | Column, sequence: str) -> Column:
    """The highest sequence of a truncate marker, as a scalar subquery (null without markers)."""
    return df.where(F.coalesce(_as_column(marker), F.lit(False))).select(F.max(sequence)).scalar()


def apply_scd1_with_truncate(df: DataFrame, spec: ChangeSpec, marker: str | Column) -> DataFrame:
    """SCD 1 where a marker row clears everything sequenced before it.

    The latest marker's sequence T is found with one aggregate; rows sequenced below T and the
    markers themselves are discarded, and the rest are applied as usual.
    """
    seq = resolve(df, spec.sequence_cols[0])
    cutoff = truncate_cutoff(df, marker, seq)
    is_marker = F.coalesce(_as_column(marker), F.lit(False))
    kept = df.where(~is_marker & (F.col(seq) >= F.coalesce(cutoff, F.col(seq))))
    return apply_scd1(kept, spec)
