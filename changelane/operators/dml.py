"""Row-level statements on a table held as a DataFrame, each returning the rows it changes.

Plain Parquet tables take no UPDATE or DELETE, so a statement produces the table after it and
the change rows a change feed records for it (``insert``, ``update_preimage``,
``update_postimage``, ``delete`` with ``_commit_version`` and ``_commit_timestamp``). For a
table changed by an outside writer, :func:`snapshot_diff` derives the same rows by comparing
two full copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPE = "_change_type"
VERSION = "_commit_version"
COMMIT_TS = "_commit_timestamp"


def _pred(p: str | Column) -> Column:
    c = F.expr(p) if isinstance(p, str) else p
    # A null predicate does not match (SQL WHERE semantics).
    return F.coalesce(c, F.lit(False))


def _stamp(df: DataFrame, change_type: str | Column, version: int, commit_ts: str) -> DataFrame:
    ct = F.lit(change_type) if isinstance(change_type, str) else change_type
    return df.select("*", ct.alias(TYPE), F.lit(version).cast("long").alias(VERSION),
                     F.to_timestamp(F.lit(commit_ts)).alias(COMMIT_TS))


def insert_rows(table: DataFrame, rows: DataFrame, version: int, commit_ts: str
                ) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` (cast to the table's schema by name)."""
    cast = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema])
    return table.unionByName(cast), _stamp(cast, "insert", version, commit_ts)


def update_where(table: DataFrame, predicate: str | Column, assignments: Mapping[str, Column],
                 version: int, commit_ts: str) -> tuple[DataFrame, DataFrame]:
    """``UPDATE t SET c = e, ... WHERE p``: every assignment sees the row as it was.

    Every matched row gives a pre-image and a post-image, even when no value changes.
    """
    match = _pred(predicate)
    new_cols = [F.when(match, assignments[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
                if c in assignments else F.col(c) for c in table.columns]
    after = table.select(*new_cols)
    matched = table.where(match)
    images = F.array(
        F.struct(*[F.col(c) for c in table.columns], F.lit("update_preimage").alias(TYPE)),
        F.struct(*new_cols, F.lit("update_postimage").alias(TYPE)))
    pairs = matched.select(F.inline(images))
    changes = pairs.select(*table.columns, TYPE, F.lit(version).cast("long").alias(VERSION),
                           F.to_timestamp(F.lit(commit_ts)).alias(COMMIT_TS))
    return after, changes


def delete_where(table: DataFrame, predicate: str | Column, version: int, commit_ts: str
                 ) -> tuple[DataFrame, DataFrame]:
    """``DELETE FROM t WHERE p``: rows whose predicate is null are kept."""
    match = _pred(predicate)
    return table.where(~match), _stamp(table.where(match), "delete", version, commit_ts)


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str],
                  compare: Sequence[str] | None = None) -> DataFrame:
    """Net change rows turning ``before`` into ``after`` (keys unique on each side).

    A full outer join on the keys; ``update_preimage``/``update_postimage`` pairs for keys whose
    compared columns differ null-safely.
    """
    keys = list(keys)
    compare = list(compare) if compare is not None else [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*compare).alias("_b"))
    a = after.select(*keys, F.struct(*compare).alias("_a"))
    j = b.join(a, keys, "full_outer")
    kinds = (F.when(F.col("_b").isNull(),
                    F.array(F.struct(F.lit("insert").alias(TYPE), F.col("_a").alias("_img"))))
             .when(F.col("_a").isNull(),
                   F.array(F.struct(F.lit("delete").alias(TYPE), F.col("_b").alias("_img"))))
             .when(~F.col("_a").eqNullSafe(F.col("_b")),
                   F.array(F.struct(F.lit("update_preimage").alias(TYPE), F.col("_b").alias("_img")),
                           F.struct(F.lit("update_postimage").alias(TYPE), F.col("_a").alias("_img")))))
    rows = j.select(*keys, F.explode(kinds).alias("_r"))
    return rows.select(*keys, F.col(f"_r.{TYPE}").alias(TYPE),
                       *[F.col(f"_r._img.{c}").alias(c) for c in compare])
