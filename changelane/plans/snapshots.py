"""Jobs over periodic full copies of a user table (``user_snapshots``).

Consecutive snapshots are paired through a small table of snapshot dates, so every comparison
is one equi-join on (date, userid) with no per-user ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelane.functions.timestamps import random_whole_second
from changelane.operators.dml import TYPE, delete_where, update_where
from changelane.operators.scd import ChangeSpec, apply_scd2
from changelane.session import new_work_dir
from changelane.sources import storage
from changelane.sources.tables import user_snapshots

KEY = "userid"
IMAGE = ["name", "city", "modifiedtime"]
DATE = "snapshot_date"


def distinct_snapshots(snaps: DataFrame) -> DataFrame:
    """Exact repeats within a snapshot counted once (rows sharing date and userid are copies)."""
    return snaps.dropDuplicates([DATE, KEY])


def paired(snaps: DataFrame) -> DataFrame:
    """Each user of each snapshot after the first, beside its image in the previous snapshot.

    Columns: snapshot_date (the later date), userid, _b (earlier image or null), _a (later image
    or null). The date table holds one row per snapshot and is broadcast.
    """
    s = distinct_snapshots(snaps).select(DATE, KEY, F.struct(*IMAGE).alias("_img"))
    dates = s.select(DATE).distinct()
    # One row per snapshot date: a tiny table, so one ordered window over it is fine.
    pairs = dates.select(F.col(DATE).alias("_later"),
                         F.lag(DATE).over(Window.orderBy(DATE)).alias("_earlier"))
    pairs = pairs.where(F.col("_earlier").isNotNull())
    later = (s.join(F.broadcast(pairs), F.col(DATE) == F.col("_later"))
             .select(F.col("_later").alias(DATE), KEY, F.col("_img").alias("_a")))
    earlier = (s.join(F.broadcast(pairs), F.col(DATE) == F.col("_earlier"))
               .select(F.col("_later").alias(DATE), KEY, F.col("_img").alias("_b")))
    return earlier.join(later, [DATE, KEY], "full_outer")


def snapshot_diff(snaps: DataFrame) -> DataFrame:
    """Change rows between consecutive snapshots, dated by the later snapshot."""
    p = paired(snaps)
    kinds = (F.when(F.col("_b").isNull(),
                    F.array(F.struct(F.lit("insert").alias("t"), F.col("_a").alias("i"))))
             .when(F.col("_a").isNull(),
                   F.array(F.struct(F.lit("delete").alias("t"), F.col("_b").alias("i"))))
             .when(~F.col("_a").eqNullSafe(F.col("_b")),
                   F.array(F.struct(F.lit("update_preimage").alias("t"), F.col("_b").alias("i")),
                           F.struct(F.lit("update_postimage").alias("t"), F.col("_a").alias("i")))))
    rows = p.select(DATE, KEY, F.explode(kinds).alias("_r"))
    return rows.select(DATE, KEY, F.col("_r.t").alias(TYPE),
                       *[F.col(f"_r.i.{c}").alias(c) for c in IMAGE])


def snapshot_change_counts(snaps: DataFrame) -> DataFrame:
    """Per later snapshot: inserted, updated, deleted and unchanged users."""
    p = paired(snaps)
    b, a = F.col("_b"), F.col("_a")
    return p.groupBy(DATE).agg(
        F.count_if(b.isNull()).alias("inserts"),
        F.count_if(b.isNotNull() & a.isNotNull() & ~a.eqNullSafe(b)).alias("updates"),
        F.count_if(a.isNull()).alias("deletes"),
        F.count_if(a.eqNullSafe(b) & a.isNotNull()).alias("unchanged"))


SNAPSHOT_HISTORY_SPEC = ChangeSpec(keys=[KEY], sequence_by=DATE, apply_as_deletes="_absent",
                                   except_columns=["_absent", DATE])


def snapshot_history(snaps: DataFrame) -> DataFrame:
    """History (SCD 2) from successive snapshots: presence is an upsert, disappearance a delete."""
    s = distinct_snapshots(snaps).select(DATE, KEY, *IMAGE, F.lit(False).alias("_absent"))
    gone = (paired(snaps).where(F.col("_a").isNull())
            .select(DATE, KEY, *[F.lit(None).cast(snaps.schema[c].dataType).alias(c) for c in IMAGE],
                    F.lit(True).alias("_absent")))
    return apply_scd2(s.unionByName(gone), SNAPSHOT_HISTORY_SPEC)


def table_on(snaps: DataFrame, date: str) -> DataFrame:
    """The distinct rows of one snapshot as a user table."""
    return (snaps.where(F.col(DATE) == F.to_date(F.lit(date))).select(KEY, *IMAGE)
            .dropDuplicates([KEY]))


def run_statement(spark: SparkSession, work: str, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Record the statement's change rows under its commit version, then write the new table
    version; returns the table after the statement."""
    changes.write.partitionBy("_commit_version").parquet(f"{work}/changes")
    path = storage.write_version(after, f"{work}/table", 1)
    return spark.read.parquet(path)


def q_dml_update_where(spark: SparkSession, root: str, work: str | None = None,
                       at: str = "2025-10-01T00:00:00Z") -> DataFrame:
    """UPDATE name = name || '-update1', modifiedtime = ``at`` WHERE userid % 7 = 0."""
    work = work or new_work_dir(spark, "dml_update_where")
    table = table_on(user_snapshots(spark, root), "2025-09-30")
    after, changes = update_where(
        table, F.col(KEY) % 7 == 0,
        {"name": F.concat(F.col("name"), F.lit("-update1")),
         "modifiedtime": F.to_timestamp(F.lit(at))}, version=1, commit_ts=at)
    return run_statement(spark, work, after, changes)


def q_dml_delete_where(spark: SparkSession, root: str, work: str | None = None,
                       at: str = "2025-10-01T00:00:00Z") -> DataFrame:
    """DELETE WHERE city < 'M' (binary order); rows with a null city are kept."""
    work = work or new_work_dir(spark, "dml_delete_where")
    table = table_on(user_snapshots(spark, root), "2025-09-30")
    after, changes = delete_where(table, F.col("city") < F.lit("M"), version=1, commit_ts=at)
    return run_statement(spark, work, after, changes)


def q_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Row-level change rows derived by comparing consecutive full snapshots."""
    return snapshot_diff(user_snapshots(spark, root))


def q_snapshot_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated, deleted and unchanged users between consecutive snapshots."""
    return snapshot_change_counts(user_snapshots(spark, root))


def q_snapshot_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """History table of users built from successive full snapshots."""
    return snapshot_history(user_snapshots(spark, root))


def q_random_change_times(spark: SparkSession, root: str, start: str = "2022-01-01T00:00:00Z",
                          end: str = "2022-12-31T23:59:59Z", seed: int = 42) -> DataFrame:
    """A repeatable random whole-second time in [start, end] for every user of the last snapshot."""
    users = (user_snapshots(spark, root).where(F.col(DATE) == F.to_date(F.lit("2025-09-30")))
             .select(KEY).distinct())
    return users.select(KEY, random_whole_second(F.col(KEY), start, end, seed).alias("random_time"))


# Reference SQL (DuckDB) used by the tests.
SNAPSHOT_DIFF_SQL = """
WITH s AS (SELECT DISTINCT snapshot_date, userid, name, city, modifiedtime FROM user_snapshots),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM s)),
p AS (
  SELECT d.snapshot_date, coalesce(a.userid, b.userid) AS userid,
         a.userid IS NOT NULL AS has_a, b.userid IS NOT NULL AS has_b,
         a.name AS an, a.city AS ac, a.modifiedtime AS am, b.name AS bn, b.city AS bc, b.modifiedtime AS bm
  FROM d JOIN s a ON a.snapshot_date = d.snapshot_date
  FULL OUTER JOIN s b ON b.snapshot_date = d.prev AND b.userid = a.userid
  WHERE d.prev IS NOT NULL)
SELECT * FROM (
  SELECT snapshot_date, userid, 'insert' AS _change_type, an AS name, ac AS city, am AS modifiedtime FROM p WHERE NOT has_b AND has_a
  UNION ALL
  SELECT snapshot_date, userid, 'update_preimage', bn, bc, bm FROM p WHERE has_a AND has_b
    AND (an IS DISTINCT FROM bn OR ac IS DISTINCT FROM bc OR am IS DISTINCT FROM bm)
  UNION ALL
  SELECT snapshot_date, userid, 'update_postimage', an, ac, am FROM p WHERE has_a AND has_b
    AND (an IS DISTINCT FROM bn OR ac IS DISTINCT FROM bc OR am IS DISTINCT FROM bm))
UNION ALL
SELECT d.snapshot_date, b.userid, 'delete', b.name, b.city, b.modifiedtime
FROM d JOIN s b ON b.snapshot_date = d.prev
WHERE NOT EXISTS (SELECT 1 FROM s a WHERE a.snapshot_date = d.snapshot_date AND a.userid = b.userid)
"""
DML_UPDATE_WHERE_SQL = """
SELECT userid, CASE WHEN userid % 7 = 0 THEN name || '-update1' ELSE name END AS name, city,
       CASE WHEN userid % 7 = 0 THEN TIMESTAMPTZ '2025-10-01 00:00:00+00' ELSE modifiedtime END AS modifiedtime
FROM (SELECT DISTINCT userid, name, city, modifiedtime FROM user_snapshots
      WHERE snapshot_date = DATE '2025-09-30')
"""
DML_DELETE_WHERE_SQL = """
SELECT DISTINCT userid, name, city, modifiedtime FROM user_snapshots
WHERE snapshot_date = DATE '2025-09-30' AND NOT coalesce(city < 'M', false)
"""
SNAPSHOT_CHANGE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT snapshot_date, userid, name, city, modifiedtime FROM user_snapshots),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM s)),
a AS (SELECT s.*, d.prev FROM s JOIN d USING (snapshot_date) WHERE d.prev IS NOT NULL),
b AS (SELECT d.snapshot_date, s.userid, s.name, s.city, s.modifiedtime
      FROM s JOIN d ON s.snapshot_date = d.prev)
SELECT coalesce(a.snapshot_date, b.snapshot_date) AS snapshot_date,
       count(*) FILTER (WHERE b.userid IS NULL) AS inserts,
       count(*) FILTER (WHERE a.userid IS NOT NULL AND b.userid IS NOT NULL AND
         (a.name IS DISTINCT FROM b.name OR a.city IS DISTINCT FROM b.city
          OR a.modifiedtime IS DISTINCT FROM b.modifiedtime)) AS updates,
       count(*) FILTER (WHERE a.userid IS NULL) AS deletes,
       count(*) FILTER (WHERE a.userid IS NOT NULL AND b.userid IS NOT NULL AND NOT
         (a.name IS DISTINCT FROM b.name OR a.city IS DISTINCT FROM b.city
          OR a.modifiedtime IS DISTINCT FROM b.modifiedtime)) AS unchanged
FROM a FULL OUTER JOIN b ON a.snapshot_date = b.snapshot_date AND a.userid = b.userid
GROUP BY 1
"""
SNAPSHOT_HISTORY_SCD2_SQL = """
WITH s AS (SELECT DISTINCT snapshot_date, userid, name, city, modifiedtime FROM user_snapshots),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM s)),
gone AS (
  SELECT d.snapshot_date, b.userid, NULL AS name, NULL AS city,
         CAST(NULL AS TIMESTAMPTZ) AS modifiedtime, true AS del
  FROM d JOIN s b ON b.snapshot_date = d.prev
  WHERE NOT EXISTS (SELECT 1 FROM s a WHERE a.snapshot_date = d.snapshot_date AND a.userid = b.userid)),
log AS (SELECT snapshot_date AS seq, userid, name, city, modifiedtime, false AS del FROM s
        UNION ALL SELECT * FROM gone),
e AS (
  SELECT *, CASE WHEN del OR lag(del, 1, true) OVER w OR name IS DISTINCT FROM lag(name) OVER w
                   OR city IS DISTINCT FROM lag(city) OVER w
                   OR modifiedtime IS DISTINCT FROM lag(modifiedtime) OVER w THEN 1 ELSE 0 END AS opens,
         lead(seq) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY userid ORDER BY seq)),
r AS (
  SELECT *, max(CASE WHEN opens = 1 THEN seq END) OVER w AS run_start,
         lead(opens, 1, 1) OVER w AS closes
  FROM e WINDOW w AS (PARTITION BY userid ORDER BY seq))
SELECT userid, name, city, modifiedtime, run_start AS valid_from, next_seq AS valid_to
FROM r WHERE closes = 1 AND NOT del
"""
