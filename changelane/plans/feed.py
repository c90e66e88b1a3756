"""Jobs over the change feed of a mutable user table (``user_feed``).

A feed row is one row image per commit: ``insert``, ``update_preimage``/``update_postimage`` or
``delete`` (carrying the old values), with ``_commit_version`` and ``_commit_timestamp``. Reading
from a version or a time onward is a filter that Catalyst pushes into the Parquet scan; states
at a version are per-user maxima over commit order (partial aggregates, safe for hot users).
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelane.functions import timestamps as ts
from changelane.functions.timestamps import utc_date
from changelane.operators import keyed_order as ko
from changelane.operators.scd import ChangeSpec, apply_scd2
from changelane.session import new_work_dir
from changelane.sources import storage
from changelane.sources.tables import table_path, user_feed
from changelane.streaming.append_only import watch

KEY = "userid"
VERSION = "_commit_version"
COMMIT_TS = "_commit_timestamp"
TYPE = "_change_type"
IMAGE = ["name", "city", "modifiedtime"]


def changes_since_version(feed: DataFrame, version: int) -> DataFrame:
    """Feed rows committed at or after ``version`` (a pushed-down filter)."""
    return feed.where(F.col(VERSION) >= F.lit(version))


def changes_since_time(feed: DataFrame, start: str) -> DataFrame:
    """Feed rows committed at or after time ``start`` (ISO text, UTC)."""
    return feed.where(F.col(COMMIT_TS) >= F.to_timestamp(F.lit(start)))


def feed_to_change_log(feed: DataFrame, stamp_deletes: bool = False) -> DataFrame:
    """Drop before-images, call after-images 'update', newest first.

    With ``stamp_deletes`` a delete's modifiedtime becomes its commit time, so it never ties
    with the row it removes.
    """
    rows = feed.where(F.col(TYPE) != "update_preimage")
    op = F.when(F.col(TYPE) == "update_postimage", F.lit("update")).otherwise(F.col(TYPE))
    mtime = (F.when(F.col(TYPE) == "delete", F.col(COMMIT_TS)).otherwise(F.col("modifiedtime"))
             if stamp_deletes else F.col("modifiedtime"))
    return (rows.select(KEY, "name", "city", mtime.alias("modifiedtime"), op.alias("operation"))
            .orderBy(F.col("modifiedtime").desc()))


def commit_summary(feed: DataFrame) -> DataFrame:
    """Per commit: time and numbers of inserted, updated and deleted rows, and users touched."""
    t = F.col(TYPE)
    return feed.groupBy(VERSION).agg(
        F.max(COMMIT_TS).alias(COMMIT_TS),
        F.count_if(t == "insert").alias("inserts"),
        F.count_if(t == "update_postimage").alias("updates"),
        F.count_if(t == "delete").alias("deletes"),
        F.count_distinct(KEY).alias("users"))


def non_insert_commits(feed: DataFrame) -> DataFrame:
    """Commits holding any change other than an insert (they break an append-only requirement)."""
    t = F.col(TYPE)
    return (feed.where(t != "insert").groupBy(VERSION).agg(
        F.max(COMMIT_TS).alias(COMMIT_TS),
        F.count_if(t == "update_postimage").alias("updates"),
        F.count_if(t == "delete").alias("deletes")))


def state_as_of_version(feed: DataFrame, version: int | None = None) -> DataFrame:
    """The table after commit ``version`` (all commits when None): per user, the image of its
    latest change unless that change deletes. Commit order decides, never modifiedtime."""
    rows = feed.where(F.col(TYPE) != "update_preimage")
    if version is not None:
        rows = rows.where(F.col(VERSION) <= F.lit(version))
    last = F.max(F.struct(F.col(VERSION), (F.col(TYPE) == "delete").alias("_del"),
                          *[F.col(c) for c in IMAGE]))
    return (rows.groupBy(KEY).agg(last.alias("_l")).where(~F.col("_l._del"))
            .select(KEY, *[F.col(f"_l.{c}").alias(c) for c in IMAGE]))


def net_changes(feed: DataFrame, version_a: int, version_b: int) -> DataFrame:
    """Per user, the net change between the states at two versions (insert, delete, update)."""
    a = state_as_of_version(feed, version_a).select(KEY, F.struct(*IMAGE).alias("_a"))
    b = state_as_of_version(feed, version_b).select(KEY, F.struct(*IMAGE).alias("_b"))
    j = a.join(b, KEY, "full_outer")
    change = (F.when(F.col("_a").isNull(), F.lit("insert"))
              .when(F.col("_b").isNull(), F.lit("delete"))
              .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("update")))
    img = F.coalesce(F.col("_b"), F.col("_a"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(KEY, "change", *[img[c].alias(c) for c in IMAGE]))


# History by commit order: every image column tracked; deletes close the open version.
FEED_HISTORY_SPEC = ChangeSpec(keys=[KEY], sequence_by=VERSION,
                               apply_as_deletes=f"{TYPE} = 'delete'",
                               except_columns=[TYPE, VERSION, COMMIT_TS])


def history_by_version(feed: DataFrame) -> DataFrame:
    """True history of every row in commit order (SCD 2 keyed by userid, sequenced by version)."""
    rows = feed.where(F.col(TYPE) != "update_preimage")
    return apply_scd2(rows, FEED_HISTORY_SPEC, valid_from="valid_from_version",
                      valid_to="valid_to_version")


def time_columns(feed: DataFrame) -> DataFrame:
    """Epoch seconds, batch label, label read back, and microsecond text of the feed's times."""
    label = ts.batch_label(F.col(COMMIT_TS))
    return feed.select(KEY, VERSION, TYPE,
                       ts.epoch_seconds(F.col("modifiedtime")).alias("modified_epoch"),
                       label.alias("commit_label"),
                       ts.parse_label(label).alias("label_time"),
                       ts.micros_text(F.col("modifiedtime")).alias("modified_text"))


def edit_lag_seconds(feed: DataFrame) -> Column:
    return ((F.unix_micros(F.col(COMMIT_TS)) - F.unix_micros(F.col("modifiedtime")))
            / F.lit(1_000_000.0))


def edit_lag_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of commit time minus stamped modification time (seconds).

    ``percentile_approx`` keeps a bounded sketch per partition (relative rank error
    1/accuracy), so the whole feed never gathers in one place.
    """
    rows = feed.where(F.col(TYPE).isin("insert", "update_postimage"))
    q = F.percentile_approx(edit_lag_seconds(rows), [0.5, 0.9, 0.99], accuracy)
    return rows.agg(q.alias("_q")).select(F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                                          F.col("_q")[2].alias("p99"))


def live_users_daily(feed: DataFrame) -> DataFrame:
    """Live rows at the end of every day from the first to the last commit, and changes per day.

    Each change moves a user between live and not live; the per-user transitions come from a
    skew-aware ordered scan, are summed per day, and a running sum over the (small) day table
    gives the live count. Days without commits are filled from a generated date sequence.
    """
    rows = (feed.where(F.col(TYPE) != "update_preimage")
            .select(KEY, VERSION, COMMIT_TS, (F.col(TYPE) != "delete").alias("_live")))
    chunked, distinct = ko.ordered_distinct(rows, [KEY], [VERSION])
    nb = ko.with_neighbors(distinct, [KEY], [VERSION], ["_live"], edges_of=chunked)
    was = F.coalesce(F.col("_prev._live"), F.lit(False))
    delta = F.col("_live").cast("int") - was.cast("int")
    per_day = (nb.groupBy(utc_date(F.col(COMMIT_TS)).alias("day"))
               .agg(F.sum(delta).alias("_delta"), F.count(F.lit(1)).alias("changes")))
    day = utc_date(F.col(COMMIT_TS))
    bounds = rows.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    # One row per calendar day: the running sum needs them in order, in a single small task.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(per_day, "day", "left")
            .select("day", F.sum(F.coalesce("_delta", F.lit(0))).over(w).cast("long").alias("live_users"),
                    F.coalesce("changes", F.lit(0)).cast("long").alias("changes")))


def backdated_users(feed: DataFrame) -> DataFrame:
    """Users with an insert or after-image stamped earlier than an image committed before it."""
    rows = (feed.where(F.col(TYPE) != "update_preimage")
            .select(KEY, VERSION, "modifiedtime", F.col(TYPE).isin("insert", "update_postimage").alias("_up")))
    chunked, distinct = ko.ordered_distinct(rows, [KEY], [VERSION])
    w = ko.chunk_window([KEY], [VERSION]).rowsBetween(Window.unboundedPreceding, -1)
    scan = distinct.withColumn("_local", F.max("modifiedtime").over(w))
    # Rows whose chunk-local running maximum is empty take the maximum of earlier chunks.
    scan = ko.with_chunk_carry(scan, [KEY], summary_of=scan, value_col="modifiedtime",
                               local_col="_local", out_col="_max_before")
    return (scan.where(F.col("_up") & (F.col("modifiedtime") < F.col("_max_before")))
            .select(KEY).distinct())


# ----- jobs taking (spark, folder) -----

def q_changes_since_version(spark: SparkSession, root: str, version: int = 150_000) -> DataFrame:
    """Read the user table's row changes from a commit version onward."""
    return changes_since_version(user_feed(spark, root), version)


def q_changes_since_time(spark: SparkSession, root: str,
                         start: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Read the user table's row changes committed at or after a point in time."""
    return changes_since_time(user_feed(spark, root), start)


def q_feed_to_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The user feed as a change log, newest first."""
    return feed_to_change_log(user_feed(spark, root))


def q_feed_commit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per commit of the user table: time, inserts, updates, deletes and users touched."""
    return commit_summary(user_feed(spark, root))


def q_append_only_violations(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Commits that update or delete rows of a table required to be append-only.

    A stream over the table's feed runs first. The error that stops it, naming the first such commit, is kept
    in the work folder as ``stopped.txt``.
    """
    feed, work = user_feed(spark, root), work or new_work_dir(spark, "append_only_violations")
    try:
        # With a wildcard the table may be a file as well as a folder.
        watch(spark.readStream.schema(feed.schema).parquet(table_path(root, "user_feed") + "*"), f"{work}/checkpoint")
    except StreamingQueryException as stopped:
        if "not append-only" not in str(stopped):
            raise
        storage.write_text(spark, f"{work}/stopped.txt", str(stopped))
    return non_insert_commits(feed)


def q_replica_as_of_version(spark: SparkSession, root: str, version: int = 150_000) -> DataFrame:
    """The user table as it stood after a commit version."""
    return state_as_of_version(user_feed(spark, root), version)


def q_feed_net_changes(spark: SparkSession, root: str, version_a: int = 100_000,
                       version_b: int = 200_000) -> DataFrame:
    """Net effect per user between two commit versions."""
    return net_changes(user_feed(spark, root), version_a, version_b)


def q_scd2_feed_by_version(spark: SparkSession, root: str) -> DataFrame:
    """History of every user row in commit order, from the change feed."""
    return history_by_version(user_feed(spark, root))


def q_feed_time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Epoch seconds, batch labels and parsed times derived from the feed's timestamps."""
    return time_columns(user_feed(spark, root))


def q_feed_edit_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the delay between stamped modification time and commit."""
    return edit_lag_quantiles(user_feed(spark, root))


def q_feed_live_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Live rows at the end of each day and changes committed that day."""
    return live_users_daily(user_feed(spark, root))


# Reference SQL (DuckDB) used by the tests.
CHANGES_SINCE_VERSION_SQL = "SELECT * FROM user_feed WHERE _commit_version >= 150000"
CHANGES_SINCE_TIME_SQL = ("SELECT * FROM user_feed "
                          "WHERE _commit_timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'")
FEED_TO_CHANGE_LOG_SQL = """
SELECT userid, name, city, modifiedtime,
       CASE _change_type WHEN 'update_postimage' THEN 'update' ELSE _change_type END AS operation
FROM user_feed WHERE _change_type <> 'update_preimage'
"""
FEED_COMMIT_SUMMARY_SQL = """
SELECT _commit_version, max(_commit_timestamp) AS _commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(DISTINCT userid) AS users
FROM user_feed GROUP BY 1
"""
APPEND_ONLY_VIOLATIONS_SQL = """
SELECT _commit_version, max(_commit_timestamp) AS _commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes
FROM user_feed WHERE _change_type <> 'insert' GROUP BY 1
"""
REPLICA_AS_OF_VERSION_SQL = """
SELECT userid, l.name AS name, l.city AS city, l.modifiedtime AS modifiedtime FROM (
  SELECT userid, arg_max({'d': _change_type = 'delete', 'name': name, 'city': city,
                          'modifiedtime': modifiedtime}, _commit_version) AS l
  FROM user_feed WHERE _change_type <> 'update_preimage' AND _commit_version <= 150000
  GROUP BY userid) WHERE NOT l.d
"""
SCD2_FEED_BY_VERSION_SQL = """
WITH log AS (
  SELECT userid AS k, _commit_version AS seq, name, city, modifiedtime,
         _change_type = 'delete' AS del FROM user_feed WHERE _change_type <> 'update_preimage'),
edges AS (
  SELECT *, CASE WHEN del OR lag(del, 1, true) OVER w
                   OR name IS DISTINCT FROM lag(name) OVER w
                   OR city IS DISTINCT FROM lag(city) OVER w
                   OR modifiedtime IS DISTINCT FROM lag(modifiedtime) OVER w THEN 1 ELSE 0 END AS opens,
         lead(seq) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY k ORDER BY seq)),
runs AS (
  SELECT *, max(CASE WHEN opens = 1 THEN seq END) OVER w AS run_start,
         lead(opens, 1, 1) OVER w AS closes
  FROM edges WINDOW w AS (PARTITION BY k ORDER BY seq))
SELECT k AS userid, name, city, modifiedtime, run_start AS valid_from_version,
       next_seq AS valid_to_version
FROM runs WHERE closes = 1 AND NOT del
"""
FEED_TIME_COLUMNS_SQL = """
SELECT userid, _commit_version, _change_type,
       CAST(floor(epoch_us(modifiedtime) / 1000000) AS BIGINT) AS modified_epoch,
       strftime(_commit_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S') AS commit_label,
       date_trunc('second', _commit_timestamp) AS label_time,
       strftime(modifiedtime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS modified_text
FROM user_feed
"""
FEED_LIVE_USERS_DAILY_SQL = """
WITH r AS (
  SELECT userid, _commit_version, CAST(_commit_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         _change_type <> 'delete' AS live FROM user_feed WHERE _change_type <> 'update_preimage'),
d AS (
  SELECT day, CAST(live AS INT) - CAST(coalesce(lag(live) OVER (PARTITION BY userid
         ORDER BY _commit_version), false) AS INT) AS delta FROM r),
per_day AS (SELECT day, sum(delta) AS delta, count(*) AS changes FROM d GROUP BY day),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT days.day, CAST(sum(coalesce(delta, 0)) OVER (ORDER BY days.day) AS BIGINT) AS live_users,
       CAST(coalesce(changes, 0) AS BIGINT) AS changes
FROM days LEFT JOIN per_day USING (day)
"""
FEED_NET_CHANGES_SQL = """
WITH s AS (
  SELECT userid, _commit_version AS v, _change_type = 'delete' AS del, name, city, modifiedtime
  FROM user_feed WHERE _change_type <> 'update_preimage'),
a AS (SELECT userid, arg_max({'d': del, 'name': name, 'city': city, 'm': modifiedtime}, v) AS l
      FROM s WHERE v <= 100000 GROUP BY userid),
b AS (SELECT userid, arg_max({'d': del, 'name': name, 'city': city, 'm': modifiedtime}, v) AS l
      FROM s WHERE v <= 200000 GROUP BY userid),
aa AS (SELECT userid, l FROM a WHERE NOT l.d),
bb AS (SELECT userid, l FROM b WHERE NOT l.d)
SELECT coalesce(aa.userid, bb.userid) AS userid,
       CASE WHEN aa.userid IS NULL THEN 'insert' WHEN bb.userid IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(bb.l, aa.l).name AS name, coalesce(bb.l, aa.l).city AS city,
       coalesce(bb.l, aa.l).m AS modifiedtime
FROM aa FULL OUTER JOIN bb ON aa.userid = bb.userid
WHERE aa.userid IS NULL OR bb.userid IS NULL
   OR aa.l.name IS DISTINCT FROM bb.l.name OR aa.l.city IS DISTINCT FROM bb.l.city
   OR aa.l.m IS DISTINCT FROM bb.l.m
"""
