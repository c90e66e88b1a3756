"""Jobs over the users change log (``user_changes``).

The log holds one row per change event: user_id, name, city, operation (INSERT, UPDATE or
DELETE), sequence_num (orders a user's changes) and arrived_at. Rows arrive out of order and
some are delivered twice; one service account can hold a large share of all rows, so every
per-user ordered scan goes through :mod:`changelane.operators.keyed_order`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelane.functions.timestamps import utc_date
from changelane.operators import keyed_order as ko
from changelane.operators.scd import ChangeSpec, apply_scd1, apply_scd2
from changelane.session import new_work_dir
from changelane.sources.tables import user_changes, user_upserts

KEY = "user_id"
SEQ = "sequence_num"
IS_DELETE = "operation = 'DELETE'"

# Current state: deletes by exact operation text, bookkeeping columns left out.
SCD1_SPEC = ChangeSpec(keys=[KEY], sequence_by=SEQ, apply_as_deletes=IS_DELETE,
                       except_columns=["operation", SEQ, "arrived_at"])
# History with city overwritten in place.
SCD2_CITY_UNTRACKED_SPEC = ChangeSpec(keys=[KEY], sequence_by=SEQ, apply_as_deletes=IS_DELETE,
                                      except_columns=["operation", SEQ, "arrived_at"],
                                      track_history_except=["city"])
# History opening a version on any change of name or city.
SCD2_FULL_SPEC = ChangeSpec(keys=[KEY], sequence_by=SEQ, apply_as_deletes=IS_DELETE,
                            except_columns=["operation", SEQ, "arrived_at"])


def scd1_users(spark: SparkSession, root: str) -> DataFrame:
    """Current-state table of every live user: latest change per user unless it deletes."""
    return apply_scd1(user_changes(spark, root), SCD1_SPEC)


def scd2_users_city_untracked(spark: SparkSession, root: str) -> DataFrame:
    """History table where a city change overwrites the current version."""
    return apply_scd2(user_changes(spark, root), SCD2_CITY_UNTRACKED_SPEC)


def scd2_users_full_history(spark: SparkSession, root: str) -> DataFrame:
    """History table opening a version whenever name or city changes."""
    return apply_scd2(user_changes(spark, root), SCD2_FULL_SPEC)


# Upsert-only log: every row an upsert; sequence left out; city overwrites in history.
UPSERTS_SCD1_SPEC = ChangeSpec(keys=[KEY], sequence_by=SEQ, except_columns=[SEQ])
UPSERTS_SCD2_SPEC = ChangeSpec(keys=[KEY], sequence_by=SEQ, except_columns=[SEQ],
                               track_history_except=["city"])


def scd1_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Current-state table from the upsert-only log: the highest-sequence row per user."""
    return apply_scd1(user_upserts(spark, root), UPSERTS_SCD1_SPEC)


def scd2_upserts_city_untracked(spark: SparkSession, root: str) -> DataFrame:
    """History table from the upsert-only log, city overwriting the current version."""
    return apply_scd2(user_upserts(spark, root), UPSERTS_SCD2_SPEC)


def current_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live users per current city (null cities form one group)."""
    return (scd1_users(spark, root).groupBy("city")
            .agg(F.count(F.lit(1)).alias("users")))


def user_state_as_of(spark: SparkSession, root: str, as_of: int = 3_000_000_000_000_000) -> DataFrame:
    """Each user's state as of sequence ``as_of``, with the start of the version holding it.

    Only changes sequenced at or before ``as_of`` matter (the filter reaches the Parquet scan);
    the open versions of their history are the versions containing ``as_of``.
    """
    log = user_changes(spark, root).where(F.col(SEQ) <= F.lit(as_of))
    hist = apply_scd2(log, SCD2_CITY_UNTRACKED_SPEC)
    return (hist.where(F.col("valid_to").isNull())
            .select(KEY, "name", "city", F.col("valid_from").alias("since")))


def change_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct change row with the number of copies delivered."""
    log = user_changes(spark, root)
    return log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))


def _one_row_per_change(log: DataFrame) -> DataFrame:
    """Collapse exact copies. Rows sharing (user_id, sequence_num) are copies, so grouping on
    those two columns (partial aggregation first) is enough; the shuffle is spread by sequence
    even for a hot user."""
    others = [c for c in log.columns if c not in (KEY, SEQ)]
    return log.groupBy(KEY, SEQ).agg(*[F.first(c, ignorenulls=False).alias(c) for c in others])


def user_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-user counts of distinct changes by kind, sequence range and whether the user is live."""
    per_change = _one_row_per_change(user_changes(spark, root).select(KEY, SEQ, "operation"))
    op = F.col("operation")
    return (per_change.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(op == "INSERT").alias("inserts"),
        F.count_if(op == "UPDATE").alias("updates"),
        F.count_if(op == "DELETE").alias("deletes"),
        F.min(SEQ).alias("first_sequence"),
        F.max(SEQ).alias("last_sequence"),
        F.max(F.struct(F.col(SEQ), F.coalesce(op != "DELETE", F.lit(True)).alias("live")))
        .alias("_last"))
        .select(KEY, "changes", "inserts", "updates", "deletes", "first_sequence",
                "last_sequence", F.col("_last.live").alias("live")))


def _distinct_scan(log: DataFrame, order: str, fields: list[str]) -> DataFrame:
    """Distinct changes of each user in ``order`` with the previous and next change attached."""
    chunked, distinct = ko.ordered_distinct(log, [KEY], [order])
    return ko.with_neighbors(distinct, [KEY], [order], fields, edges_of=chunked)


def user_city_moves(spark: SparkSession, root: str) -> DataFrame:
    """Count moves between cities: consecutive upserts of a user with different non-null cities."""
    log = (user_changes(spark, root).select(KEY, SEQ, "city", "operation")
           .withColumn("_up", F.coalesce(F.col("operation") != "DELETE", F.lit(True))))
    scan = _distinct_scan(log, SEQ, ["_up", "city"])
    moves = scan.where(F.col("_prev").isNotNull() & F.col("_prev._up") & F.col("_up")
                       & F.col("_prev.city").isNotNull() & F.col("city").isNotNull()
                       & (F.col("_prev.city") != F.col("city")))
    return (moves.groupBy(F.col("_prev.city").alias("from_city"), F.col("city").alias("to_city"))
            .agg(F.count(F.lit(1)).alias("moves")))


def user_resurrections(spark: SparkSession, root: str) -> DataFrame:
    """Users deleted after having existed and later re-created, with how often it happened."""
    log = (user_changes(spark, root).select(KEY, SEQ, "operation")
           .withColumn("_up", F.coalesce(F.col("operation") != "DELETE", F.lit(True))))
    scan = _distinct_scan(log, SEQ, ["_up"])
    w = ko.chunk_window([KEY], [SEQ]).rowsBetween(Window.unboundedPreceding, -1)
    scan = (scan.withColumn("_up_seq", F.when(F.col("_up"), F.col(SEQ)))
            .withColumn("_local", F.max("_up_seq").over(w)))
    hits = scan.where(F.col("_up") & F.col("_prev").isNotNull() & ~F.col("_prev._up"))
    hits = ko.with_chunk_carry(hits, [KEY], summary_of=scan, value_col="_up_seq",
                               local_col="_local", out_col="_earlier_upsert")
    hits = hits.where(F.col("_earlier_upsert").isNotNull())
    return hits.groupBy(KEY).agg(F.count(F.lit(1)).alias("resurrections"),
                                 F.max(F.col(f"_prev.{SEQ}")).alias("last_delete"))


def late_changes(log: DataFrame) -> DataFrame:
    """Changes that arrived after a later change of the same user had already arrived.

    Two per-user scans: in arrival order, the largest sequence that arrived strictly earlier;
    in sequence order (descending), the earliest arrival among larger sequences.
    """
    base = log.select(KEY, SEQ, "operation", "arrived_at")
    # Scan 1: arrival order; strictly earlier arrivals only (a range frame on microseconds).
    c1, d1 = ko.ordered_distinct(base, [KEY], [SEQ])
    by_arrival = ko.assign_chunks(d1.drop(ko.CHUNK, ko.HOT), [KEY], "arrived_at")
    arr = F.unix_micros(F.col("arrived_at"))
    w1 = (Window.partitionBy(KEY, ko.CHUNK).orderBy(arr)
          .rangeBetween(Window.unboundedPreceding, -1))
    s1 = by_arrival.withColumn("_local_max", F.max(SEQ).over(w1))
    s1 = ko.with_chunk_carry(s1, [KEY], summary_of=s1, value_col=SEQ, local_col="_local_max",
                             out_col="overtaken_by")
    late = s1.where(F.col("overtaken_by") > F.col(SEQ)).drop(ko.CHUNK, ko.HOT, "_local_max")
    # Scan 2: sequence order; earliest arrival among strictly larger sequences.
    w2 = (Window.partitionBy(KEY, ko.CHUNK).orderBy(F.col(SEQ).desc())
          .rowsBetween(Window.unboundedPreceding, -1))
    s2 = d1.withColumn("_local_min", F.min("arrived_at").over(w2))
    s2 = ko.with_chunk_carry(s2, [KEY], summary_of=s2, value_col="arrived_at",
                             local_col="_local_min", out_col="_first_later", agg="min",
                             descending=True)
    s2 = s2.select(KEY, SEQ, "_first_later")
    out = late.join(s2, [KEY, SEQ], "inner")
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("_first_later")) / 1_000_000)
    return out.select(KEY, SEQ, "operation", "arrived_at", "overtaken_by",
                      delay.cast("long").alias("delay_seconds"))


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    """List changes that arrived after a later change of the same user had already arrived."""
    return late_changes(user_changes(spark, root))


def change_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrival volume by operation, with distinct changes, users and late changes."""
    log = user_changes(spark, root)
    day = utc_date(F.col("arrived_at")).alias("day")
    vol = (log.groupBy(day, "operation").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY, SEQ).alias("distinct_changes"),
        F.count_distinct(KEY).alias("users")))
    late = (late_changes(log).groupBy(utc_date(F.col("arrived_at")).alias("day"), "operation")
            .agg(F.count(F.lit(1)).alias("late_rows")))
    return (vol.join(late, ["day", "operation"], "left")
            .select("day", "operation", "rows", "distinct_changes", "users",
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))


def approx_daily_changed_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per arrival day (HyperLogLog++, relative error ``rsd``)."""
    return (user_changes(spark, root).groupBy(utc_date(F.col("arrived_at")).alias("day"))
            .agg(F.approx_count_distinct(KEY, rsd).alias("approx_users")))


def history_consistency(history: DataFrame, current: DataFrame, key: str = KEY,
                        compare: tuple[str, ...] = ("name", "city")) -> DataFrame:
    """Problems between a history table and a current-state table built from one log.

    Issues: only_in_history, only_in_current, values_differ (open version against current row,
    null-safe) and overlap (a version starting before the previous one ends). ``detail`` holds
    the valid_from of the offending version.
    """
    open_v = history.where(F.col("valid_to").isNull())
    h = open_v.select(key, F.struct(*compare).alias("_h"), F.col("valid_from").alias("_vf"))
    c = current.select(key, F.struct(*compare).alias("_c"))
    j = h.join(c, key, "full_outer")
    issue = (F.when(F.col("_c").isNull(), F.lit("only_in_history"))
             .when(F.col("_h").isNull(), F.lit("only_in_current"))
             .when(~F.col("_h").eqNullSafe(F.col("_c")), F.lit("values_differ")))
    mismatches = (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
                  .select(key, "issue", F.when(F.col("issue") != "only_in_current",
                                               F.col("_vf")).cast("long").alias("detail")))
    versions = history.select(key, "valid_from", "valid_to")
    chunked = ko.assign_chunks(versions, [key], "valid_from")
    nb = ko.with_neighbors(chunked, [key], ["valid_from"], ["valid_to"])
    overlap = nb.where(F.col("_prev").isNotNull() & (
        F.col("_prev.valid_to").isNull() | (F.col("_prev.valid_to") > F.col("valid_from"))))
    overlaps = overlap.select(key, F.lit("overlap").alias("issue"),
                              F.col("valid_from").cast("long").alias("detail"))
    return mismatches.unionByName(overlaps)


def history_current_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Check that the users history and current-state tables agree and versions never overlap.

    The history is written first, as the checks go through it more than once."""
    path = new_work_dir(spark, "users-history")
    scd2_users_city_untracked(spark, root).write.parquet(path)
    return history_consistency(spark.read.parquet(path), scd1_users(spark, root))


def create_log_table(spark: SparkSession, log: DataFrame, name: str, location: str) -> DataFrame:
    """Create a named change-log table from a query, with the source system's column names.

    The namespace is created if absent. Later references resolve column names ignoring case.
    """
    namespace = name.rsplit(".", 1)[0] if "." in name else None
    if namespace:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    view = "_changelane_ctas_source"
    log.createOrReplaceTempView(view)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}' AS "
              f"SELECT user_id AS userId, name, city, operation, sequence_num AS sequenceNum "
              f"FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(name)


def user_log_ctas(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The change log as table ``cdc_data.users`` (userId, name, city, operation, sequenceNum)."""
    location = location or new_work_dir(spark, "user_log_ctas")
    return create_log_table(spark, user_changes(spark, root), "cdc_data.users", location)


# Reference SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
SCD1_USERS_SQL = """
SELECT user_id, w.name AS name, w.city AS city FROM (
  SELECT user_id, max_by({'d': operation = 'DELETE', 'name': name, 'city': city}, sequence_num) AS w
  FROM (SELECT DISTINCT user_id, name, city, operation, sequence_num FROM user_changes)
  GROUP BY user_id)
WHERE NOT w.d
"""

SCD2_USERS_CITY_UNTRACKED_SQL = """
WITH log AS (
  SELECT DISTINCT user_id AS k, sequence_num AS seq, name AS tracked, city AS untracked,
         operation = 'DELETE' AS del FROM user_changes),
edges AS (
  SELECT *, CASE WHEN del OR lag(del, 1, true) OVER w
                   OR tracked IS DISTINCT FROM lag(tracked) OVER w THEN 1 ELSE 0 END AS opens,
         lead(seq) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY k ORDER BY seq)),
runs AS (
  SELECT *, max(CASE WHEN opens = 1 THEN seq END) OVER w AS run_start,
         lead(opens, 1, 1) OVER w AS closes
  FROM edges WINDOW w AS (PARTITION BY k ORDER BY seq))
SELECT k AS user_id, tracked AS name, untracked AS city, run_start AS valid_from,
       next_seq AS valid_to
FROM runs WHERE closes = 1 AND NOT del
"""

SCD1_UPSERTS_SQL = """
SELECT user_id, arg_max({'name': name, 'city': city}, sequence_num).name AS name,
       arg_max({'name': name, 'city': city}, sequence_num).city AS city
FROM (SELECT DISTINCT * FROM user_upserts) GROUP BY user_id
"""

SCD2_UPSERTS_CITY_UNTRACKED_SQL = """
WITH log AS (SELECT DISTINCT user_id AS k, sequence_num AS seq, name, city FROM user_upserts),
e AS (SELECT *, CASE WHEN lag(seq) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w
                     THEN 1 ELSE 0 END AS opens
      FROM log WINDOW w AS (PARTITION BY k ORDER BY seq)),
r AS (SELECT *, max(CASE WHEN opens = 1 THEN seq END) OVER w AS run_start,
             lead(opens, 1, 1) OVER w AS closes, lead(seq) OVER w AS next_seq
      FROM e WINDOW w AS (PARTITION BY k ORDER BY seq))
SELECT k AS user_id, name, city, run_start AS valid_from, next_seq AS valid_to
FROM r WHERE closes = 1
"""

SCD2_USERS_FULL_HISTORY_SQL = """
WITH log AS (
  SELECT DISTINCT user_id AS k, sequence_num AS seq, name, city,
         operation = 'DELETE' AS del FROM user_changes),
edges AS (
  SELECT *, CASE WHEN del OR lag(del, 1, true) OVER w
                   OR name IS DISTINCT FROM lag(name) OVER w
                   OR city IS DISTINCT FROM lag(city) OVER w THEN 1 ELSE 0 END AS opens,
         lead(seq) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY k ORDER BY seq)),
runs AS (
  SELECT *, max(CASE WHEN opens = 1 THEN seq END) OVER w AS run_start,
         lead(opens, 1, 1) OVER w AS closes
  FROM edges WINDOW w AS (PARTITION BY k ORDER BY seq))
SELECT k AS user_id, name, city, run_start AS valid_from, next_seq AS valid_to
FROM runs WHERE closes = 1 AND NOT del
"""

CURRENT_CITY_COUNTS_SQL = f"""
SELECT city, count(*) AS users FROM ({SCD1_USERS_SQL}) GROUP BY city
"""

USER_STATE_AS_OF_SQL = """
WITH log AS (
  SELECT DISTINCT user_id AS k, sequence_num AS seq, name AS tracked, city AS untracked,
         operation = 'DELETE' AS del FROM user_changes WHERE sequence_num <= 3000000000000000),
edges AS (
  SELECT *, CASE WHEN del OR lag(del, 1, true) OVER w
                   OR tracked IS DISTINCT FROM lag(tracked) OVER w THEN 1 ELSE 0 END AS opens,
         lead(seq) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY k ORDER BY seq)),
runs AS (
  SELECT *, max(CASE WHEN opens = 1 THEN seq END) OVER w AS run_start
  FROM edges WINDOW w AS (PARTITION BY k ORDER BY seq))
SELECT k AS user_id, tracked AS name, untracked AS city, run_start AS since
FROM runs WHERE next_seq IS NULL AND NOT del
"""

CHANGE_LOG_DEDUP_SQL = """
SELECT user_id, name, city, operation, sequence_num, arrived_at, count(*) AS copies
FROM user_changes GROUP BY ALL
"""

USER_CHANGE_SUMMARY_SQL = """
SELECT user_id, count(*) AS changes,
       count(*) FILTER (WHERE operation = 'INSERT') AS inserts,
       count(*) FILTER (WHERE operation = 'UPDATE') AS updates,
       count(*) FILTER (WHERE operation = 'DELETE') AS deletes,
       min(sequence_num) AS first_sequence, max(sequence_num) AS last_sequence,
       arg_max(coalesce(operation <> 'DELETE', true), sequence_num) AS live
FROM (SELECT DISTINCT user_id, sequence_num, operation FROM user_changes)
GROUP BY user_id
"""

USER_CITY_MOVES_SQL = """
WITH d AS (SELECT DISTINCT user_id, sequence_num, city,
                  coalesce(operation <> 'DELETE', true) AS up FROM user_changes),
p AS (SELECT *, lag(city) OVER w AS pcity, lag(up) OVER w AS pup
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY sequence_num))
SELECT pcity AS from_city, city AS to_city, count(*) AS moves FROM p
WHERE pup AND up AND pcity IS NOT NULL AND city IS NOT NULL AND pcity <> city
GROUP BY ALL
"""

USER_RESURRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT user_id, sequence_num,
                  coalesce(operation <> 'DELETE', true) AS up FROM user_changes),
p AS (SELECT *, lag(up) OVER w AS pup, lag(sequence_num) OVER w AS pseq,
             count(*) FILTER (WHERE up) OVER (PARTITION BY user_id ORDER BY sequence_num
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ups_before
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY sequence_num))
SELECT user_id, count(*) AS resurrections, max(pseq) AS last_delete FROM p
WHERE up AND NOT pup AND ups_before > 0 GROUP BY user_id
"""

LATE_CHANGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT user_id, sequence_num, operation, arrived_at FROM user_changes),
s AS (
  SELECT *,
    max(sequence_num) OVER (PARTITION BY user_id ORDER BY epoch_us(arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken_by,
    min(arrived_at) OVER (PARTITION BY user_id ORDER BY sequence_num
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS first_later
  FROM d)
SELECT user_id, sequence_num, operation, arrived_at, overtaken_by,
       CAST(floor((epoch_us(arrived_at) - epoch_us(first_later)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM s WHERE overtaken_by > sequence_num
"""

APPROX_DAILY_CHANGED_USERS_SQL = """
SELECT CAST(arrived_at AS DATE) AS day, count(DISTINCT user_id) AS approx_users
FROM user_changes GROUP BY 1
"""

CHANGE_VOLUME_DAILY_SQL = f"""
WITH late AS ({LATE_CHANGE_REPORT_SQL}),
l AS (SELECT CAST(arrived_at AS DATE) AS day, operation, count(*) AS late_rows FROM late GROUP BY ALL),
v AS (SELECT CAST(arrived_at AS DATE) AS day, operation, count(*) AS rows,
             count(DISTINCT (user_id, sequence_num)) AS distinct_changes,
             count(DISTINCT user_id) AS users
      FROM user_changes GROUP BY ALL)
SELECT v.day, v.operation, rows, distinct_changes, users, coalesce(late_rows, 0) AS late_rows
FROM v LEFT JOIN l ON v.day = l.day AND v.operation = l.operation
"""
