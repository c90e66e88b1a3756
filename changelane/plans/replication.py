"""Replication jobs: change feed -> bookmarked CSV batches -> file stream -> SCD replicas.

The export half (:mod:`changelane.plans.export`) publishes pending feed changes as named CSV
batches in a landing folder. The ingest half reads each new landing file once as a stream and
applies every micro-batch to a current-state (SCD 1) and/or history (SCD 2) replica keyed by
userid and sequenced by modifiedtime; equal modifiedtime values are ordered by commit: by the batch
file's counter, then by the place in the file, which lists later commits first. Rows without a
modifiedtime are set aside, or rank below all others where a job asks for them. Deletes are recognised by operation ignoring case.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.functions.batch_names import BATCH_NAME_PATTERN
from changelane.operators.scd import ChangeSpec, apply_scd1
from changelane.plans import export as ex
from changelane.plans import feed as fd
from changelane.plans import snapshots as sn
from changelane.session import new_work_dir
from changelane.sources import csv_format, storage
from changelane.sources.tables import export_control, user_feed, user_snapshots
from changelane.streaming.scd_stream import (ScdStreamSink, TargetTable, declare_target,
                                             read_target, run_to_end)

FEED_SOURCE = "cdc_data.user_feed"
ACCOUNT_SOURCE = "cdc_data.account_feed"
BATCH_SOURCE, BATCH_ORDER, LINE_ORDER, TIME_ORDER = "_batch_source", "_batch_file", "_line", "_time"
UNTIMED = "timestamp '0001-01-01 00:00:00Z'"  # stands for a missing time in the order of changes

# Ingest: key userid, sequence modifiedtime then commit order; operation left out.
INGEST_SPEC = ChangeSpec(keys=["userid"], sequence_by=[TIME_ORDER, BATCH_ORDER, LINE_ORDER],
                         apply_as_deletes="lower(operation) = 'delete'",
                         except_columns=["operation", BATCH_SOURCE, TIME_ORDER, BATCH_ORDER, LINE_ORDER])
# The same for batches of several sources, whose user ids do not mix.
SOURCES_SPEC = replace(INGEST_SPEC, keys=[BATCH_SOURCE, "userid"],
                       except_columns=["operation", TIME_ORDER, BATCH_ORDER, LINE_ORDER])
SCD1_COMMENT = "Current-state replica of the user table (SCD type 1)."
SCD2_COMMENT = "History replica of the user table (SCD type 2)."
SILVER = {"quality": "silver"}
SCD1_DDL = "userid BIGINT, modifiedtime TIMESTAMP, name STRING, city STRING"
SCD2_DDL = ("userid BIGINT, modifiedtime TIMESTAMP, name STRING, city STRING, "
            "valid_from TIMESTAMP, valid_to TIMESTAMP")


def exporter(spark: SparkSession, root: str, work: str) -> ex.FeedExporter:
    """The user feed's exporter, keeping control table, landing and staging under ``work``."""
    return ex.FeedExporter(spark, user_feed(spark, root), f"{work}/control", f"{work}/landing",
                           f"{work}/staging", FEED_SOURCE, seed_control=export_control(spark, root),
                           table_name="cdc_data.control_table")


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                   untimed: bool = False) -> DataFrame:
    """New landing files as a stream, each row tagged with its batch's source and counter.

    Rows without a modifiedtime have no place in the order of changes, or with ``untimed`` the lowest."""
    src = csv_format.read_csv_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    # A batch is a file or a folder of files. Searching the whole path for every row would cost more than reading it.
    end = F.substring_index(F.col("_metadata.file_path"), "/", -2)
    batch = F.regexp_extract(end, r"([^/]+_[0-9]+\.csv)(/part-[^/]*)?$", 1)
    return src.withColumns({BATCH_SOURCE: F.regexp_extract(batch, BATCH_NAME_PATTERN, 1),
                            BATCH_ORDER: F.regexp_extract(batch, BATCH_NAME_PATTERN, 2).cast("decimal(38,0)"),
                            TIME_ORDER: F.coalesce("modifiedtime", F.expr(UNTIMED)) if untimed else F.col("modifiedtime")})


def ingest(spark: SparkSession, landing: str, work: str, scd1: bool = True, scd2: bool = True,
           max_files_per_trigger: int | None = None,
           untimed: bool = False) -> tuple[TargetTable | None, TargetTable | None]:
    """Drain the landing folder into the replicas; progress is kept in ``work``/checkpoint. Changes without
    a modifiedtime are set aside unless ``untimed``."""
    t1 = TargetTable("cdc_data.customer_silver_scd_type_1", f"{work}/scd1", SCD1_COMMENT, SILVER) if scd1 else None
    t2 = TargetTable("cdc_data.customer_silver_scd_type_2", f"{work}/scd2", SCD2_COMMENT, SILVER) if scd2 else None
    if t1:
        declare_target(spark, t1, SCD1_DDL)
    if t2:
        declare_target(spark, t2, SCD2_DDL)
    sink = ScdStreamSink(spark, f"{work}/state", INGEST_SPEC, scd1=t1, scd2=t2,
                         set_aside_invalid=True, line_order=LINE_ORDER)
    run_to_end(landing_stream(spark, landing, max_files_per_trigger, untimed), sink, f"{work}/checkpoint")
    return t1, t2


def scd1_columns(df: DataFrame) -> DataFrame:
    return df.select("userid", "name", "city", "modifiedtime")


def scd2_columns(df: DataFrame) -> DataFrame:
    return df.select("userid", "name", "city", "modifiedtime",
                     *[F.nullif(c, F.expr(UNTIMED)).alias(c) for c in ("valid_from", "valid_to")])


def q_feed_export_batch(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Whole export job: bookmark -> pending changes -> next named CSV batch -> new bookmark.
    Returns the rows of the published batch, read back."""
    work = work or new_work_dir(spark, "feed_export_batch")
    exp = exporter(spark, root, work)
    rnd = exp.export_once()
    if rnd is None:
        return spark.createDataFrame([], csv_format.CHANGE_LOG_SCHEMA)
    return csv_format.read_csv(spark, f"{work}/landing/{rnd.file_name}")


def q_control_advance(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The control table after all pending changes of the user feed were exported as one batch."""
    work = work or new_work_dir(spark, "control_advance")
    exp = exporter(spark, root, work)
    exp.export_once()
    return exp.control()


def q_feed_export_catchup(spark: SparkSession, root: str, work: str | None = None,
                          max_commits: int = 1000) -> DataFrame:
    """Export the backlog as bounded batches, one row per round."""
    work = work or new_work_dir(spark, "feed_export_catchup")
    exp = exporter(spark, root, work)
    return ex.rounds_frame(spark, exp.catch_up(max_commits))


def q_feed_ingest_scd1(spark: SparkSession, root: str, work: str | None = None,
                       max_commits: int = 1000, untimed: bool = False) -> DataFrame:
    """Exported CSV batches streamed into the current-state replica. Changes without a modifiedtime are set
    aside; with ``untimed`` they count as older than all others."""
    work = work or new_work_dir(spark, "feed_ingest_scd1")
    exporter(spark, root, work).catch_up(max_commits)
    t1, _ = ingest(spark, f"{work}/landing", f"{work}/ingest", scd1=True, scd2=False, untimed=untimed)
    return scd1_columns(read_target(spark, t1))


def q_feed_ingest_null_sequence(spark: SparkSession, root: str, work: str | None = None,
                                max_commits: int = 1000) -> DataFrame:
    """The current-state replica, with how many exported changes of each user had no time."""
    work = work or new_work_dir(spark, "feed_ingest_null_sequence")
    current = q_feed_ingest_scd1(spark, root, work, max_commits, untimed=True)
    untimed = (csv_format.read_csv(spark, f"{work}/landing").where(F.col("modifiedtime").isNull())
               .groupBy("userid").agg(F.count(F.lit(1)).alias("untimed_changes")))
    return current.join(untimed, "userid", "left").select(
        *current.columns, F.coalesce("untimed_changes", F.lit(0)).cast("long").alias("untimed_changes"))


def q_feed_ingest_scd2(spark: SparkSession, root: str, work: str | None = None,
                       max_commits: int = 1000) -> DataFrame:
    """Exported CSV batches streamed into the history replica."""
    work = work or new_work_dir(spark, "feed_ingest_scd2")
    exporter(spark, root, work).catch_up(max_commits)
    _, t2 = ingest(spark, f"{work}/landing", f"{work}/ingest", scd1=False, scd2=True)
    return scd2_columns(read_target(spark, t2))


def q_feed_replication(spark: SparkSession, root: str, work: str | None = None,
                       max_commits: int = 1000) -> DataFrame:
    """Export everything pending (bounded batches, as often as changes are pending), then one
    stream feeding both replicas from each micro-batch; returns the current-state replica (the
    history replica is written beside it, as table cdc_data.customer_silver_scd_type_2)."""
    work = work or new_work_dir(spark, "feed_replication")
    exporter(spark, root, work).catch_up(max_commits)
    t1, _ = ingest(spark, f"{work}/landing", f"{work}/ingest")
    return scd1_columns(read_target(spark, t1))


def replicate_sources(spark: SparkSession, feeds: dict[str, DataFrame], control: DataFrame, work: str) -> DataFrame:
    """Export what is pending of every source in ``feeds`` that ``control`` lists, one batch each, and keep one
    current-state replica of all: delta_table_name, userid, name, city, modifiedtime."""
    listed = {r[0] for r in ex.chosen_rows(control).where(F.col("_source").isin([n.lower() for n in feeds])).select("_source").collect()}
    for name, feed in feeds.items():
        if name.lower() in listed:
            ex.FeedExporter(spark, feed, f"{work}/control", f"{work}/landing", f"{work}/staging", name, seed_control=control).export_once()
    target = TargetTable("cdc_data.replicas", f"{work}/replicas", "Current-state replicas of all registered sources.", SILVER)
    declare_target(spark, target, f"{BATCH_SOURCE} STRING, {SCD1_DDL}")
    if storage.exists(spark, f"{work}/landing"):
        sink = ScdStreamSink(spark, f"{work}/state", SOURCES_SPEC, scd1=target, set_aside_invalid=True, line_order=LINE_ORDER)
        run_to_end(landing_stream(spark, f"{work}/landing", untimed=True), sink, f"{work}/checkpoint")
    rows = read_target(spark, target)
    rows = spark.table(target.name) if rows is None else rows
    prefixes = ex.chosen_rows(storage.read_latest(spark, f"{work}/control") if listed else control).select(
        "_source", F.regexp_extract(ex.FILE, BATCH_NAME_PATTERN, 1).alias(BATCH_SOURCE))
    names = spark.createDataFrame([(n, n.lower()) for n in feeds], "delta_table_name string, _source string").join(prefixes, "_source")
    return rows.join(F.broadcast(names), BATCH_SOURCE).select("delta_table_name", "userid", "name", "city", "modifiedtime")


def replicate_registered_sources(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Whole replication of two sources: the user feed, and the accounts, whose changes come from comparing
    snapshots and count as committed at midnight of their day."""
    day = F.col(sn.DATE)
    accounts = sn.snapshot_diff(user_snapshots(spark, root)).withColumns({
        fd.VERSION: F.unix_date(day).cast("long"), fd.COMMIT_TS: F.timestamp_seconds(F.unix_date(day) * F.lit(86400))})
    return replicate_sources(spark, {FEED_SOURCE: user_feed(spark, root), ACCOUNT_SOURCE: accounts}, export_control(spark, root),
                             work or new_work_dir(spark, "replicate_registered_sources"))


def reconcile(replica: DataFrame, source: DataFrame, feed: DataFrame) -> DataFrame:
    """Differences between a replica and the source's true state, flagged when back-dated
    edits explain them."""
    r = replica.select("userid", F.struct(*fd.IMAGE).alias("_r"))
    s = source.select("userid", F.struct(*fd.IMAGE).alias("_s"))
    issue = (F.when(F.col("_r").isNull(), F.lit("missing_in_replica"))
             .when(F.col("_s").isNull(), F.lit("extra_in_replica"))
             .when(~F.col("_r").eqNullSafe(F.col("_s")), F.lit("values_differ")))
    diffs = r.join(s, "userid", "full_outer").withColumn("issue", issue).where(F.col("issue").isNotNull())
    back = fd.backdated_users(feed).withColumn("backdated", F.lit(True))
    return (diffs.join(back, "userid", "left")
            .select("userid", "issue", F.coalesce("backdated", F.lit(False)).alias("backdated")))


def q_replica_reconcile(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Compare the CSV-fed current-state replica with the source table's current contents."""
    work = work or new_work_dir(spark, "replica_reconcile")
    replica = q_feed_ingest_scd1(spark, root, work)
    feed = user_feed(spark, root)
    return reconcile(replica, fd.state_as_of_version(feed), feed)


def q_feed_csv_roundtrip(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the feed's change log as CSV batches and read them back as a stream of files.

    The log is range-partitioned by its ordering, so the number of files grows with the data;
    writer and reader share one schema and option set."""
    work = work or new_work_dir(spark, "feed_csv_roundtrip")
    csv_format.write_csv(fd.feed_to_change_log(user_feed(spark, root)), f"{work}/batches")
    stream = csv_format.read_csv_stream(spark, f"{work}/batches")
    q = (stream.writeStream.format("parquet").option("path", f"{work}/readback")
         .option("checkpointLocation", f"{work}/readback_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{work}/readback")


def replica_from_feed(feed: DataFrame, key: str) -> DataFrame:
    """Current-state copy of a table from its change feed through the export's change-log
    form: pre-images dropped, deletes stamped with their commit time, latest modifiedtime wins
    (later commit on ties), deletes recognised ignoring case."""
    payload = [c for c in feed.columns if c not in (fd.TYPE, fd.VERSION, fd.COMMIT_TS)]
    op = F.when(F.col(fd.TYPE) == "update_postimage", F.lit("update")).otherwise(F.col(fd.TYPE))
    mtime = F.when(F.col(fd.TYPE) == "delete", F.col(fd.COMMIT_TS)).otherwise(F.col("modifiedtime"))
    log = (feed.where(F.col(fd.TYPE) != "update_preimage")
           .select(*[mtime.alias(c) if c == "modifiedtime" else F.col(c) for c in payload],
                   op.alias("operation"), F.col(fd.VERSION)))
    spec = ChangeSpec(keys=[key], sequence_by=["modifiedtime", fd.VERSION],
                      apply_as_deletes="lower(operation) = 'delete'",
                      except_columns=["operation", fd.VERSION])
    return apply_scd1(log, spec).select(*payload)


def q_pending_changes_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per registered source: bookmark, next batch name and rows waiting for export."""
    return ex.pending_lookup(export_control(spark, root), user_feed(spark, root), FEED_SOURCE)


def q_next_batch_name(spark: SparkSession, root: str) -> DataFrame:
    """The next batch file name of every control row."""
    return ex.next_batch_names(export_control(spark, root))


DEFAULT_SOURCES = ["cdc_data.user_feed", "cdc_data.user_upserts", "cdc_data.inventory_feed"]


def q_register_feed_sources(spark: SparkSession, root: str, work: str | None = None,
                            names: list[str] | None = None) -> DataFrame:
    """Register sources with a far-past bookmark and batch 0, skipping those present."""
    work = work or new_work_dir(spark, "register_feed_sources")
    spark.sql("CREATE SCHEMA IF NOT EXISTS cdc_data")
    spark.sql(ex.control_ddl("cdc_data.export_control", f"{work}/declared"))
    control_root = f"{work}/control"
    current = storage.read_latest(spark, control_root)
    if current is None:
        current = export_control(spark, root)
    updated = ex.register_sources(current, names or DEFAULT_SOURCES)
    version = (storage.latest_version(spark, control_root) or 0) + 1
    path = storage.write_version(updated, control_root, version)
    storage.publish_table(spark, "cdc_data.export_control", path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) used by the tests.
_FEED_LOG_SQL = """
  SELECT userid, name, city,
         CASE WHEN _change_type = 'delete' THEN _commit_timestamp ELSE modifiedtime END AS modifiedtime,
         _change_type = 'delete' AS del, _commit_version AS v
  FROM user_feed WHERE _change_type <> 'update_preimage'
    AND (_change_type = 'delete' OR modifiedtime IS NOT NULL)
"""
FEED_INGEST_SCD1_SQL = f"""
WITH log AS ({_FEED_LOG_SQL})
SELECT userid, w.name AS name, w.city AS city, w.m AS modifiedtime FROM (
  SELECT userid, arg_max({{'d': del, 'name': name, 'city': city, 'm': modifiedtime}},
                         {{'m': modifiedtime, 'v': v}}) AS w
  FROM log GROUP BY userid) WHERE NOT w.d
"""
FEED_INGEST_SCD2_SQL = f"""
WITH log AS ({_FEED_LOG_SQL}),
e AS (
  SELECT *, CASE WHEN del OR lag(del, 1, true) OVER w
                   OR name IS DISTINCT FROM lag(name) OVER w
                   OR city IS DISTINCT FROM lag(city) OVER w
                   OR modifiedtime IS DISTINCT FROM lag(modifiedtime) OVER w THEN 1 ELSE 0 END AS opens,
         lead(modifiedtime) OVER w AS next_seq
  FROM log WINDOW w AS (PARTITION BY userid ORDER BY modifiedtime, v)),
r AS (
  SELECT *, max(CASE WHEN opens = 1 THEN modifiedtime END) OVER (PARTITION BY userid
              ORDER BY modifiedtime, v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
         lead(opens, 1, 1) OVER (PARTITION BY userid ORDER BY modifiedtime, v) AS closes
  FROM e)
SELECT userid, name, city, modifiedtime, run_start AS valid_from, next_seq AS valid_to
FROM r WHERE closes = 1 AND NOT del
"""
FEED_EXPORT_BATCH_SQL = """
SELECT userid, name, city,
       CASE WHEN _change_type = 'delete' THEN _commit_timestamp ELSE modifiedtime END AS modifiedtime,
       CASE _change_type WHEN 'update_postimage' THEN 'update' ELSE _change_type END AS operation
FROM user_feed
WHERE _change_type <> 'update_preimage' AND _commit_timestamp > TIMESTAMPTZ '2000-01-01 00:00:00+00'
"""
PENDING_CHANGES_LOOKUP_SQL = """
WITH c AS (
  SELECT lower(delta_table_name) AS src,
         arg_max({'n': delta_table_name, 'b': processed_end_timestamp, 'f': change_data_feed_file_name},
                 {'b': coalesce(processed_end_timestamp, TIMESTAMPTZ '0001-01-01 00:00:00+00'),
                  'w': coalesce(current_timestamp, TIMESTAMPTZ '0001-01-01 00:00:00+00'),
                  'n': delta_table_name, 'f': change_data_feed_file_name}) AS r
  FROM export_control GROUP BY 1),
f AS (SELECT r.b AS bm FROM c WHERE src = 'cdc_data.user_feed')
SELECT r.n AS delta_table_name, r.b AS processed_end_timestamp, r.f AS change_data_feed_file_name,
       regexp_extract(r.f, '^(.*)_([0-9]+)\\.csv$', 1) || '_' ||
       lpad(CAST(CAST(regexp_extract(r.f, '^(.*)_([0-9]+)\\.csv$', 2) AS HUGEINT) + 1 AS VARCHAR),
            CAST(greatest(9, length(CAST(CAST(regexp_extract(r.f, '^(.*)_([0-9]+)\\.csv$', 2) AS HUGEINT) + 1
                                          AS VARCHAR))) AS INTEGER), '0') || '.csv' AS next_file_name,
       CASE WHEN src = 'cdc_data.user_feed' THEN
         (SELECT count(*) FROM user_feed, f WHERE _change_type <> 'update_preimage'
            AND (f.bm IS NULL OR _commit_timestamp > f.bm)) END AS pending_rows
FROM c
"""
FEED_EXPORT_CATCHUP_SQL = """
WITH p AS (SELECT * FROM user_feed WHERE _change_type <> 'update_preimage'
             AND _commit_timestamp > TIMESTAMPTZ '2000-01-01 00:00:00+00'),
v AS (SELECT _commit_version, CAST(ceil(dense_rank() OVER (ORDER BY _commit_version) / 1000.0) AS INT) AS round
      FROM (SELECT DISTINCT _commit_version FROM p))
SELECT round, 'cdf_cdc_data_user_feed_' || lpad(CAST(round AS VARCHAR), 9, '0') || '.csv' AS file_name,
       min(p._commit_version) AS first_version, max(p._commit_version) AS last_version,
       count(*) AS rows, max(_commit_timestamp) AS bookmark
FROM p JOIN v USING (_commit_version) GROUP BY round
"""
REPLICA_RECONCILE_SQL = f"""
WITH r AS ({FEED_INGEST_SCD1_SQL}),
s AS (
  SELECT userid, l.name AS name, l.city AS city, l.modifiedtime AS modifiedtime FROM (
    SELECT userid, arg_max({{'d': _change_type = 'delete', 'name': name, 'city': city,
                            'modifiedtime': modifiedtime}}, _commit_version) AS l
    FROM user_feed WHERE _change_type <> 'update_preimage' GROUP BY userid) WHERE NOT l.d),
x AS (SELECT userid, _commit_version AS v, modifiedtime AS m, _change_type AS t
      FROM user_feed WHERE _change_type <> 'update_preimage'),
b AS (SELECT DISTINCT userid FROM (
        SELECT *, max(m) OVER (PARTITION BY userid ORDER BY v
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM x)
      WHERE t IN ('insert', 'update_postimage') AND m < pm),
d AS (
  SELECT coalesce(r.userid, s.userid) AS userid,
         CASE WHEN r.userid IS NULL THEN 'missing_in_replica'
              WHEN s.userid IS NULL THEN 'extra_in_replica' ELSE 'values_differ' END AS issue
  FROM r FULL OUTER JOIN s ON r.userid = s.userid
  WHERE r.userid IS NULL OR s.userid IS NULL OR r.name IS DISTINCT FROM s.name
     OR r.city IS DISTINCT FROM s.city OR r.modifiedtime IS DISTINCT FROM s.modifiedtime)
SELECT d.userid, d.issue, b.userid IS NOT NULL AS backdated FROM d LEFT JOIN b ON d.userid = b.userid
"""
