"""Streaming and incremental jobs keeping user tables current from the change logs.

Sources are append-only folders of Parquet files (a table's data files) read as streams; each
micro-batch goes through :class:`changelane.streaming.scd_stream.ScdStreamSink`. The batch
merges (``merge_*``) apply one new slice of the log to tables built from earlier slices, and the
daily replay applies the whole log one arrival day at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelane.functions.timestamps import utc_date
from changelane.operators.scd import ChangeSpec, apply_scd1, apply_scd2
from changelane.plans.bitemporal import versions_by_arrival
from changelane.plans.users import KEY, SCD1_SPEC, SCD2_CITY_UNTRACKED_SPEC
from changelane.session import new_work_dir
from changelane.sources import storage
from changelane.sources.buckets import BUCKET, BucketTable, bucket_of
from changelane.sources.tables import user_changes
from changelane.streaming.scd_stream import (ScdStreamSink, SourceGuard, TargetTable, declare_target, merge_scd1,
                                             merge_scd2, read_target, run_to_end, scd1_target)

USERS_DDL_SCD2 = "user_id BIGINT, name STRING, city STRING, valid_from BIGINT, valid_to BIGINT"
USERS_DDL_SCD1 = "user_id BIGINT, name STRING, city STRING"
ROUND, STANDS = "_round", "_stands"
# Changes of one round that a task writes at most, about.
CHANGES_PER_FILE = 1_000_000


def source_stream(spark: SparkSession, source_dir: str, schema, view: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only folder of Parquet files as a stream, optionally exposed as a named
    (unstored) temporary view."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(source_dir)
    if view:
        df.createOrReplaceTempView(view)
        df = spark.table(view)
    return df


def run_users_stream(spark: SparkSession, source_dir: str, schema, work: str, spec: ChangeSpec,
                     scd_type: int, name: str, guard: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into an SCD target kept under ``work``; returns the target.

    Progress is kept in ``work``/checkpoint, so calling again after new files arrive resumes
    where the last run stopped. A long backlog is taken in batches of more than ``max_files_per_trigger``
    files (:func:`changelane.sources.storage.files_per_batch`).
    """
    if max_files_per_trigger:
        max_files_per_trigger = storage.files_per_batch(spark, source_dir, max_files_per_trigger)
    target = TargetTable(name, f"{work}/target", f"Users table (SCD type {scd_type}).")
    declare_target(spark, target, USERS_DDL_SCD2 if scd_type == 2 else USERS_DDL_SCD1)
    sink = ScdStreamSink(spark, f"{work}/state", spec,
                         scd1=target if scd_type == 1 else None,
                         scd2=target if scd_type == 2 else None,
                         guard=SourceGuard(spark, source_dir, f"{work}/source_files")
                         if guard else None)
    src = source_stream(spark, source_dir, schema, view="users",
                        max_files_per_trigger=max_files_per_trigger)
    run_to_end(src, sink, f"{work}/checkpoint")
    out = read_target(spark, target)
    if out is None:
        return spark.table(name).drop(BUCKET)
    cols = ["user_id", "name", "city"] + (["valid_from", "valid_to"] if scd_type == 2 else [])
    return out.select(*cols)


def scd1_merge_batch(spark: SparkSession, root: str, work: str | None = None,
                     cutoff: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Upsert the rows arriving at or after ``cutoff`` into the current-state table built from
    the earlier rows (and its kept state). Only the key buckets of these rows are written again."""
    work = work or new_work_dir(spark, "scd1_merge_batch")
    changes, c = user_changes(spark, root), F.to_timestamp(F.lit(cutoff))
    state = BucketTable(spark, f"{work}/state", [KEY])
    for version, rows in enumerate((changes.where(F.col("arrived_at") < c), changes.where(F.col("arrived_at") >= c)), start=1):
        touched = state.touched(rows)
        if touched:
            merge_scd1(state, rows, touched, version, SCD1_SPEC)
    return scd1_target(_or_empty(state, apply_scd1(changes.limit(0), SCD1_SPEC, keep_state=True)), SCD1_SPEC).select(KEY, "name", "city")


def scd2_merge_batch(spark: SparkSession, root: str, work: str | None = None,
                     cutoff: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Merge the rows arriving at or after ``cutoff`` into the history built from earlier rows;
    only the key buckets that the batch touches are rewritten, from the kept change log."""
    work = work or new_work_dir(spark, "scd2_merge_batch")
    changes, c = user_changes(spark, root), F.to_timestamp(F.lit(cutoff))
    log, history = BucketTable(spark, f"{work}/log", [KEY]), BucketTable(spark, f"{work}/history", [KEY])
    for version, rows in enumerate((changes.where(F.col("arrived_at") < c), changes.where(F.col("arrived_at") >= c)), start=1):
        touched = log.append(rows, version, count=True)
        if touched:
            merge_scd2(log, history, touched, version, SCD2_CITY_UNTRACKED_SPEC)
    return _or_empty(history, apply_scd2(changes.limit(0), SCD2_CITY_UNTRACKED_SPEC, rows_per_chunk=None))


def _or_empty(table: BucketTable, empty: DataFrame) -> DataFrame:
    found = table.read()
    return empty if found is None else found


class ReplayedHistory:
    """The users history as every round of a replay left it.

    A round has a folder with the versions that it brought in and those that it altered or removed, so it
    writes what it changes and not the whole history again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, versions: DataFrame, files: int) -> None:
        """``versions`` have the rounds that brought them in and ended them in ``known_from`` and ``known_to``.
        A round is written as up to ``files`` files."""
        steps = F.array_compact(F.array(
            F.struct(F.col("known_from").cast("int").alias(ROUND), F.lit(True).alias(STANDS)),
            F.when(F.col("known_to").isNotNull(), F.struct(F.col("known_to").cast("int").alias(ROUND), F.lit(False).alias(STANDS)))))
        # Small as they may be, the many folders are written by all cores.
        tasks = max(2 * self.spark.sparkContext.defaultParallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        (versions.select(KEY, "name", "city", "valid_from", "valid_to", F.inline(steps))
         .repartition(tasks, ROUND, bucket_of([KEY], files)).write.partitionBy(ROUND).parquet(self.path))

    def steps(self) -> DataFrame:
        """The versions that each round (``_round``) brought in (``_stands``) or took away."""
        return self.spark.read.schema(f"{USERS_DDL_SCD2}, {STANDS} BOOLEAN, {ROUND} INT").parquet(self.path)

    def read(self, after: int | None = None) -> DataFrame:
        """The history after round ``after``, or after the last one."""
        steps = self.steps() if after is None else self.steps().where(F.col(ROUND) <= after)
        # A round that alters a version takes the old one away and brings the new one in: the latter counts.
        last = F.max(F.struct(ROUND, STANDS, "name", "city", "valid_to")).alias("_last")
        return (steps.groupBy(KEY, "valid_from").agg(last).where(f"_last.{STANDS}")
                .select(KEY, "_last.name", "_last.city", "valid_from", "_last.valid_to"))


def replay(changes: DataFrame, work: str, days: int) -> tuple[ReplayedHistory, Column, Column]:
    """Apply a change log in rounds of ``days`` UTC arrival days, each onto the history of the round before.

    Users' logs are cut where no late change reaches across, and every piece is taken through its rounds in
    order: a round's changes split, merge or extend the versions that stand in the piece. All rounds together
    therefore cost about as much as one pass over the log. Returns the history as each round left it, the number
    of a change's round, from 0, and the first day of all.
    """
    spark, day = changes.sparkSession, utc_date(F.col("arrived_at"))
    earliest, most = changes.groupBy(day.alias("day")).count().agg(F.min("day"), F.max("count")).first()
    first = F.lit(earliest).cast("date")
    number = F.floor(F.date_diff(day, first) / days).cast("int")
    history = ReplayedHistory(spark, f"{work}/history")
    history.write(versions_by_arrival(changes, number), 1 + (most or 0) * days // CHANGES_PER_FILE)
    return history, number, first


def scd2_daily_arrival_replay(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Apply the log one UTC arrival day at a time onto the previous day's history."""
    history, *_ = replay(user_changes(spark, root), work or new_work_dir(spark, "scd2_daily_arrival_replay"), 1)
    return history.read()


def replay_rounds_by_width(spark: SparkSession, root: str, work: str | None = None, days: int = 30) -> DataFrame:
    """Apply a long backlog in rounds of ``days`` arrival days, and report the history after each round."""
    changes = user_changes(spark, root)
    history, number, first = replay(changes, work or new_work_dir(spark, "replay_rounds_by_width"), days)
    arrived = changes.distinct().groupBy(number.alias(ROUND)).agg(F.count(F.lit(1)).alias("changes"))
    more = F.when(F.col(STANDS), 1).otherwise(-1)
    grown = history.steps().groupBy(ROUND).agg(F.sum(more).alias("_versions"), F.sum(F.when(F.col("valid_to").isNull(), more)).alias("_open"))
    # One row for each round from here on.
    so_far = Window.orderBy(ROUND).rowsBetween(Window.unboundedPreceding, 0)
    start = F.date_add(first, F.col(ROUND) * days)
    return arrived.join(grown, ROUND, "left").select(
        (F.col(ROUND) + 1).alias("round"), start.alias("first_day"), F.date_add(start, days - 1).alias("last_day"), "changes",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(n) for c, n in (("_versions", "versions"), ("_open", "open_versions"))])
