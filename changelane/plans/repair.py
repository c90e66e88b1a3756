"""Repair of a replica that departed from its source table.

Replicas order changes by modifiedtime, so a back-dated edit can lose to an older one and leave a user's
row wrong for good. The repair compares the replica with the source's current rows and publishes what
differs as one more batch, which goes through the same ingest as all others: what other readers of the
landing folder hold is mended too, and no target is written by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.plans import feed as fd
from changelane.plans import replication as rp
from changelane.session import new_work_dir
from changelane.sources.tables import user_feed
from changelane.streaming.scd_stream import read_target

VALUES = ("name", "city")


def repair_time(feed: DataFrame) -> DataFrame:
    """One row, ``_at``: a second after the latest time in ``feed``, so that a change stamped with it wins."""
    latest = F.greatest(F.max("modifiedtime"), F.max(fd.COMMIT_TS))
    return feed.agg((latest + F.expr("INTERVAL 1 SECOND")).alias("_at"))


def corrections(replica: DataFrame, source: DataFrame, at: DataFrame) -> DataFrame:
    """The changes that make ``replica`` equal to ``source``, one for each user whose name or city differ or
    whom only one side has, stamped with the time in ``at``. Other differences need no change."""
    sides = [df.where(F.col(fd.KEY).isNotNull()).select(fd.KEY, F.struct(*VALUES).alias(side))
             for df, side in ((replica, "_replica"), (source, "_source"))]
    both = sides[0].join(sides[1], fd.KEY, "full_outer").where(~F.col("_replica").eqNullSafe(F.col("_source")))
    operation = F.when(F.col("_source").isNull(), "delete").when(F.col("_replica").isNull(), "insert").otherwise("update")
    return both.select(fd.KEY, *[F.col(f"_source.{c}").alias(c) for c in VALUES],
                       at.scalar().alias("modifiedtime"), operation.alias("operation"))


def replica_repair(spark: SparkSession, root: str, work: str | None = None, max_commits: int = 1000) -> DataFrame:
    """Bring the current-state replica up to date, publish and ingest corrections where it departs from the
    source, and return it; ``repaired`` tells which rows a correction made.

    Running it again over the same ``work`` folder finds nothing to correct and publishes no batch."""
    work = work or new_work_dir(spark, "replica_repair")
    feed = user_feed(spark, root)
    exporter = rp.exporter(spark, root, work)
    exporter.catch_up(max_commits)

    def ingested() -> DataFrame:
        target, _ = rp.ingest(spark, f"{work}/landing", f"{work}/ingest", scd2=False, untimed=True)
        rows = read_target(spark, target)
        return rp.scd1_columns(spark.table(target.name) if rows is None else rows)

    replica, at = ingested(), repair_time(feed)
    if exporter.publish_corrections(corrections(replica, fd.state_as_of_version(feed), at)):
        replica = ingested()
    return replica.withColumn("repaired", F.coalesce(F.col("modifiedtime") == at.scalar(), F.lit(False)))


# Reference SQL (DuckDB) used by the tests.
REPLICA_REPAIR_SQL = """
WITH log AS (
  SELECT userid, name, city, _change_type = 'delete' AS del, _commit_version AS v,
         CASE WHEN _change_type = 'delete' THEN _commit_timestamp ELSE modifiedtime END AS m
  FROM user_feed WHERE _change_type <> 'update_preimage' AND userid IS NOT NULL),
r AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY userid ORDER BY m DESC NULLS LAST, v DESC) = 1),
s AS (SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY userid ORDER BY v DESC) = 1),
t AS (SELECT greatest(max(modifiedtime), max(_commit_timestamp)) + INTERVAL 1 SECOND AS stamp FROM user_feed),
j AS (SELECT s.userid, s.name, s.city, r.m,
             r.del OR r.name IS DISTINCT FROM s.name OR r.city IS DISTINCT FROM s.city AS repaired
      FROM s JOIN r ON r.userid = s.userid WHERE NOT s.del)
SELECT userid, name, city, CASE WHEN repaired THEN stamp ELSE m END AS modifiedtime, repaired FROM j, t
"""
