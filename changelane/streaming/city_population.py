"""Live users per city, with arrivals and departures, from a change feed that is read as a stream.

Counts are carried from batch to batch: a batch adds what it changes in the moves of its users. Their
moves before and after it come from a kept log, laid out by user, so changes that arrive late or in
any batching give the same counts. Every batch writes a version numbered after it, made from earlier
ones only; a batch that runs again after a stop therefore counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.operators import keyed_order as ko
from changelane.sources import storage
from changelane.sources.buckets import BucketTable

USER, COMMIT = ["userid"], "_commit_version"


def moves(feed: DataFrame, rows_per_chunk: int | None = ko.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Arrivals in and departures from each city, from row images without the ones before updates.

    A user who lives in a city after a change but not just before it has arrived there, and the reverse is a
    departure. A null city is a city of its own.
    """
    images = feed.select("userid", COMMIT, "city", (F.col("_change_type") != "delete").alias("there"))
    chunked, rows = ko.ordered_distinct(images, USER, [COMMIT], rows_per_chunk)
    near = ko.with_neighbors(rows, USER, [COMMIT], ["there", "city"], edges_of=chunked)
    here, before = F.col("there"), F.coalesce(F.col("_prev.there"), F.lit(False))
    same = here & before & F.col("city").eqNullSafe(F.col("_prev.city"))

    def move(city: str, arrivals: int) -> Column:
        return F.struct(F.col(city).alias("city"), F.lit(arrivals).alias("arrivals"), F.lit(1 - arrivals).alias("departures"))

    found = F.array_compact(F.array(F.when(here & ~same, move("city", 1)), F.when(before & ~same, move("_prev.city", 0))))
    return near.select(F.inline(found)).groupBy("city").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))


class CityCounts:
    """``foreachBatch`` sink that keeps the counts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.counts = spark, f"{root}/counts"
        self.log = BucketTable(spark, f"{root}/log", USER)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        images = batch.where("_change_type <> 'update_preimage'").select("userid", COMMIT, "city", "_change_type")
        touched = self.log.append(images, version)
        if not touched:
            return
        users = self.spark.read.parquet(*touched.values()).select("userid").distinct()
        change = moves(self.log.read(touched, version + 1).join(users, "userid", "left_semi"))
        known = self.log.read(touched, version)
        if known is not None:
            gone = moves(known.join(users, "userid", "left_semi"))
            change = change.unionByName(gone.select("city", (-F.col("arrivals")).alias("arrivals"), (-F.col("departures")).alias("departures")))
        carried = storage.read_latest(self.spark, self.counts, below=version)
        if carried is not None:
            change = change.unionByName(carried)
        total = change.groupBy("city").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
        storage.write_version(total, self.counts, version)

    def read(self) -> DataFrame:
        """city, arrivals, departures and users of every city that somebody ever arrived in."""
        found = storage.read_latest(self.spark, self.counts)
        if found is None:
            found = self.spark.createDataFrame([], "city string, arrivals long, departures long")
        return found.where("arrivals > 0").select("city", "arrivals", "departures", (F.col("arrivals") - F.col("departures")).alias("users"))


def run_city_counts(spark: SparkSession, source_dir: str, schema, work: str, files_per_batch: int = 2) -> DataFrame:
    """Bring the counts kept under ``work`` up to date with the feed's files in ``source_dir``. Calling it
    again goes on where the last run ended or stopped. A long backlog is taken in larger batches."""
    sink = CityCounts(spark, work)
    files_per_batch = storage.files_per_batch(spark, source_dir, files_per_batch)
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(source_dir)
    (source.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return sink.read()


CITY_POPULATION_SQL = """
WITH images AS (SELECT DISTINCT userid, _commit_version, city, _change_type <> 'delete' AS there
                FROM user_feed WHERE _change_type <> 'update_preimage'),
near AS (SELECT *, lag(city) OVER w AS old_city, coalesce(lag(there) OVER w, false) AS was_there
         FROM images WINDOW w AS (PARTITION BY userid ORDER BY _commit_version)),
moved AS (SELECT * FROM near WHERE NOT (there AND was_there AND city IS NOT DISTINCT FROM old_city)),
moves AS (SELECT city, 1 AS a, 0 AS d FROM moved WHERE there
          UNION ALL SELECT old_city, 0, 1 FROM moved WHERE was_there)
SELECT city, sum(a)::BIGINT AS arrivals, sum(d)::BIGINT AS departures, (sum(a) - sum(d))::BIGINT AS users
FROM moves GROUP BY city
"""
