"""Joins that ask what a table held at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.operators import keyed_order as ko
from changelane.sources.tables import user_changes, user_feed


def with_table_row(changes: DataFrame, feed: DataFrame, rows_per_chunk: int | None = ko.DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every distinct change (user_id, sequence_num, operation, arrived_at) with the row that the user table
    held when it arrived, by the table's change feed: in_table, held_name, held_city, held_version.

    Changes and row images of a user form one line by time, along which the latest image is carried. Users
    with more than ``rows_per_chunk`` rows are split into time ranges. A user that the table never held, or
    whose last image is a delete, is not in the table; a change that arrives at the very time of a commit sees it.
    """
    events = changes.distinct().select("user_id", F.col("arrived_at").alias("_time"), F.lit(1).alias("_asks"),
                                       "sequence_num", "operation", "arrived_at")
    image = F.struct("_commit_version", (F.col("_change_type") != "delete").alias("there"), "name", "city")
    images = feed.where("_change_type <> 'update_preimage'").select(
        F.col("userid").alias("user_id"), F.col("_commit_timestamp").alias("_time"), F.lit(0).alias("_asks"), image.alias("_image"))
    line, split = ko.split_keys(events.unionByName(images, allowMissingColumns=True), ["user_id"], "_time", rows_per_chunk)
    so_far = ko.chunk_window(["user_id"], ["_time", "_asks"]).rowsBetween(ko.Window.unboundedPreceding, 0)
    scan = line.withColumn("_latest", F.max("_image").over(so_far))
    held = ko.with_chunk_carry(scan.where("_asks = 1"), ["user_id"], scan, "_image", "_latest", "_held", split=split)
    there = F.coalesce(F.col("_held.there"), F.lit(False))
    return held.select("user_id", "sequence_num", "operation", "arrived_at", there.alias("in_table"),
                       *[F.when(there, F.col(f"_held.{c}")).alias(name) for c, name in
                         (("name", "held_name"), ("city", "held_city"), ("_commit_version", "held_version"))])


def changes_with_table_row(spark: SparkSession, root: str) -> DataFrame:
    """Every logged change beside the row of the mutable user table at its arrival."""
    return with_table_row(user_changes(spark, root), user_feed(spark, root))


CHANGES_WITH_TABLE_ROW_SQL = """
SELECT c.*, coalesce(f._change_type <> 'delete', false) AS in_table,
       CASE WHEN f._change_type <> 'delete' THEN f.name END AS held_name,
       CASE WHEN f._change_type <> 'delete' THEN f.city END AS held_city,
       CASE WHEN f._change_type <> 'delete' THEN f._commit_version END AS held_version
FROM (SELECT DISTINCT user_id, sequence_num, operation, arrived_at FROM user_changes) c
ASOF LEFT JOIN (SELECT * FROM user_feed WHERE _change_type <> 'update_preimage') f
  ON c.user_id = f.userid AND c.arrived_at >= f._commit_timestamp
"""
