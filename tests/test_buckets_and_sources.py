"""Key buckets, guarded sources, many-file exports, replicas of several sources, and joins to a past state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from changelane.plans import replication as rp
from changelane.plans import user_streams as us
from changelane.plans.point_in_time import with_table_row
from changelane.plans.typed_insert import insert_text_rows
from changelane.sources import storage
from changelane.sources.buckets import BucketTable


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_appended_pieces_are_joined(spark, workdir):
    table = BucketTable(spark, f"{workdir}/log", ["k"], 1)
    for version in range(1, 24):
        table.append(spark.range(version, version + 1).withColumnRenamed("id", "k"), version)
    assert len(table.folders()[0]) < 20 and sorted(r.k for r in table.read().collect()) == list(range(1, 24))


def test_sources_never_mix_and_batches_may_be_many_files(spark, workdir):
    feed = "userid long, name string, city string, modifiedtime timestamp, _change_type string, _commit_version long, _commit_timestamp timestamp"
    one = spark.createDataFrame(
        [(1, "a", "x", at(1), "insert", 1, at(1)), (1, "b", None, at(1), "update_postimage", 2, at(2)),
         (2, "c", "x", at(2), "insert", 2, at(2)), (2, "c", "x", at(2), "delete", 3, at(3))]
        + [(k, f"n{k}", "y", at(1 + k % 20), "insert", 4, at(4)) for k in range(10, 900)], feed)
    two = spark.createDataFrame([(1, "other", "z", None, "insert", 1, at(1)), (3, "old", "z", at(1), "insert", 1, at(1))], feed)
    control = spark.createDataFrame(
        [("s.One", None, "cdf_s_one_000000000.csv", None), ("s.two", at(1, 1), "cdf_s_two_000000004.csv", None)], rp.ex.CONTROL_SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = rp.replicate_sources(spark, {"s.one": one, "s.two": two, "s.three": two}, control, workdir).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(storage.list_names(spark, f"{workdir}/landing/cdf_s_one_000000001.csv")) > 2
    assert len(rows) == 891 and {r.delta_table_name for r in rows} == {"s.one"}
    assert [tuple(r)[1:] for r in rows if r.userid == 1] == [(1, "b", None, at(1))]
    again = {r.delta_table_name: r for r in storage.read_latest(spark, f"{workdir}/control").collect()}
    assert again["s.One"].change_data_feed_file_name.endswith("_000000001.csv") and again["s.One"].processed_end_timestamp == at(4)
    assert again["s.two"].change_data_feed_file_name.endswith("_000000004.csv")


@pytest.mark.parametrize("rows_per_chunk", [None, 3])
def test_row_at_the_time_of_a_change(spark, rows_per_chunk):
    changes = spark.createDataFrame([(1, s, "UPDATE", at(d, h)) for s, d, h in ((1, 1, 0), (2, 2, 0), (3, 3, 5), (4, 4, 0), (5, 5, 0), (5, 5, 0))]
                                    + [(9, 1, "INSERT", at(5))], "user_id long, sequence_num long, operation string, arrived_at timestamp")
    feed = spark.createDataFrame(
        [(1, "a", None, "insert", 10, at(2)), (1, "a", None, "update_preimage", 20, at(3)), (1, "b", "x", "update_postimage", 20, at(3)),
         (1, "b", "x", "delete", 30, at(4)), (1, "c", "y", "insert", 40, at(4, 1))],
        "userid long, name string, city string, _change_type string, _commit_version long, _commit_timestamp timestamp")
    found = sorted(with_table_row(changes, feed, rows_per_chunk).drop("operation", "arrived_at").collect())
    assert [tuple(r) for r in found] == [
        (1, 1, False, None, None, None), (1, 2, True, "a", None, 10), (1, 3, True, "b", "x", 20), (1, 4, False, None, None, None),
        (1, 5, True, "c", "y", 40), (9, 1, False, None, None, None)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_text_times_and_default_column(spark, workdir, zone):
    rows = spark.createDataFrame([(1, "T T", "2024-03-31 02:30:00.000001"), (2, None, "2024-03-31T02:30:00.5"), (3, "x", None), (3, "x", None)],
                                 "userid long, name string, modifiedtime string").withColumn("city", F.lit("UTC"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        made = insert_text_rows(rows, f"t_text.{zone[:3]}", f"{workdir}/t")
        found = made.select("userid", "name", "city", F.unix_micros("modifiedtime"), F.col("loaded_at").isNotNull()).collect()
        moments = made.select("loaded_at").distinct().count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1711852200000000
    assert sorted(map(tuple, found), key=str) == [
        (1, "T T", "UTC", base + 1, True), (2, None, "UTC", base + 500000, True), (3, "x", "UTC", None, True), (3, "x", "UTC", None, True)]
    assert moments == 1


def test_replay_in_wide_rounds(spark, workdir):
    rows = [(1, "a", "x", "INSERT", 1, at(1)), (1, "b", "x", "UPDATE", 3, at(2)), (1, "a", "y", "UPDATE", 2, at(9)),
            (2, None, None, "DELETE", 1, at(9)), (2, None, None, "DELETE", 1, at(9))]
    spark.createDataFrame(rows, "user_id long, name string, city string, operation string, sequence_num long, arrived_at timestamp"
                          ).write.parquet(f"{workdir}/user_changes.parquet")
    found = us.replay_rounds_by_width(spark, workdir, f"{workdir}/job", 3).collect()
    assert sorted(map(tuple, found)) == [(1, at(1).date(), at(3).date(), 2, 2, 1), (3, at(7).date(), at(9).date(), 2, 2, 1)]


def test_wide_rounds_write_only_what_they_change(spark, workdir):
    # Made-up log: 40 users on the first day, then a new name for one of them every third day.
    rows = [(user, "n", "c", "INSERT", 1, at(1)) for user in range(40)] + [(0, f"n{k}", "c", "UPDATE", 1 + k, at(1 + 3 * k)) for k in range(1, 10)]
    spark.createDataFrame(rows, "user_id long, name string, city string, operation string, sequence_num long, arrived_at timestamp"
                          ).write.parquet(f"{workdir}/user_changes.parquet")
    found = us.replay_rounds_by_width(spark, workdir, f"{workdir}/job", 3).collect()
    assert sorted((r.round, r.versions, r.open_versions) for r in found) == [(k + 1, 40 + k, 40) for k in range(10)]
    written = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{workdir}/job")
    assert written.count() <= 2 * len(rows)
