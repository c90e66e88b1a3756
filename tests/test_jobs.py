"""Quality rules, export bookmarks and batches, CSV round trips, streams and round trips of
derived change rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from changelane.functions.timestamps import random_whole_second
from changelane.operators import dml
from changelane.operators.quality import QualityError, Rule, check, quality_report
from changelane.operators.scd import ChangeSpec, apply_scd1
from changelane.plans import feed as fd
from changelane.plans import names, snapshots, users

def ordered(rows):
    """Rows in a stable order, nulls first."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is not None, str(x)) for x in t))


NAMES_SCHEMA = "Year INT, `First Name` STRING, Count INT"
# Invented name counts: a repeated name, a null name, another year.
NAMES_ROWS = [(2021, "ADA", 7), (2021, "ADA", 5), (2021, "BO", 12), (2021, None, 3), (2020, "CY", 99)]


def test_quality_report_and_gate(spark, workdir):
    raw = spark.createDataFrame(NAMES_ROWS, NAMES_SCHEMA).withColumnRenamed("First Name", "First_Name")
    prepared = names.prepare(raw.withColumnRenamed("Year", "year").withColumnRenamed("Count", "count"))
    report = {r["rule"]: (r["passed"], r["failed"]) for r in
              quality_report(prepared, names.PREPARED_RULES).collect()}
    assert report == {"valid_first_name": (4, 1), "valid_count": (5, 0)}
    top, _ = names.run_names_job(spark, raw.withColumnRenamed("Year", "year")
                                 .withColumnRenamed("Count", "count"), workdir, 2021, "t1")
    assert [(r["First_Name"], r["Total_Count"]) for r in top.collect()] == [
        ("ADA", 12), ("BO", 12), (None, 3)]
    bad = raw.unionByName(spark.createDataFrame([(2020, "DI", 0)], NAMES_SCHEMA)
                          .withColumnRenamed("First Name", "First_Name"))
    with pytest.raises(QualityError, match="valid_count"):
        names.run_names_job(spark, bad.withColumnRenamed("Year", "year")
                            .withColumnRenamed("Count", "count"), workdir, 2021, "t1")
    # The failed run left the earlier prepared table in place.
    assert spark.table("t1.baby_names_prepared").count() == 5


def test_null_predicate_is_a_violation(spark):
    df = spark.createDataFrame([(1,), (None,)], "c INT")
    with pytest.raises(QualityError):
        check(df, [Rule("positive", "c > 0", "fail")])


def test_snapshot_diff_applies(spark, small):
    snaps = spark.read.parquet(f"{small}/user_snapshots.parquet")
    diff = snapshots.snapshot_diff(snaps).where(F.col("snapshot_date") == "2025-06-30")
    before = snapshots.table_on(snaps, "2025-03-31")
    after = snapshots.table_on(snaps, "2025-06-30")
    changes = diff.where(F.col("_change_type") != "update_preimage")
    gone = changes.where(F.col("_change_type") == "delete").select("userid")
    upserts = changes.where(F.col("_change_type") != "delete").select("userid", *snapshots.IMAGE)
    applied = before.join(changes.select("userid"), "userid", "left_anti").unionByName(upserts)
    assert gone.join(applied, "userid").count() == 0
    assert ordered(applied.collect()) == ordered(after.collect())


def test_net_changes_apply(spark, small):
    feed = spark.read.parquet(f"{small}/user_feed.parquet")
    versions = sorted(r[0] for r in feed.select("_commit_version").distinct().collect())
    a, b = versions[len(versions) // 3], versions[-2]
    net = fd.net_changes(feed, a, b)
    state_a = fd.state_as_of_version(feed, a)
    upserts = net.where(F.col("change") != "delete").select("userid", *fd.IMAGE)
    applied = state_a.join(net.select("userid"), "userid", "left_anti").unionByName(upserts)
    assert ordered(applied.collect()) == ordered(fd.state_as_of_version(feed, b).collect())


def test_dml_change_rows(spark):
    table = spark.createDataFrame([(7, "a", None), (8, "b", "Zed"), (14, None, "Ash")],
                                  "userid BIGINT, name STRING, city STRING")
    after, changes = dml.update_where(table, F.col("userid") % 7 == 0,
                                      {"name": F.concat("name", F.lit("-update1"))}, 1,
                                      "2025-10-01T00:00:00Z")
    assert sorted(r["name"] or "" for r in after.collect()) == ["", "a-update1", "b"]
    assert changes.where("_change_type = 'update_preimage'").count() == 2
    kept, deleted = dml.delete_where(table, F.col("city") < "M", 2, "2025-10-01T00:00:00Z")
    assert sorted(r["userid"] for r in kept.collect()) == [7, 8]
    assert [r["userid"] for r in deleted.collect()] == [14]


def test_random_times_repeatable(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "userid")
    col = random_whole_second(F.col("userid"), "2022-01-01T00:00:00Z", "2022-12-31T23:59:59Z", 7)
    one = {r[0]: r[1] for r in df.repartition(7).select("userid", col).collect()}
    two = {r[0]: r[1] for r in df.repartition(3).select("userid", col).collect()}
    assert one == two
    assert all(dt.datetime(2022, 1, 1) <= v <= dt.datetime(2022, 12, 31, 23, 59, 59)
               and v.microsecond == 0 for v in one.values())


def test_approximate_counts_within_bounds(spark, small):
    approx = {r[0]: r[1] for r in users.approx_daily_changed_users(spark, small).collect()}
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{small}/user_changes.parquet")
             .groupBy(F.to_date("arrived_at")).agg(F.count_distinct("user_id")).collect()}
    close = sum(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert close >= 0.95 * len(exact)


def test_scd1_state_merge_matches_one_pass(spark, small, workdir):
    from changelane.plans.user_streams import scd1_merge_batch
    got = scd1_merge_batch(spark, small, workdir)
    assert ordered(got.collect()) == ordered(users.scd1_users(spark, small).collect())


def test_upsert_spec_history_open_equals_current(spark, small):
    hist = users.scd2_upserts_city_untracked(spark, small)
    open_rows = hist.where("valid_to IS NULL").select("user_id", "name", "city")
    assert ordered(open_rows.collect()) == ordered(users.scd1_upserts(spark, small).collect())
    spec = ChangeSpec(["user_id"], "sequence_num", except_columns=["sequence_num"])
    assert apply_scd1(spark.read.parquet(f"{small}/user_upserts.parquet"), spec).count() == open_rows.count()


def test_append_only_stream_stops(spark, small, workdir):
    from pyspark.errors import StreamingQueryException

    from changelane.streaming.append_only import watch

    feed = spark.read.parquet(f"{small}/user_feed.parquet")
    src = f"{workdir}/feed"
    feed.where("_change_type = 'insert'").write.mode("append").parquet(src)
    stream = spark.readStream.schema(feed.schema).parquet(src)
    watch(stream, f"{workdir}/checkpoint")
    first_bad = feed.where("_change_type <> 'insert'").agg(F.min("_commit_version")).collect()[0][0]
    feed.where("_change_type <> 'insert'").write.mode("append").parquet(src)
    with pytest.raises(StreamingQueryException, match=f"commit version {first_bad}"):
        watch(stream, f"{workdir}/checkpoint")


def test_edit_lag_quantiles_within_rank_bounds(spark, small):
    feed = spark.read.parquet(f"{small}/user_feed.parquet")
    got = fd.edit_lag_quantiles(feed).collect()[0]
    lags = sorted(r[0] for r in feed.where(F.col("_change_type").isin("insert", "update_postimage"))
                  .select(fd.edit_lag_seconds(feed)).collect() if r[0] is not None)
    n = len(lags)
    for q, v in zip([0.5, 0.9, 0.99], got):
        lo = lags[max(0, int((q - 0.01) * n) - 1)]
        hi = lags[min(n - 1, int((q + 0.01) * n))]
        assert lo <= v <= hi


def test_history_consistency_finds_problems(spark):
    hist = spark.createDataFrame(
        [(1, "a", "x", 1, 5), (1, "b", "x", 4, None), (2, "c", "y", 1, None), (3, "d", "z", 2, None)],
        "user_id BIGINT, name STRING, city STRING, valid_from BIGINT, valid_to BIGINT")
    cur = spark.createDataFrame([(1, "b", "x"), (2, "c", "other"), (4, "e", None)],
                                "user_id BIGINT, name STRING, city STRING")
    got = sorted((r[0], r[1], r[2]) for r in users.history_consistency(hist, cur).collect())
    assert got == [(1, "overlap", 4), (2, "values_differ", 1), (3, "only_in_history", 2),
                   (4, "only_in_current", None)]


def test_utc_labels_in_any_session_zone(spark):
    from changelane.functions.timestamps import batch_label, micros_text, parse_label, utc_date

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([("2024-12-31T20:30:15.123456Z",)], "t STRING").select(
            F.to_timestamp("t").alias("t"))
        row = df.select(batch_label(F.col("t")).alias("l"), micros_text(F.col("t")).alias("m"),
                        utc_date(F.col("t")).alias("d"),
                        (F.unix_micros(parse_label(batch_label(F.col("t"))))).alias("p")).collect()[0]
        assert row["l"] == "2024-12-31_20-30-15"
        assert row["m"] == "2024-12-31 20:30:15.123456"
        assert row["d"] == dt.date(2024, 12, 31)
        assert row["p"] == int(dt.datetime(2024, 12, 31, 20, 30, 15,
                                           tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
