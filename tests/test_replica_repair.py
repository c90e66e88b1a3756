"""Corrections that bring a replica back in line with its source."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from compare import same

from changelane.plans import repair
from changelane.plans import replication as rp
from changelane.sources import storage

FEED = ("userid long, name string, city string, modifiedtime timestamp, _change_type string, "
        "_commit_version long, _commit_timestamp timestamp")
CONTROL = ("delta_table_name string, processed_end_timestamp timestamp, change_data_feed_file_name string, "
           "current_timestamp timestamp")


def at(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, 0, 0, second)


def write_tables(spark, root: str, feed: list[tuple]) -> None:
    spark.createDataFrame(feed, FEED).write.mode("overwrite").parquet(f"{root}/user_feed.parquet")
    spark.createDataFrame([(rp.FEED_SOURCE, at(1), "cdf_users_000000000.csv", at(1))], CONTROL).write.mode(
        "overwrite").parquet(f"{root}/export_control.parquet")


def test_back_dated_edits_are_repaired_once(spark, workdir):
    """User 1 was edited back in time, user 2 came back with an old time after a delete, user 3 is right,
    user 4 was deleted while a row dated in the future stays in the replica."""
    feed = [(1, "Ann", "Rome", at(5), "insert", 1, at(6)),
            (1, "Ann", " Oslo ", at(2), "update_postimage", 2, at(7)),
            (2, "Bob", "Bonn", at(5), "insert", 1, at(6)),
            (2, "Bob", "Bonn", at(5), "delete", 2, at(7)),
            (2, "Bob", None, at(3), "insert", 3, at(8)),
            (3, "Cem", "", None, "insert", 3, at(8)),
            (4, "Dee", "Lima", at(20), "insert", 3, at(8)),
            (4, "Dee", "Lima", at(20), "delete", 4, at(9))]
    write_tables(spark, workdir, feed)
    late = at(20, 1)
    expected = [(1, "Ann", " Oslo ", late, True), (2, "Bob", None, late, True), (3, "Cem", "", None, False)]
    job = (spark, workdir, f"{workdir}/job", 2)
    first = sorted(tuple(r) for r in repair.replica_repair(*job).collect())
    batches = storage.list_names(spark, f"{workdir}/job/landing")
    control = rp.exporter(spark, workdir, f"{workdir}/job").control().first()
    assert first == expected
    assert control.change_data_feed_file_name == max(batches) == "cdf_users_000000003.csv"
    assert control.processed_end_timestamp == at(9)
    assert sorted(tuple(r) for r in repair.replica_repair(*job).collect()) == expected
    assert storage.list_names(spark, f"{workdir}/job/landing") == batches


def test_changes_after_a_stopped_repair_are_exported(spark, workdir, monkeypatch):
    """The job stops after the corrections appear and before the control table has their name."""
    feed = [(1, "Ann", "Rome", at(5), "insert", 1, at(6)), (1, "Ann", "Oslo", at(2), "update_postimage", 2, at(7))]
    write_tables(spark, workdir, feed)
    job = (spark, workdir, f"{workdir}/job")
    advance = rp.ex.FeedExporter._advance

    def stop_at_corrections(self, bookmark, name):
        if name.endswith("2.csv"):
            raise InterruptedError
        advance(self, bookmark, name)

    monkeypatch.setattr(rp.ex.FeedExporter, "_advance", stop_at_corrections)
    with pytest.raises(InterruptedError):
        repair.replica_repair(*job)
    monkeypatch.undo()
    write_tables(spark, workdir, [*feed, (2, "Bob", "Bonn", at(8), "insert", 3, at(8))])
    assert {(r.userid, r.city) for r in repair.replica_repair(*job).collect()} == {(1, "Oslo"), (2, "Bonn")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_matches_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW user_feed AS SELECT * FROM '{data_root}/{folder}/user_feed.parquet'")
    ok, msg = same(repair.replica_repair(spark, f"{data_root}/{folder}").toPandas(), con.execute(repair.REPLICA_REPAIR_SQL).df())
    assert ok, msg


@pytest.mark.parametrize("job, sql", [(rp.q_feed_ingest_scd1, rp.FEED_INGEST_SCD1_SQL),
                                      (rp.q_feed_ingest_scd2, rp.FEED_INGEST_SCD2_SQL)])
def test_changes_without_a_time_are_set_aside(spark, data_root, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW user_feed AS SELECT * FROM '{data_root}/odd/user_feed.parquet'")
    ok, msg = same(job(spark, f"{data_root}/odd").toPandas(), con.execute(sql).df())
    assert ok, msg
