"""Scans over split keys give the rows of plain windows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from changelane.operators import keyed_order as ko
from changelane.plans import feed, users

START = datetime(2024, 5, 1)


@pytest.fixture()
def small_ranges(monkeypatch):
    """Calls its argument with and without keys split into ranges of three rows."""
    plain = ko.split_keys

    def both(run):
        whole = run()
        monkeypatch.setattr(ko, "split_keys", lambda df, keys, order, *_: plain(df, keys, order, 3))
        return whole, run()

    return both


def test_late_changes_and_moves(spark, small_ranges):
    pick = random.Random(2)
    rows = [(k % 2, f"n{k}", pick.choice("abc"), "UPDATE", k, START + timedelta(hours=k + pick.choice((0, 0, 9))))
            for k in range(60)]
    log = spark.createDataFrame(
        rows, "user_id long, name string, city string, operation string, sequence_num long, arrived_at timestamp")
    whole, split = small_ranges(lambda: sorted(map(tuple, users.late_changes(log).collect())))
    assert whole and whole == split


def test_backdated_users(spark, small_ranges):
    times = [5, 9, 6, 7, 8, 10, 11, 12, 13, 14]
    rows = [(u, v, START + timedelta(days=t if u else v), "insert") for u in (0, 1) for v, t in enumerate(times)]
    table = spark.createDataFrame(rows, "userid long, _commit_version long, modifiedtime timestamp, _change_type string")
    whole, split = small_ranges(lambda: [r.userid for r in feed.backdated_users(table).collect()])
    assert whole == split == [1]


def test_clumped_key_is_cut_by_rows(spark):
    log = spark.createDataFrame([(1, k) for k in range(99)] + [(1, 10 ** 12)], "k long, o long")
    sizes = [r["count"] for r in ko.split_keys(log, ["k"], "o", 10)[0].groupBy(ko.CHUNK).count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 12


def test_summaries_of_split_keys_leave_out_other_keys_before_the_scan(spark):
    log = spark.createDataFrame([(1, k) for k in range(40)] + [(2, 0)], "k long, o long")
    hot = ko.ordered_distinct(log, ["k"], ["o"], 10)[1].where(ko.HOT)
    above = hot._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)[0]
    assert ko.HOT not in above.split("Filter", 1)[-1].split("\n")[0]
    assert {r.k for r in hot.collect()} == {1}


def test_history_is_made_once_for_its_check(spark, workdir):
    rows = [(u, f"n{k}", "a", "UPDATE", k, START) for u in range(3) for k in range(4)]
    spark.createDataFrame(rows, "user_id long, name string, city string, operation string, sequence_num long, "
                                "arrived_at timestamp").write.parquet(f"{workdir}/user_changes.parquet")
    found = users.history_current_consistency(spark, str(workdir))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "arrived_at" in line for line in plan.splitlines()) == 1
    assert found.isEmpty()
