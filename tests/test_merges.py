"""Incremental merges against one-pass results: random logs in random batches, and the daily
arrival replay on a small log."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from test_scd import  replay, rows

from changelane.operators.scd import apply_scd2
from changelane.plans import user_streams
from changelane.plans.users import SCD2_CITY_UNTRACKED_SPEC


def random_log(seed: int, keys: int = 5, per_key: int = 25):
    rnd = random.Random(seed)
    data = []
    for k in range(keys):
        for seq in rnd.sample(range(1, 200), rnd.randint(1, per_key)):
            is_del = rnd.random() < 0.2
            data.append((k, seq, None if is_del else rnd.choice(["a", "b"]),
                         None if is_del else rnd.choice(["x", "y", None]), is_del))
    rnd.shuffle(data)
    return data


def test_daily_replay_equals_one_pass(spark, workdir):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    data = []
    for user in range(8):
        for seq in sorted(rnd.sample(range(1, 60), 12)):
            op = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
            arrive = base + dt.timedelta(days=seq // 10 + (rnd.random() < 0.2) * rnd.randint(1, 4))
            data.append((user, None if op == "DELETE" else rnd.choice(["n1", "n2"]),
                         None if op == "DELETE" else rnd.choice(["c1", "c2"]), op, seq, arrive))
    log = spark.createDataFrame(data, "user_id BIGINT, name STRING, city STRING, operation STRING, "
                                      "sequence_num BIGINT, arrived_at TIMESTAMP")
    log.write.parquet(f"{workdir}/tables/user_changes.parquet")
    got = user_streams.scd2_daily_arrival_replay(spark, f"{workdir}/tables", f"{workdir}/replay")
    want = apply_scd2(log, SCD2_CITY_UNTRACKED_SPEC)
    cols = ("user_id", "name", "city", "valid_from", "valid_to")
    assert rows(got, *cols) == rows(want, *cols)


def test_a_round_writes_only_what_it_changes(spark, workdir):
    # Made-up log: 40 users on the first day, then a new name for one of them every day.
    start = dt.datetime(2024, 1, 1, 12)
    data = [(user, "n", "c", "INSERT", 1, start) for user in range(40)]
    data += [(0, f"n{day}", "c", "UPDATE", 1 + day, start + dt.timedelta(days=day)) for day in range(1, 31)]
    data.append((0, "late", "c", "UPDATE", 0, start + dt.timedelta(days=31)))
    data.append((*data[5][:5], start + dt.timedelta(days=3)))  # delivered again
    log = spark.createDataFrame(data, "user_id BIGINT, name STRING, city STRING, operation STRING, "
                                      "sequence_num BIGINT, arrived_at TIMESTAMP")
    log.write.parquet(f"{workdir}/tables/user_changes.parquet")
    got = user_streams.scd2_daily_arrival_replay(spark, f"{workdir}/tables", f"{workdir}/replay")
    assert got.count() == 71
    written = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{workdir}/replay")
    assert written.count() <= 2 * len(data)
    history = user_streams.ReplayedHistory(spark, f"{workdir}/replay/history")
    cols = ("user_id", "name", "city", "valid_from", "valid_to")
    for day in (0, 1, 17, 31):
        arrived = log.where(F.col("arrived_at") <= F.lit(start + dt.timedelta(days=day)))
        assert rows(history.read(after=day), *cols) == rows(apply_scd2(arrived, SCD2_CITY_UNTRACKED_SPEC), *cols)
