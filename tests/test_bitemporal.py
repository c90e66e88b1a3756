"""What the users' history said at any time, against the history made anew for each arrival."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from changelane.plans.bitemporal import bitemporal_history, users_bitemporal_history
from changelane.plans.users import SCD2_CITY_UNTRACKED_SPEC
from changelane.operators.scd import apply_scd2
from changelane.sources.tables import user_changes

LOG = "user_id long, name string, city string, operation string, sequence_num long, arrived_at timestamp"
START = dt.datetime(2024, 1, 1)


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def history(rows: list[tuple]) -> set[tuple]:
    """Versions of a log (user, name, city, operation, sequence, arrival), change by change."""
    found, current = [], {}
    for user, name, city, operation, sequence, _ in sorted(set(rows), key=lambda r: (r[0], r[4])):
        last = current.get(user)
        if last and operation != "DELETE" and last[1] == name:
            last[2] = city
            continue
        if last:
            last[4] = sequence
        current[user] = None if operation == "DELETE" else [user, name, city, sequence, None]
        if current[user]:
            found.append(current[user])
    return set(map(tuple, found))


def known(rows: list[tuple]) -> list[tuple]:
    """Every version with each unbroken stretch of time in which it is part of the history."""
    out, standing = [], {}
    for time in sorted({r[5] for r in rows}):
        now = history([r for r in rows if r[5] <= time])
        out += [(*v, standing.pop(v), time) for v in set(standing) - now]
        standing |= {v: time for v in now - set(standing)}
    return sorted([*out, *((*v, since, None) for v, since in standing.items())], key=str)


def collected(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_a_late_change_splits_a_version(spark):
    # Made-up changes of one user; the second in sequence arrives last.
    rows = [(1, "Ann", "Rome", "INSERT", 10, at(0)), (1, "Ann", "Oslo", "UPDATE", 30, at(5)), (1, "Bea", "Rome", "UPDATE", 20, at(9))]
    assert collected(bitemporal_history(spark.createDataFrame(rows, LOG))) == sorted([
        (1, "Ann", "Rome", 10, None, at(0), at(5)), (1, "Ann", "Oslo", 10, None, at(5), at(9)),
        (1, "Ann", "Rome", 10, 20, at(9), None), (1, "Bea", "Rome", 20, 30, at(9), None),
        (1, "Ann", "Oslo", 30, None, at(9), None)], key=str)


@pytest.mark.parametrize("rows_per_chunk", [None, 7])
def test_every_arrival_gives_the_history_of_what_had_arrived(spark, rows_per_chunk):
    pick = random.Random(4)
    rows = []
    for user in (*range(12), 99):
        for k in range(60 if user == 99 else pick.randrange(1, 12)):
            late = pick.choice((0, 0, 0, 0, 1, 3, 25))
            operation = pick.choice(("INSERT", "UPDATE", "UPDATE", "DELETE", None))
            rows.append((user, pick.choice(("Ann", "Bea", None)), pick.choice(("Rome", "Oslo", None)), operation, 10 * k, at(k // 2 + late)))
    rows += pick.choices(rows, k=10)
    pick.shuffle(rows)
    assert collected(bitemporal_history(spark.createDataFrame(rows, LOG), rows_per_chunk)) == known(rows)


def test_no_changes_no_history(spark):
    assert collected(bitemporal_history(spark.createDataFrame([], LOG))) == []


def test_filtering_gives_the_history_at_that_time(spark, small):
    log, found = user_changes(spark, small), users_bitemporal_history(spark, small).cache()
    for time in ("2024-03-01", "2025-02-03 04:05:06", "2027-01-01"):
        then = F.lit(time).cast("timestamp")
        kept = found.where((F.col("known_from") <= then) & (F.col("known_to").isNull() | (F.col("known_to") > then)))
        assert collected(kept.drop("known_from", "known_to")) == collected(
            apply_scd2(log.where(F.col("arrived_at") <= then), SCD2_CITY_UNTRACKED_SPEC))
