"""SCD type 1 and type 2 application: golden cases, edge cases, and a row-by-row replay."""

from __future__ import annotations

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changelane.operators.scd import (ChangeSpec, apply_scd1, apply_scd1_with_truncate,
                                      apply_scd2)

LOG_SCHEMA = "userId INT, name STRING, city STRING, operation STRING, sequenceNum INT"
# An out-of-order change log with a delete and two late updates.
LOG_ROWS = [
    (124, "Raul", "Oaxaca", "INSERT", 1),
    (123, "Isabel", "Monterrey", "INSERT", 1),
    (125, "Mercedes", "Tijuana", "INSERT", 2),
    (126, "Lily", "Cancun", "INSERT", 2),
    (123, None, None, "DELETE", 6),
    (125, "Mercedes", "Guadalajara", "UPDATE", 6),
    (125, "Mercedes", "Mexicali", "UPDATE", 5),
    (123, "Isabel", "Chihuahua", "UPDATE", 5),
]
CITY_UNTRACKED = ChangeSpec(["userid"], "sequenceNum", "operation = 'DELETE'",
                            ["operation", "sequenceNum"], ["city"])
ALL_TRACKED = ChangeSpec(["userid"], "sequenceNum", "operation = 'DELETE'",
                         ["operation", "sequenceNum"])


def _key(row):
    return tuple((x is None, x) for x in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(LOG_ROWS, LOG_SCHEMA)


@pytest.mark.parametrize("split", [None, 1])
def test_scd2_city_untracked(spark, log, split):
    out = apply_scd2(log, CITY_UNTRACKED, rows_per_chunk=split, max_chunks=100)
    assert rows(out, "userId", "name", "city", "valid_from", "valid_to") == [
        (123, "Isabel", "Chihuahua", 1, 6),
        (124, "Raul", "Oaxaca", 1, None),
        (125, "Mercedes", "Guadalajara", 2, None),
        (126, "Lily", "Cancun", 2, None),
    ]


@pytest.mark.parametrize("split", [None, 1])
def test_scd2_all_tracked(spark, log, split):
    out = apply_scd2(log, ALL_TRACKED, rows_per_chunk=split, max_chunks=100)
    assert rows(out, "userId", "name", "city", "valid_from", "valid_to") == sorted([
        (123, "Isabel", "Chihuahua", 5, 6),
        (123, "Isabel", "Monterrey", 1, 5),
        (124, "Raul", "Oaxaca", 1, None),
        (125, "Mercedes", "Guadalajara", 6, None),
        (125, "Mercedes", "Mexicali", 5, 6),
        (125, "Mercedes", "Tijuana", 2, 5),
        (126, "Lily", "Cancun", 2, None),
    ], key=_key)


def test_scd1_and_arrival_order(spark, log):
    expected = [(124, "Raul", "Oaxaca"), (125, "Mercedes", "Guadalajara"), (126, "Lily", "Cancun")]
    assert rows(apply_scd1(log, ALL_TRACKED), "userId", "name", "city") == expected
    late_first = spark.createDataFrame(list(reversed(LOG_ROWS)), LOG_SCHEMA)
    assert rows(apply_scd1(late_first, ALL_TRACKED), "userId", "name", "city") == expected


def test_truncate_marker(spark, log):
    marker = spark.createDataFrame([(None, None, None, "TRUNCATE", 3)], LOG_SCHEMA)
    out = apply_scd1_with_truncate(log.unionByName(marker), ALL_TRACKED, "operation = 'TRUNCATE'")
    assert rows(out, "userId", "name", "city") == [(125, "Mercedes", "Guadalajara")]


def test_upsert_only(spark):
    ups = spark.createDataFrame([r[:3] + (r[4],) for r in LOG_ROWS[:4]],
                                "userId INT, name STRING, city STRING, sequenceNum INT")
    spec = ChangeSpec(["userId"], "sequenceNum", except_columns=["sequenceNum"],
                      track_history_except=["city"])
    out = apply_scd2(ups, spec)
    assert rows(out, "userId", "valid_from", "valid_to") == [
        (123, 1, None), (124, 1, None), (125, 2, None), (126, 2, None)]


EDGE_SCHEMA = "k INT, seq INT, tracked STRING, untracked STRING, del BOOLEAN"
# Re-insert after delete, delete of an unseen key, null-safe comparison, two deletes in a
# row, and a late row that splits a version.
EDGE_ROWS = [
    (1, 1, "a", "x", False), (1, 2, None, None, True), (1, 3, "a", "x", False),
    (2, 1, None, None, True),
    (3, 1, None, "x", False), (3, 2, None, "y", False), (3, 3, "a", "y", False),
    (4, 1, "a", "x", False), (4, 2, None, None, True), (4, 3, None, None, True),
    (5, 1, "a", "x", False), (5, 3, "a", "z", False), (5, 2, "b", "y", False),
]
EDGE_SPEC = ChangeSpec(["k"], "seq", "del", ["del", "seq"], ["untracked"])


@pytest.mark.parametrize("split", [None, 1])
def test_edge_cases(spark, split):
    df = spark.createDataFrame(EDGE_ROWS + EDGE_ROWS[:3], EDGE_SCHEMA)  # repeats collapse
    out = apply_scd2(df, EDGE_SPEC, rows_per_chunk=split, max_chunks=100)
    assert rows(out, "k", "tracked", "untracked", "valid_from", "valid_to") == sorted([
        (1, "a", "x", 1, 2), (1, "a", "x", 3, None),
        (3, None, "y", 1, 3), (3, "a", "y", 3, None),
        (4, "a", "x", 1, 2),
        (5, "a", "x", 1, 2), (5, "b", "y", 2, 3), (5, "a", "z", 3, None),
    ], key=_key)


def test_empty_and_composite_key(spark):
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    assert apply_scd2(empty, EDGE_SPEC).count() == 0
    df = spark.createDataFrame([(1, "A", 1, "n1"), (1, "B", 1, "n2"), (1, "A", 2, "n3")],
                               "K1 INT, K2 STRING, SEQ INT, Name STRING")
    spec = ChangeSpec(["k1", "k2"], "seq", except_columns=["SEQ"])
    assert rows(apply_scd1(df, spec), "K1", "K2", "Name") == [(1, "A", "n3"), (1, "B", "n2")]


@pytest.mark.parametrize("bad", [
    [(1, 1, "a", "x", False), (1, 1, "b", "x", False)],
    [(None, 1, "a", "x", False)],
    [(1, None, "a", "x", False)],
])
def test_invalid_logs_raise(spark, bad):
    df = spark.createDataFrame(bad, EDGE_SCHEMA)
    with pytest.raises((PySparkException, Py4JJavaError)):
        apply_scd2(df, EDGE_SPEC).collect()


def replay(log_rows):
    """Row-by-row reference: walk each key's distinct changes in sequence order."""
    out = []
    by_key = {}
    for r in set(log_rows):
        by_key.setdefault(r[0], []).append(r)
    for k, changes in by_key.items():
        changes.sort(key=lambda r: r[1])
        open_v = None
        prev = None
        for _, seq, tracked, untracked, is_del in changes:
            if is_del:
                if open_v:
                    out.append((k, open_v[1], open_v[2], open_v[0], seq))
                    open_v = None
            elif open_v is None or prev is None or prev[4] or open_v[1] != tracked:
                if open_v:
                    out.append((k, open_v[1], open_v[2], open_v[0], seq))
                open_v = [seq, tracked, untracked]
            else:
                open_v[2] = untracked
            prev = (k, seq, tracked, untracked, is_del)
        if open_v:
            out.append((k, open_v[1], open_v[2], open_v[0], None))
    return sorted(out, key=_key)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_replay_with_hot_key(spark, seed):
    rnd = random.Random(seed)
    data = []
    for k in range(6):
        n = 400 if k == 0 else rnd.randint(1, 30)  # key 0 is hot and gets split
        for seq in rnd.sample(range(1, 2000), n):
            is_del = rnd.random() < 0.15
            data.append((k, seq, None if is_del else rnd.choice(["a", "b", None]),
                         None if is_del else rnd.choice(["x", "y", None]), is_del))
    rnd.shuffle(data)
    df = spark.createDataFrame(data + data[:20], EDGE_SCHEMA)
    out = apply_scd2(df, EDGE_SPEC, rows_per_chunk=50, max_chunks=1000)
    assert rows(out, "k", "tracked", "untracked", "valid_from", "valid_to") == replay(data)
    scd1 = rows(apply_scd1(df, EDGE_SPEC), "k", "tracked", "untracked")
    open_versions = sorted((r[0], r[1], r[2]) for r in replay(data) if r[4] is None)
    assert sorted(scd1, key=str) == sorted(open_versions, key=str)


def test_mixed_case_and_timestamp_sequence(spark):
    df = spark.createDataFrame([(1, "2024-01-01 00:00:00", "a"), (1, "2024-01-02 00:00:00", "b")],
                               "UserID INT, TS STRING, v STRING").withColumn("TS", F.to_timestamp("TS"))
    out = apply_scd2(df, ChangeSpec(["userid"], "ts", except_columns=["ts"]))
    assert out.schema["valid_from"].dataType.typeName() == "timestamp"
    assert out.count() == 2
