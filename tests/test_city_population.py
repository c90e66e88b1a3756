"""City counts carried through a stream, whatever the batches and stops."""

from __future__ import annotations

import pytest

from changelane.sources import storage
from changelane.streaming.city_population import CityCounts, run_city_counts

FEED = "userid long, city string, _change_type string, _commit_version long"
# Made-up changes: a move, a change that keeps the city, a departure for good, a return, a null city.
ROWS = [(1, "Rome", "insert", 1), (1, "Rome", "update_preimage", 2), (1, "Oslo", "update_postimage", 2),
        (1, "Oslo", "update_postimage", 4), (2, "Rome", "insert", 1), (2, "Rome", "delete", 3), (2, "Rome", "insert", 5),
        (3, None, "insert", 2), (3, None, "delete", 6)]
COUNTS = {("Rome", 3, 2, 1), ("Oslo", 1, 0, 1), (None, 1, 1, 0)}


def counts(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_counts_go_on_after_a_stop(spark, workdir):
    source = f"{workdir}/source"
    schema = spark.createDataFrame(ROWS, FEED).schema
    for part in (ROWS[:5], ROWS[5:]):
        for row in part:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(source)
        found = run_city_counts(spark, source, schema, f"{workdir}/kept", files_per_batch=3)
    assert counts(found) == COUNTS


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_late_and_repeated_batches(spark, workdir, order):
    sink = CityCounts(spark, workdir)
    assert counts(sink.read()) == set()
    for batch, part in enumerate(order):
        rows = spark.createDataFrame(ROWS[part::3], FEED)
        sink(rows, batch)
        sink(rows, batch)  # the same batch again, as after a stop before its end was recorded
    assert counts(sink.read()) == COUNTS


def test_a_long_backlog_takes_few_batches(spark, workdir):
    # Made-up feed: 40 users in as many files.
    feed = spark.range(40).selectExpr("id AS userid", "'Rome' AS city", "'insert' AS _change_type", "id AS _commit_version")
    feed.repartition(40, "userid").sortWithinPartitions("userid").write.option("maxRecordsPerFile", 1).parquet(f"{workdir}/source")
    found = run_city_counts(spark, f"{workdir}/source", feed.schema, f"{workdir}/kept", files_per_batch=2)
    assert list(map(tuple, found.collect())) == [("Rome", 40, 0, 40)]
    assert len(storage.versions(spark, f"{workdir}/kept/counts")) <= 6
