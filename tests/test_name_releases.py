"""Releases that break a rule or stop half-way leave all three tables as they were."""

from __future__ import annotations

import uuid

import pytest

from changelane.operators.quality import QualityError
from changelane.plans.name_releases import NameTables, run_releases
from changelane.sources import storage

COUNTS = "year int, First_Name string, county string, sex string, count int"


def release(spark, year, *counts):
    return spark.createDataFrame([(year, name, "X", "F", n) for name, n in counts], COUNTS)


@pytest.fixture()
def tables(spark, workdir):
    return NameTables(spark, f"{workdir}/names", f"names_{uuid.uuid4().hex[:8]}")


def held(tables):
    return [sorted(map(str, tables.read(t).collect())) for t in ("raw", "prepared", "top")]


def test_report_of_each_release(spark, tables):
    # Invented counts; the releases of 2011 and 2013 hold a count that must not be.
    releases = [(2011, release(spark, 2011, ("Ann", 0))), (2012, release(spark, 2012, ("Bo", 5), ("Ann", 5), (None, 2))),
                (2013, release(spark, 2013, ("Cy", 9), (None, None))), (2014, release(spark, 2014, ("Bo", 7), ("Bo", 7)))]
    assert list(map(tuple, run_releases(tables, releases).orderBy("year").collect())) == [
        (2011, False, 0, 0, None, None), (2012, True, 1, 3, "Ann", 5), (2013, False, 1, 3, "Ann", 5), (2014, True, 0, 5, "Bo", 14)]
    shown = [spark.table(f"{tables.namespace}.baby_names_{t}") for t in ("raw", "prepared", "top")]
    assert [t.count() for t in shown] == [5, 5, 1]


def test_failed_rule_is_named(spark, tables):
    with pytest.raises(QualityError, match="valid_count"):
        tables.run(release(spark, 2012, ("Ann", -1)), 2012)
    assert tables.read("raw") is None


def test_a_stop_before_or_after_publishing(spark, tables, monkeypatch):
    tables.run(release(spark, 2012, ("Ann", 5)), 2012)
    before = held(tables)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_text", stop)
        tables.run(release(spark, 2013, ("Bo", 6)), 2013)
    assert held(tables) == before
    # Stopped between the marker and the catalog: the next run shows what was published.
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "publish_table", stop)
        patch.setattr(tables, "show", lambda: None if len(storage.versions(spark, tables.root)) < 2 else stop())
        tables.run(release(spark, 2013, ("Bo", 6)), 2013)
    tables.show()
    assert spark.table(f"{tables.namespace}.baby_names_raw").count() == tables.read("raw").count() == 2
    assert spark.table(f"{tables.namespace}.baby_names_top").first().First_Name == "Bo"
