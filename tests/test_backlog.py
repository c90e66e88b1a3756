"""How much of a backlog a stream takes at a time."""

from __future__ import annotations

from changelane.sources import storage


def test_batches_grow_with_the_backlog(spark, workdir):
    for rows in (3, 60):
        spark.range(rows).repartition(1).write.option("maxRecordsPerFile", 1).parquet(f"{workdir}/{rows}")
    assert storage.files_per_batch(spark, f"{workdir}/3", 2) == 2
    assert storage.files_per_batch(spark, f"{workdir}/60", 2) * storage.MOST_BATCHES >= 60
    assert storage.files_per_batch(spark, f"{workdir}/none", 2) == 2
