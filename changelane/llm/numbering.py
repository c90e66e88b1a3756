"""Gapless numbers along an order, for tables of any size and with groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.session import new_work_dir

PART_BITS = 33  # monotonically_increasing_id holds the place within a partition in its lower bits


def number_rows(rows: DataFrame, group: str, order: Sequence[Column | str], name: str = "at") -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... within each ``group`` along ``order``, nulls first, and
    ``n``, the number of rows of the group. ``group`` must not be null.

    The rows are cut into sorted ranges, so that a group of any size spreads over many tasks. They are
    written once: ties then keep their numbers in every later use. A range's rows of one group start
    where those of the ranges before it end, which takes one row for each range and group.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "numbering")
    (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    part = F.shiftright("_place", PART_BITS).alias("_part")
    placed = spark.read.parquet(path).select("*", part)
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select(group, "_part", F.sum("_rows").over(whole).alias("n"),
                      (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (placed.join(starts, [group, "_part"]).withColumn(name, F.col("_place") + F.col("_shift"))
            .drop("_place", "_part", "_shift"))
