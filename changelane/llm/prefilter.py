"""Semi-join reduction with a filter of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``wanted``, and few others, without a shuffle.

    Keys are hashed to ``SLOTS`` slots; the slots in use, a million at most, are broadcast. A join on
    the key still has to follow, but wide rows that it would drop are not moved for it.
    """
    slots = wanted.select(F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int").alias("_slot")).distinct()
    return (rows.withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int"))
            .join(F.broadcast(slots), "_slot", "left_semi").drop("_slot"))
