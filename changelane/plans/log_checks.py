"""Validate a change log before applying it and set aside rows that cannot be applied.

Six checks, always all reported: null_user_id, null_sequence, unknown_operation (not exactly
INSERT, UPDATE or DELETE), conflicting_change (rows whose key and sequence are shared by a
different row; all such rows), repeated_row (rows minus distinct rows) and orphan_delete
(distinct deletes whose user has no live version just before them). Rows failing one of the
first four go to a quarantine table; the rest are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.operators import keyed_order as ko
from changelane.operators.scd import apply_scd1
from changelane.plans.users import KEY, SCD1_SPEC, SEQ
from changelane.session import new_work_dir
from changelane.sources.tables import user_changes

CHECKS = ["null_user_id", "null_sequence", "unknown_operation", "conflicting_change",
          "repeated_row", "orphan_delete"]


def flag_rows(log: DataFrame) -> DataFrame:
    """Add boolean columns for the per-row checks. Conflicts are found by grouping on (key,
    sequence): a group whose smallest and largest row differ holds different rows. That
    grouping spreads a hot user over many tasks by sequence."""
    full = F.struct(*[F.col(c) for c in log.columns])
    groups = (log.where(F.col(KEY).isNotNull() & F.col(SEQ).isNotNull())
              .groupBy(KEY, SEQ).agg(F.min(full).alias("_lo"), F.max(full).alias("_hi"))
              .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
              .select(KEY, SEQ, F.lit(True).alias("conflicting_change")))
    op_ok = F.coalesce(F.col("operation").isin("INSERT", "UPDATE", "DELETE"), F.lit(False))
    return (log.join(groups, [KEY, SEQ], "left")
            .withColumn("conflicting_change", F.coalesce("conflicting_change", F.lit(False)))
            .withColumn("null_user_id", F.col(KEY).isNull())
            .withColumn("null_sequence", F.col(SEQ).isNull())
            .withColumn("unknown_operation", ~op_ok))


def quarantine_condition():
    return (F.col("null_user_id") | F.col("null_sequence") | F.col("unknown_operation")
            | F.col("conflicting_change"))


def orphan_deletes(clean: DataFrame) -> DataFrame:
    """Distinct deletes whose previous change (by sequence) is missing or a delete."""
    rows = clean.select(KEY, SEQ, (F.col("operation") == "DELETE").alias("_d"))
    chunked, distinct = ko.ordered_distinct(rows, [KEY], [SEQ])
    nb = ko.with_neighbors(distinct, [KEY], [SEQ], ["_d"], edges_of=chunked)
    return nb.where(F.col("_d") & (F.col("_prev").isNull() | F.col("_prev._d")))


def check_counts(log: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """The six checks as (check, rows). ``flagged`` may pass rows already flagged (for example
    read back from storage) so the conflict grouping is not computed again."""
    flagged = flagged if flagged is not None else flag_rows(log)
    counts = flagged.agg(*[F.count_if(F.col(c)).alias(c) for c in CHECKS[:4]])
    data_cols = log.columns
    repeated = (log.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_n"))
                .select(F.sum(F.col("_n") - 1)).scalar())
    clean = flagged.where(~quarantine_condition()).select(*data_cols)
    orphans = orphan_deletes(clean).select(F.count(F.lit(1))).scalar()
    one = counts.select("*", repeated.alias("repeated_row"), orphans.alias("orphan_delete"))
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("rows"))
        for c in CHECKS])))


def q_change_log_checks(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the checks, write failing rows to a quarantine table and apply the remaining rows.

    The flagged log is written once and read back by the quarantine, the apply and the counts.
    """
    work = work or new_work_dir(spark, "change_log_checks")
    log = user_changes(spark, root)
    flag_rows(log).write.parquet(f"{work}/flagged")
    flagged = spark.read.parquet(f"{work}/flagged")
    flagged.where(quarantine_condition()).write.parquet(f"{work}/quarantine")
    clean = flagged.where(~quarantine_condition()).select(*log.columns)
    apply_scd1(clean, SCD1_SPEC).write.parquet(f"{work}/current")
    return check_counts(flagged.select(*log.columns), flagged)


CHANGE_LOG_CHECKS_SQL = """
WITH conflicts AS (
  SELECT user_id, sequence_num FROM user_changes
  WHERE user_id IS NOT NULL AND sequence_num IS NOT NULL GROUP BY ALL
  HAVING count(DISTINCT (user_id, name, city, operation, sequence_num, arrived_at)) > 1),
f AS (
  SELECT c.*, (k.user_id IS NOT NULL) AS conflicting,
         c.user_id IS NULL AS nu, c.sequence_num IS NULL AS ns,
         NOT coalesce(c.operation IN ('INSERT', 'UPDATE', 'DELETE'), false) AS uo
  FROM user_changes c LEFT JOIN conflicts k USING (user_id, sequence_num)),
clean AS (SELECT DISTINCT user_id, sequence_num, operation = 'DELETE' AS d FROM f
          WHERE NOT (nu OR ns OR uo OR conflicting)),
o AS (SELECT *, lag(d) OVER (PARTITION BY user_id ORDER BY sequence_num) AS pd FROM clean)
SELECT 'null_user_id' AS "check", count(*) FILTER (WHERE nu) AS rows FROM f
UNION ALL SELECT 'null_sequence', count(*) FILTER (WHERE ns) FROM f
UNION ALL SELECT 'unknown_operation', count(*) FILTER (WHERE uo) FROM f
UNION ALL SELECT 'conflicting_change', count(*) FILTER (WHERE conflicting) FROM f
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM user_changes) -
    (SELECT count(*) FROM (SELECT DISTINCT * FROM user_changes))
UNION ALL SELECT 'orphan_delete', count(*) FILTER (WHERE d AND (pd IS NULL OR pd)) FROM o
"""
