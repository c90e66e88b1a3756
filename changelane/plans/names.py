"""Quality-checked batch jobs over yearly first-name counts (``name_counts``).

Stages: raw load (CSV with header and inferred types) -> prepared table under two named rules
(``valid_first_name`` only counted, ``valid_count`` must hold) -> ranked summaries. Every stage is
written as a new table version and published only when complete; a failed must-hold rule leaves
the previously published table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelane.operators.quality import QualityError, Rule, check, quality_report
from changelane.session import new_work_dir
from changelane.sources import storage
from changelane.sources.tables import name_counts

RAW_COMMENT = "Raw yearly first-name counts, as published."
PREPARED_COMMENT = "Yearly first-name counts cleaned and prepared for analysis."
TOP_COMMENT = "The ten most frequent first names of one birth year."

# The two rules of the prepared stage, on its output columns.
PREPARED_RULES = [Rule("valid_first_name", "First_Name IS NOT NULL", "expect"),
                  Rule("valid_count", "Count > 0", "fail")]
# The same rules on the raw column names.
RAW_RULES = [Rule("valid_first_name", "first_name IS NOT NULL", "expect"),
             Rule("valid_count", "count > 0", "fail")]


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published CSV with a header and inferred types; rename the spaced column."""
    df = spark.read.csv(path, header=True, inferSchema=True)
    return df.withColumnRenamed("First Name", "First_Name")


def prepare(raw: DataFrame) -> DataFrame:
    """Project and rename raw counts to Year_Of_Birth, First_Name, Count (repeats kept)."""
    return (raw.withColumnRenamed("year", "Year_Of_Birth").withColumnRenamed("count", "Count")
            .select("Year_Of_Birth", "First_Name", "Count"))


def top_names(prepared: DataFrame, year: int, k: int = 10) -> DataFrame:
    """The ``k`` names with the largest total count in ``year``; ties by name (binary order),
    the null-name group last. Spark plans this as a per-partition top-k merge, not a full sort."""
    totals = (prepared.where(F.col("Year_Of_Birth") == year).groupBy("First_Name")
              .agg(F.sum("Count").alias("Total_Count")))
    return totals.orderBy(F.col("Total_Count").desc(), F.col("First_Name").asc_nulls_last()).limit(k)


def stage(spark: SparkSession, df: DataFrame, root: str, rules: list[Rule] | None = None
          ) -> tuple[str, list[dict]]:
    """Write ``df`` beside the versions of ``root`` and check the rules on what was written.

    Checking the staged copy reads it from storage instead of recomputing it. A staged folder is no
    version yet, so a violation leaves readers with the version before.
    """
    path = storage.fresh_dir(f"{root}/_staged", "attempt")
    df.write.parquet(path)
    return path, check(spark.read.parquet(path), rules) if rules else []


def publish(spark: SparkSession, staged: str, root: str, table: str, comment: str) -> DataFrame:
    """Make a staged folder the next version and point the table at it."""
    path = storage.next_version_dir(spark, root)
    storage.mkdirs(spark, root)
    if not storage.rename(spark, staged, path):
        raise OSError(f"{staged} could not be moved to {path}")
    storage.publish_table(spark, table, path, comment)
    return spark.table(table)


def write_checked(spark: SparkSession, df: DataFrame, root: str, table: str, comment: str,
                  rules: list[Rule] | None = None) -> tuple[DataFrame, list[dict]]:
    """Stage, check and publish one table."""
    staged, report = stage(spark, df, root, rules)
    return publish(spark, staged, root, table, comment), report


def run_names_job(spark: SparkSession, raw: DataFrame, work: str, year: int = 2021,
                  namespace: str = "names") -> tuple[DataFrame, list[dict]]:
    """Whole job: raw table -> checked prepared table -> top-10 table for ``year``. Nothing is
    published before all three are written and the rules hold."""
    read = spark.read.parquet
    raw_at, _ = stage(spark, raw, f"{work}/raw")
    prepared_at, report = stage(spark, prepare(read(raw_at)), f"{work}/prepared", PREPARED_RULES)
    top_at, _ = stage(spark, top_names(read(prepared_at), year), f"{work}/top")
    publish(spark, raw_at, f"{work}/raw", f"{namespace}.baby_names_raw", RAW_COMMENT)
    publish(spark, prepared_at, f"{work}/prepared", f"{namespace}.baby_names_prepared", PREPARED_COMMENT)
    top = publish(spark, top_at, f"{work}/top", f"{namespace}.top_baby_names_{year}", TOP_COMMENT)
    return top, report


def raw_from_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw stage from the Parquet copy of the counts: first_name renamed to First_Name."""
    return name_counts(spark, root).withColumnRenamed("first_name", "First_Name")


def q_top_names_2021(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Whole quality-checked batch job ending in the ten most frequent first names of 2021."""
    work = work or new_work_dir(spark, "top_names_2021")
    top, _ = run_names_job(spark, raw_from_table(spark, root), work, 2021)
    return top


def q_names_raw_load(spark: SparkSession, csv_path: str, work: str | None = None) -> DataFrame:
    """Read the raw CSV (header, inferred types), rename 'First Name', store as the raw table."""
    work = work or new_work_dir(spark, "names_raw_load")
    raw = read_raw_csv(spark, csv_path)
    table, _ = write_checked(spark, raw, f"{work}/raw", "names.baby_names_raw", RAW_COMMENT)
    return table


def q_names_prepared(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The prepared table under its two rules (fails on valid_count before publishing)."""
    work = work or new_work_dir(spark, "names_prepared")
    table, _ = write_checked(spark, prepare(raw_from_table(spark, root)), f"{work}/prepared",
                             "names.baby_names_prepared", PREPARED_COMMENT, PREPARED_RULES)
    return table


def q_names_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: how many rows of the name counts pass and fail."""
    return quality_report(name_counts(spark, root), RAW_RULES)


def q_names_quality_gate(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Gate on valid_count: raises naming the rule on any violation and publishes nothing
    (the previous prepared table stays); otherwise publishes the prepared table."""
    work = work or new_work_dir(spark, "names_quality_gate")
    gate = [r for r in PREPARED_RULES if r.action == "fail"]
    prepared = prepare(raw_from_table(spark, root))
    report = quality_report(prepared, gate).collect()
    for row in report:
        if row["failed"] > 0:
            raise QualityError(row["rule"], row["failed"])
    write_checked(spark, prepared, f"{work}/prepared", "names.baby_names_prepared",
                  PREPARED_COMMENT, PREPARED_RULES)
    rows = [(r["rule"], int(r["failed"]), r["failed"] == 0) for r in report]
    return spark.createDataFrame(rows, "rule string, violations long, published boolean")


def top_names_per_year(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent names of every year. ``row_number() <= k`` lets Spark cut each
    partition to k rows per year before the shuffle (window group limit)."""
    totals = (counts.groupBy(F.col("year").alias("Year_Of_Birth"), F.col("first_name").alias("First_Name"))
              .agg(F.sum("count").alias("Total_Count")))
    w = Window.partitionBy("Year_Of_Birth").orderBy(F.col("Total_Count").desc(),
                                                    F.col("First_Name").asc_nulls_last())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def q_top_names_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent first names in every birth year."""
    return top_names_per_year(name_counts(spark, root))


def q_name_totals_by_year_sex(spark: SparkSession, root: str) -> DataFrame:
    """Births and distinct names (as stored) per birth year and sex."""
    return (name_counts(spark, root).groupBy("year", "sex")
            .agg(F.sum("count").alias("total_count"),
                 F.count_distinct("first_name").alias("distinct_names")))


def q_name_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each name per year (ties share a rank) and its rank the year before."""
    totals = (name_counts(spark, root).where(F.col("first_name").isNotNull())
              .groupBy("year", "first_name").agg(F.sum("count").alias("total")))
    # Names with one total share a rank, so the window needs a row for each distinct total only.
    above = Window.partitionBy("year").orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (totals.groupBy("year", "total").agg(F.count(F.lit(1)).alias("_names"))
             .withColumn("rank", (F.coalesce(F.sum("_names").over(above), F.lit(0)) + 1).cast("int")).drop("_names"))
    ranked = totals.join(ranks, ["year", "total"]).select("year", "first_name", "total", "rank")
    prev = ranked.select((F.col("year") + 1).alias("year"), "first_name",
                         F.col("rank").alias("prev_rank"))
    return ranked.join(prev, ["year", "first_name"], "left").select(
        "year", "first_name", "total", "rank", "prev_rank")


def q_name_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Names published under several spellings differing only in case or surrounding spaces."""
    df = name_counts(spark, root).where(F.col("first_name").isNotNull())
    canonical = F.lower(F.trim(F.col("first_name")))
    return (df.groupBy(canonical.alias("canonical"))
            .agg(F.count_distinct("first_name").alias("spellings"),
                 F.sum("count").alias("total_count"))
            .where(F.col("spellings") >= 2))


def q_distinct_names_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct first names (as stored) per year (HyperLogLog++)."""
    return (name_counts(spark, root).groupBy("year")
            .agg(F.approx_count_distinct("first_name", rsd).alias("approx_names")))


# Reference SQL (DuckDB) used by the tests.
TOP_NAMES_2021_SQL = """
SELECT first_name AS First_Name, sum(count) AS Total_Count FROM name_counts WHERE year = 2021
GROUP BY 1 ORDER BY Total_Count DESC, First_Name ASC NULLS LAST LIMIT 10
"""
NAMES_QUALITY_REPORT_SQL = """
SELECT 'valid_first_name' AS rule, 'expect' AS action,
       count(*) FILTER (WHERE first_name IS NOT NULL) AS passed,
       count(*) FILTER (WHERE first_name IS NULL) AS failed FROM name_counts
UNION ALL
SELECT 'valid_count', 'fail', count(*) FILTER (WHERE count > 0),
       count(*) FILTER (WHERE count IS NULL OR count <= 0) FROM name_counts
"""
NAMES_PREPARED_SQL = """
SELECT year AS Year_Of_Birth, first_name AS First_Name, count AS Count FROM name_counts
"""
TOP_NAMES_PER_YEAR_SQL = """
SELECT * FROM (
  SELECT year AS Year_Of_Birth, first_name AS First_Name, sum(count) AS Total_Count,
         row_number() OVER (PARTITION BY year ORDER BY sum(count) DESC, first_name ASC NULLS LAST) AS rank
  FROM name_counts GROUP BY year, first_name) WHERE rank <= 10
"""
NAME_TOTALS_BY_YEAR_SEX_SQL = """
SELECT year, sex, sum(count) AS total_count, count(DISTINCT first_name) AS distinct_names
FROM name_counts GROUP BY year, sex
"""
NAME_RANK_CHANGES_SQL = """
WITH t AS (SELECT year, first_name, sum(count) AS total FROM name_counts
           WHERE first_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INT) AS rank FROM t)
SELECT r.year, r.first_name, r.total, r.rank, p.rank AS prev_rank
FROM r LEFT JOIN r p ON p.year = r.year - 1 AND p.first_name = r.first_name
"""
NAME_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(first_name, ' ')) AS canonical, count(DISTINCT first_name) AS spellings,
       sum(count) AS total_count
FROM name_counts WHERE first_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT first_name) >= 2
"""
DISTINCT_NAMES_APPROX_SQL = """
SELECT year, count(DISTINCT first_name) AS approx_names FROM name_counts GROUP BY year
"""
