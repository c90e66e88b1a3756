"""Yearly releases of first-name counts: three tables that change together or not at all.

A run adds a release to the raw table, prepares it under the quality rules and ranks its year. Everything
that it writes lies in one version folder, whose completion marker comes last. That one file publishes all
three tables: a run that fails or stops before it leaves raw, prepared and top table as they were. Only the
new release is written; the tables are made of the releases published so far. The catalog tables follow
the marker, and a run first brings them up to date if the one before stopped in between.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from changelane.operators.quality import QualityError, check
from changelane.plans.names import PREPARED_COMMENT, PREPARED_RULES, RAW_COMMENT, TOP_COMMENT, prepare, top_names
from changelane.sources import storage

RELEASE = "release"
COMMENTS = {"raw": RAW_COMMENT, "prepared": PREPARED_COMMENT, "top": TOP_COMMENT}


class NameTables:
    """The raw, prepared and top tables under ``root``, shown in the catalog as ``namespace``.baby_names_*."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark, self.root, self.namespace = spark, root.rstrip("/"), namespace

    def read(self, table: str) -> DataFrame | None:
        """``raw`` or ``prepared`` of all published releases, or ``top`` of the last; None before the first."""
        done = storage.complete_versions(self.spark, self.root)
        folders = [f"{done[v]}/{table}" for v in sorted(done)]
        return self.spark.read.parquet(*folders[-1 if table == "top" else 0:]) if folders else None

    def run(self, release: DataFrame, year: int) -> None:
        """Publish one release (year, First_Name, county, sex, count), or raise the rule that it breaks."""
        self.show()
        path, read = storage.next_version_dir(self.spark, self.root), self.spark.read.parquet
        release.write.parquet(f"{path}/raw")
        prepare(read(f"{path}/raw")).write.parquet(f"{path}/prepared")
        # Releases published before have passed the rules, so only the new rows need to.
        check(read(f"{path}/prepared"), PREPARED_RULES)
        top_names(self._with(f"{path}/prepared"), year).write.parquet(f"{path}/top")
        storage.write_text(self.spark, f"{path}/_SUCCESS", "")
        self.show()

    def _with(self, folder: str) -> DataFrame:
        new, before = self.spark.read.parquet(folder), self.read("prepared")
        return new if before is None else before.unionByName(new)

    def show(self) -> None:
        """Bring the catalog tables in line with the published releases."""
        done = storage.complete_versions(self.spark, self.root)
        if not done:
            return
        for table in ("raw", "prepared"):
            name = f"{self.namespace}.baby_names_{table}"
            if not self.spark.catalog.tableExists(name):
                self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.namespace}")
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read(table).schema)
                self.spark.sql(f"CREATE TABLE {name} ({columns}, {RELEASE} INT) USING parquet PARTITIONED BY ({RELEASE}) "
                               f"LOCATION '{self.root}/_declared/{table}'")
                storage.describe_table(self.spark, name, COMMENTS[table], None)
            shown = {int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
            for version in sorted(set(done) - shown):
                self.spark.sql(f"ALTER TABLE {name} ADD PARTITION ({RELEASE} = {version}) LOCATION '{done[version]}/{table}'")
        storage.publish_table(self.spark, f"{self.namespace}.baby_names_top", f"{done[max(done)]}/top", COMMENTS["top"])


def run_releases(tables: NameTables, releases: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Run every (year, release) in turn and report on each: whether it was published, its rows without a
    name, and what the raw and top tables hold afterwards. A release that breaks a rule is left out."""
    reports = []
    for year, release in releases:
        published = True
        try:
            tables.run(release, year)
        except QualityError:
            published = False
        raw, top = tables.read("raw"), tables.read("top")
        first = top.orderBy(top.Total_Count.desc(), top.First_Name.asc_nulls_last()).first() if top is not None else None
        reports.append((year, published, release.where("First_Name IS NULL").count(), raw.count() if raw is not None else 0,
                        *(first or (None, None))))
    return tables.spark.createDataFrame(
        reports, "year int, published boolean, null_names long, raw_rows long, top_name string, top_count long")
