"""Table readers.

Every job takes a folder and reads ``<folder>/<table>.parquet``; projection and filters written
after the read are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def user_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change log: user_id, name, city, operation, sequence_num, arrived_at."""
    return read_table(spark, root, "user_changes")


def user_upserts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert-only log: user_id, name, city, sequence_num."""
    return read_table(spark, root, "user_upserts")


def user_feed(spark: SparkSession, root: str) -> DataFrame:
    """Change feed of a mutable user table, with _change_type, _commit_version, _commit_timestamp."""
    return read_table(spark, root, "user_feed")


def user_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Full copies of a user table, one per snapshot_date."""
    return read_table(spark, root, "user_snapshots")


def name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw yearly first-name counts."""
    return read_table(spark, root, "name_counts")


def export_control(spark: SparkSession, root: str) -> DataFrame:
    """Export bookmarks, one row per registered source."""
    return read_table(spark, root, "export_control")
