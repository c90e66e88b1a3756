"""Inserts of text rows into a typed user table that fills in what they leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.functions.timestamps import parse_time_text

COLUMNS = ["userid", "name", "city", "modifiedtime"]


def insert_text_rows(rows: DataFrame, table: str, location: str) -> DataFrame:
    """Insert ``rows`` (userid, name, city, modifiedtime as UTC text) into ``table``, which is created at
    ``location`` if absent, and return the whole table. Its column ``loaded_at`` defaults to the time of the insert."""
    spark: SparkSession = rows.sparkSession
    if "." in table:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (userid BIGINT, name STRING, city STRING, modifiedtime TIMESTAMP, "
              f"loaded_at TIMESTAMP DEFAULT current_timestamp()) USING parquet LOCATION '{location}'")
    typed = rows.select("userid", "name", "city", parse_time_text(F.col("modifiedtime")).alias("modifiedtime"))
    spark.sql(f"INSERT INTO {table} ({', '.join(COLUMNS)}) SELECT * FROM {{rows}}", rows=typed)
    return spark.table(table)
