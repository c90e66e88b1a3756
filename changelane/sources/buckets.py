"""Tables laid out by key: a new version writes only the buckets that changed.

Rows go to buckets by the hash of their key. Every version is one write into a fresh folder, with one
subfolder for each bucket that it changes, and a small pointer file that names the folders of all buckets.
The pointer file comes last, so a version is there whole or not at all. Folders of unchanged buckets are
shared by many versions; nothing is moved, overwritten or deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelane.sources import storage

BUCKET = "_bucket"
BUCKETS = 16
# Stands for rows that are not to go to any bucket.
NO_BUCKET = -1
# An appended bucket is written as one again when it has come in this many pieces.
MOST_PIECES = 20


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class BucketTable:
    """Versions of a table under ``root``, keyed by ``keys``. More ``buckets`` mean less to rewrite for a small
    change; the number must stay the same for the life of a table."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), list(keys), buckets

    def touched(self, rows: DataFrame, left_out: Column | None = None) -> list[int]:
        """The buckets that hold the keys of ``rows``, and ``NO_BUCKET`` if there are rows for which ``left_out``
        is true; at most ``buckets`` numbers and one more come to the driver."""
        bucket = bucket_of(self.keys, self.buckets)
        if left_out is not None:
            bucket = F.when(left_out, NO_BUCKET).otherwise(bucket)
        return sorted(r[0] for r in rows.select(bucket).distinct().collect())

    def versions(self) -> list[int]:
        """Complete versions in increasing order."""
        return sorted(self._pointer_files())

    def _pointer_files(self) -> dict[int, str]:
        """The latest complete attempt at each version."""
        names = storage.list_names(self.spark, f"{self.root}/_versions")
        return {int(n.split("-")[0]): n for n in names if n[0].isdigit()}

    def _pointers(self, below: int | None) -> dict | None:
        done = self._pointer_files()
        known = [v for v in done if below is None or v < below]
        return json.loads(storage.read_text(self.spark, f"{self.root}/_versions/{done[max(known)]}")) if known else None

    def folders(self, below: int | None = None) -> dict[int, list[str]]:
        """Where each bucket's rows are, in the latest version (before ``below``)."""
        pointers = self._pointers(below)
        return {int(b): paths for b, paths in pointers["folders"].items()} if pointers else {}

    def read(self, only: Iterable[int] | None = None, below: int | None = None) -> DataFrame | None:
        """The latest version (before ``below``), of all buckets or of some; None if there is no version."""
        pointers = self._pointers(below)
        if pointers is None:
            return None
        wanted = None if only is None else set(only)
        paths = [p for b, ps in pointers["folders"].items() if wanted is None or int(b) in wanted for p in ps]
        schema = T.StructType.fromJson(pointers["schema"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, version: int, touched: Iterable[int], laid_out: bool = False) -> dict[int, list[str]]:
        """A version in which ``rows`` are all that the ``touched`` buckets hold. Returns their folders. Rows that
        come from files of the same buckets are ``laid_out`` already and need no shuffle."""
        made = self._store(rows, version, laid_out)
        changed = {b: [made[b]] if b in made else [] for b in {*touched, *made}}
        self._point(self.folders(version) | changed, version, rows.schema)
        return changed

    def append(self, rows: DataFrame, version: int, count: bool = False) -> dict[int, str]:
        """A version with ``rows`` added. Returns the folders with the new rows of the buckets that got some.
        With ``count`` in every call, :meth:`most_rows` knows how large buckets are."""
        made, before = self._store(rows, version), self.folders(version)
        after = before | {b: [*before.get(b, []), path] for b, path in made.items()}
        counts = self._counts(version) if count else None
        if counts is not None:
            counts |= {b: counts.get(b, 0) + n for b, n in self._count(made).items()}
        self._point(after, version, rows.schema, counts)
        full = [b for b in made if len(after[b]) >= MOST_PIECES]
        if full:
            joined = self._store(self.read(full, version + 1), version)
            self._point(after | {b: [path] for b, path in joined.items()}, version, rows.schema, counts)
        return made

    def most_rows(self, only: Iterable[int], below: int | None = None) -> int | None:
        """Rows of the largest of these buckets, which no key can exceed. None if some were not counted."""
        counts = self._counts(below)
        return None if counts is None else max((counts.get(b, 0) for b in only), default=0)

    def _counts(self, below: int | None) -> dict[int, int] | None:
        pointers = self._pointers(below)
        if pointers is None:
            return {}
        counts = pointers.get("rows")
        return None if counts is None else {int(b): n for b, n in counts.items()}

    def _count(self, made: dict[int, str]) -> dict[int, int]:
        """Rows of each bucket in the folders of one write. No column is read for it."""
        if not made:
            return {}
        written = self.spark.read.schema(f"{BUCKET} INT").parquet(next(iter(made.values())).rsplit("/", 1)[0])
        return {r[0]: r[1] for r in written.groupBy(BUCKET).count().collect()}

    def _store(self, rows: DataFrame, version: int, laid_out: bool = False) -> dict[int, str]:
        path = storage.fresh_dir(self.root, f"v{version:012d}")
        rows = rows.withColumn(BUCKET, bucket_of(self.keys, self.buckets))
        (rows if laid_out else rows.hint("rebalance", BUCKET)).write.partitionBy(BUCKET).parquet(path)
        return self._subfolders(path)

    def _subfolders(self, path: str) -> dict[int, str]:
        return {int(n.split("=")[1]): f"{path}/{n}" for n in storage.list_names(self.spark, path) if n.startswith(f"{BUCKET}=")}

    def _point(self, folders: dict[int, list[str]], version: int, schema: T.StructType, counts: dict[int, int] | None = None) -> None:
        text = json.dumps({"folders": {b: paths for b, paths in folders.items() if paths}, "schema": schema.jsonValue(), "rows": counts})
        name = f"{version:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        storage.write_text_once(self.spark, f"{self.root}/_versions/{name}", text)


def declare_table(spark: SparkSession, name: str, ddl: str, location: str, comment: str | None = None,
                  properties: dict[str, str] | None = None) -> None:
    """A catalog table over buckets, empty at first. They are its partitions, in the column ``_bucket``."""
    if spark.catalog.tableExists(name):
        return
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    spark.sql(f"CREATE TABLE {name} ({ddl}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) LOCATION '{location}'")
    storage.describe_table(spark, name, comment, properties)


def publish_buckets(table: BucketTable, name: str, folders: dict[int, list[str]]) -> None:
    """Point the partitions of catalog table ``name`` at ``folders``, one or none for each bucket."""
    spark = table.spark
    if not spark.catalog.tableExists(name):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.read([]).schema)
        declare_table(spark, name, ddl, f"{table.root}/_declared")
    if folders:
        # The table is external: only its list of partitions changes, never a file.
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION ({BUCKET} = {b})" for b in folders))
    added = " ".join(f"PARTITION ({BUCKET} = {b}) LOCATION '{paths[0]}'" for b, paths in folders.items() if paths)
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {added}")
    spark.catalog.refreshTable(name)
