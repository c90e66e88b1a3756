"""File-system steps on any Hadoop-supported store (local, HDFS, object stores).

Jobs publish tables as numbered version folders under a root: a version is complete once its
``_SUCCESS`` marker exists, so a crash mid-write leaves the previous version in force, and a
catalog table is pointed at the new folder only after it is complete. Each write attempt gets
its own folder, so no step ever deletes or overwrites earlier output.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


# Batches that a stream takes for the files of its source folder.
MOST_BATCHES = 6


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(full path, length, modification time) of the files directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime()))
                  for st in fs.listStatus(p) if st.isFile())


def files_per_batch(spark: SparkSession, folder: str, least: int) -> int:
    """How many files of ``folder`` a stream takes at a time, so that ``MOST_BATCHES`` are enough for all.

    A batch with changes of many keys writes much of its target again. If batches kept their size, a longer
    backlog would do that more often, and to a larger target.
    """
    return max(least, -(-len(list_files(spark, folder)) // MOST_BATCHES))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears under its name only when it is complete."""
    folder, name = path.rsplit("/", 1)
    write_text(spark, f"{folder}/_{name}", text)
    rename(spark, f"{folder}/_{name}", path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def _attempt_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:012d}-{uuid.uuid4().hex[:12]}"


def _version_of(name: str) -> int | None:
    m = re.fullmatch(r"v([0-9]{12})(-[0-9a-f]+)?", name)
    return int(m.group(1)) if m else None


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Complete versions under ``root``: version number -> folder of one complete attempt.

    Every write of a version goes to a fresh attempt folder and is complete once its
    ``_SUCCESS`` marker exists. Attempts of one version hold the same rows (a replay recomputes
    from the same inputs), so any complete one serves; nothing is ever deleted.
    """
    out: dict[int, str] = {}
    for name in list_names(spark, root):
        v = _version_of(name)
        if v is not None and v not in out and exists(spark, f"{root}/{name}/_SUCCESS"):
            out[v] = f"{root.rstrip('/')}/{name}"
    return out


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root`` in increasing order."""
    return sorted(complete_versions(spark, root))


def version_dir(spark: SparkSession, root: str, version: int) -> str:
    return complete_versions(spark, root)[version]


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    vs = [v for v in versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def read_latest(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    done = complete_versions(spark, root)
    vs = [v for v in done if below is None or v < below]
    return spark.read.parquet(done[max(vs)]) if vs else None


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` into a fresh attempt folder and return it. A replay
    of the same version writes another attempt beside the first instead of replacing it."""
    path = _attempt_dir(root, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def next_version_dir(spark: SparkSession, root: str) -> str:
    """A fresh attempt folder for the version after the latest complete one."""
    return _attempt_dir(root, (latest_version(spark, root) or 0) + 1)


def fresh_dir(parent: str, name: str) -> str:
    """A new, uniquely named folder path under ``parent`` for one write attempt."""
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def publish_table(spark: SparkSession, name: str, path: str, comment: str | None = None,
                  properties: dict[str, str] | None = None) -> None:
    """Point catalog table ``name`` at ``path`` (creating the table and namespace if absent)."""
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    describe_table(spark, name, comment, properties)


def describe_table(spark: SparkSession, name: str, comment: str | None, properties: dict[str, str] | None) -> None:
    if comment is not None:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
