"""A Parquet table kept as numbered, immutable versions.

Version ``k`` is written to a fresh folder and only becomes visible when a small commit
file ``_commits/k`` naming that folder is created.  Readers take the highest committed
version.  Re-applying an already committed version is a no-op, so a batch replayed after
a restart changes nothing, and a write that died half-way is never visible.  Nothing is
ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _commit_dir(root: str) -> str:
    return os.path.join(root, "_commits")


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    fs, jvm = _fs(spark, root)
    commits = jvm.org.apache.hadoop.fs.Path(_commit_dir(root))
    if not fs.exists(commits):
        return {}
    out = {}
    for status in fs.listStatus(commits):
        name = status.getPath().getName()
        if name.isdigit():
            stream = fs.open(status.getPath())
            try:
                reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                out[int(name)] = reader.readLine()
            finally:
                stream.close()
    return out


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    k = max(versions)
    return k, os.path.join(root, versions[k])


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    found = latest_version(spark, root)
    if found is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(found[1])


def read_version(spark: SparkSession, root: str, k: int) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(os.path.join(root, versions[k])) if k in versions else None


def commit_version(spark: SparkSession, root: str, k: int, df: DataFrame) -> bool:
    """Write ``df`` as version ``k`` unless it is already committed.  Returns True if written."""
    if k in committed_versions(spark, root):
        return False
    folder = f"v{k:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(os.path.join(root, folder))
    fs, jvm = _fs(spark, root)
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(_commit_dir(root), str(k)))
    if fs.exists(marker):
        return False
    # create(path, overwrite=False) fails if another attempt committed first.
    stream = fs.create(marker, False)
    try:
        stream.write(bytearray(folder.encode("utf-8")))
    finally:
        stream.close()
    return True


def read_all(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of every committed version: the table of a log whose versions are appends."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, f) for _, f in sorted(versions.items())])
