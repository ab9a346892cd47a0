"""Named Parquet snapshots under a folder, and the JSON Lines record sink."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def default_name(prefix: str = "charge_records") -> str:
    return f"{prefix}_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S}"


def publish_snapshot(df: DataFrame, root: str, name: str | None = None,
                     prefix: str = "charge_records") -> DataFrame:
    """Write every row and column of ``df`` as snapshot ``name`` below ``root``.

    An empty table is refused before anything is written.  Returns one row: name, the
    number of rows written (counted from the written files) and the number of columns.
    """
    if df.isEmpty():
        raise ValueError("refusing to publish an empty table")
    name = name or default_name(prefix)
    path = os.path.join(root, name)
    df.write.mode("errorifexists").parquet(path)
    written = df.sparkSession.read.parquet(path)
    return written.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("name"), F.col("n_rows").cast("bigint"), F.lit(len(df.columns)).cast("int").alias("n_cols"))


SNAPSHOT_LIST_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
])


def _entries(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path))


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Name, row count, column count and column names of each readable snapshot below
    ``root``; entries that are not tables are skipped.

    Each snapshot's count is its own distributed aggregation; only the listing of names
    happens on the Spark driver.
    """
    parts = []
    for name in _entries(spark, root):
        if name.startswith(("_", ".")):
            continue
        try:
            table = spark.read.parquet(os.path.join(root, name))
            columns = table.columns
        except Exception:
            continue
        parts.append(table.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("name"), "n_rows", F.lit(len(columns)).cast("int").alias("n_cols"),
            F.array(*[F.lit(c) for c in columns]).cast("array<string>").alias("columns")))
    if not parts:
        return spark.createDataFrame([], SNAPSHOT_LIST_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row with every column present (nulls written as null);
    NaN is written as null and timestamps as ISO-8601 with microseconds and offset."""
    cleaned = df.select(*[
        F.nanvl(F.col(c), F.lit(None).cast(t)).alias(c) if t in ("double", "float") else F.col(c)
        for c, t in df.dtypes])
    (cleaned.write.option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
     .json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
            .json(path))
