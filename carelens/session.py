"""Session construction and the shared working folder for checkpoints and outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every carelens job relies on: UTC timestamps, adaptive execution (runtime
# broadcast decisions, partition coalescing and skew splitting) and Arrow transfer for the
# few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage, keep streaming progress or persist intermediate tables
    write below this folder, so that the work survives the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # Unset: fall back to a folder below the warehouse, which a cluster keeps on shared
        # storage, and record it so later jobs of the session agree.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_carelens_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    path = os.path.join(shared_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the carelens package importable in executor Python workers.

    Jobs with Pandas UDFs, ``mapInPandas`` or ``applyInPandas`` send functions that live in
    this package; the package is zipped once per application and added with ``addPyFile``,
    which copies it to every executor.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    handle, path = tempfile.mkstemp(prefix="carelens-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy, so
    later actions and lost executors never recompute its plan."""
    shared_root(df.sparkSession)
    return df.checkpoint()
