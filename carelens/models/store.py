"""Where fitted models live: a folder per data source and model below the shared root.

A job that needs a model another job fits (the payment forest for its importances and
export, the volume classifier for scoring, the isolation forest for streaming) loads the
newest saved copy when one exists, and otherwise fits and saves it.  Each save goes to a fresh
attempt folder; a small marker file naming the finished attempt is written last, so readers
only ever see a complete model, every new fit becomes the current one and nothing is deleted.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from carelens.session import shared_root


def model_base(spark: SparkSession, data_dir: str, name: str) -> str:
    fs, path = _fs(spark, data_dir)
    key = hashlib.sha1(fs.makeQualified(path).toString().encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_root(spark).rstrip("/"), "models", key, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> bool:
    fs, p = _fs(spark, path)
    if not overwrite and fs.exists(p):
        return False
    stream = fs.create(p, overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return True


def write_json(spark: SparkSession, path: str, value) -> None:
    write_text(spark, path, json.dumps(value), overwrite=False)


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def find(spark: SparkSession, data_dir: str, name: str) -> str | None:
    base = model_base(spark, data_dir, name)
    fs, markers = _fs(spark, os.path.join(base, "finished"))
    names = [f.getPath().getName() for f in fs.listStatus(markers)] if fs.exists(markers) else []
    return os.path.join(base, max(names).partition("-")[2]) if names else None


def publish(spark: SparkSession, data_dir: str, name: str, save: Callable[[str], None]) -> str:
    """Save with ``save(folder)`` into a fresh attempt folder, make it current and return it."""
    base = model_base(spark, data_dir, name)
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    save(os.path.join(base, attempt))
    write_text(spark, os.path.join(base, "finished", f"{time.time_ns():020d}-{attempt}"), attempt)
    return os.path.join(base, attempt)
