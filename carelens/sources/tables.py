"""Reading the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def charge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_records")
