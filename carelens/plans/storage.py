"""Snapshot and export jobs over the ``charge_records`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelens.session import run_folder
from carelens.sources import snapshots
from carelens.sources.tables import charge_records


def publish_snapshot(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Snapshot charge_records under a fresh folder (named with the UTC time by default)."""
    root = run_folder(spark, "snapshots")
    return snapshots.publish_snapshot(charge_records(spark, data_dir), root, name)


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every readable snapshot below ``root`` with its size and columns."""
    return snapshots.list_snapshots(spark, root)


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write charge_records as JSON Lines and read the files back with its schema."""
    df = charge_records(spark, data_dir)
    path = os.path.join(run_folder(spark, "json-export"), "records")
    snapshots.write_json_records(df, path)
    return snapshots.read_json_records(spark, path, df.schema)


EXPORT_JSON_RECORDS_SQL = """
SELECT record_id, upload_id, drg_code, definition, classification, provider_id, provider, state, region,
       discharges,
       CASE WHEN isnan(charges) THEN NULL ELSE charges END AS charges,
       CASE WHEN isnan(payments) THEN NULL ELSE payments END AS payments,
       CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate,
       CASE WHEN isnan(avg_stay_days) THEN NULL ELSE avg_stay_days END AS avg_stay_days,
       reported_at, loaded_at
FROM charge_records
"""
