"""Cleaning jobs: rate repairs, classification lookup and the current-version table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import cleaning
from carelens.session import run_folder
from carelens.sources import versioned
from carelens.sources.tables import charge_records, read_table


def clip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir)
    return df.select("record_id", "loaded_at", cleaning.clipped_ratio("rate").alias("rate"))


CLIP_RATE_SQL = """
SELECT record_id, loaded_at,
       CASE WHEN rate IS NULL OR isnan(rate) THEN NULL WHEN rate < 0.05 THEN 0.05
            WHEN rate > 1.87 THEN 1.87 ELSE rate END AS rate
FROM charge_records
"""


def repair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select("record_id", "upload_id", "loaded_at", "rate", "payments", "charges")
    return cleaning.repair_ratio(df).select("record_id", "upload_id", "loaded_at", "rate", "rate_derived")


REPAIR_RATES_SQL = """
WITH f AS (SELECT upload_id, bool_or(rate IS NULL OR isnan(rate)) AS d FROM charge_records GROUP BY upload_id)
SELECT record_id, c.upload_id, loaded_at,
       CASE WHEN f.d THEN
         CASE WHEN charges IS NULL OR isnan(charges) OR charges = 0 OR payments IS NULL OR isnan(payments)
              THEN NULL ELSE payments / charges END
       ELSE rate END AS rate,
       f.d AS rate_derived
FROM charge_records c JOIN f ON c.upload_id = f.upload_id
"""


def lookup_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select("record_id", "loaded_at", "definition")
    mapping = read_table(spark, data_dir, "definition_classes")
    return cleaning.lookup_classification(df, mapping).select("record_id", "loaded_at", "definition", "derived_class")


LOOKUP_CLASSIFICATION_SQL = """
SELECT c.record_id, c.loaded_at, c.definition, coalesce(d.classification, 'Other') AS derived_class
FROM charge_records c LEFT JOIN definition_classes d ON c.definition = d.definition
"""


def apply_batch(spark: SparkSession, table_root: str, batch: DataFrame, batch_id: int) -> bool:
    """Merge one batch of record versions into the current table kept at ``table_root``.

    Version ``batch_id`` is built from the latest committed version below it, so a batch
    that is applied again (after a restart) is skipped and the table is unchanged.
    """
    committed = versioned.committed_versions(spark, table_root)
    if batch_id in committed:
        return False
    earlier = [k for k in committed if k < batch_id]
    current = versioned.read_version(spark, table_root, max(earlier)) if earlier else None
    merged = cleaning.merge_versions(current, batch.select(*batch.columns))
    return versioned.commit_version(spark, table_root, batch_id, merged)


def upsert_charge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every loaded record version into a fresh persistent current table and read
    it back: one row per record, its latest loaded version."""
    root = run_folder(spark, "current-charges")
    records = charge_records(spark, data_dir)
    apply_batch(spark, root, records, 0)
    return versioned.read_latest(spark, root)


UPSERT_CHARGE_RECORDS_SQL = """
SELECT * FROM charge_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
"""
