"""Feature, label and split jobs over the ``charge_records`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.models import store
from carelens.models.indicators import fit_indicators, load_indicators
from carelens.operators import features, labels, splits
from carelens.schema import CATEGORIES, ID_COLUMNS, MEASURES
from carelens.sources.tables import charge_records

KEEP = ("record_id", "loaded_at")
APPROX_ACCURACY = 10_000


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir)
    return features.impute_median(df, MEASURES).select(*KEEP, *MEASURES)


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir)
    return features.impute_median(df, MEASURES, accuracy=APPROX_ACCURACY).select(*KEEP, *MEASURES)


def _present(c: str) -> str:
    return f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


IMPUTE_MEDIAN_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"quantile_cont({_present(c)}, 0.5) AS {c}" for c in MEASURES)
    + " FROM charge_records) SELECT record_id, loaded_at, "
    + ", ".join(f"coalesce({_present('c.' + c)}, m.{c}) AS {c}" for c in MEASURES)
    + " FROM charge_records c, m")


def cost_per_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir)
    return features.cost_per_discharge(df).select(*KEEP, "cost_per_discharge")


COST_PER_DISCHARGE_SQL = f"""
WITH m AS (SELECT quantile_cont({_present('charges')}, 0.5) AS ch, quantile_cont({_present('discharges')}, 0.5) AS di
           FROM charge_records),
f AS (SELECT record_id, loaded_at, coalesce({_present('c.charges')}, m.ch) AS ch,
             coalesce({_present('c.discharges')}, m.di) AS di FROM charge_records c, m),
r AS (SELECT *, CASE WHEN di = 0 OR ch IS NULL OR di IS NULL THEN NULL ELSE ch / di END AS ratio FROM f),
g AS (SELECT quantile_cont(ratio, 0.5) AS rm FROM r WHERE ratio IS NOT NULL AND NOT isnan(ratio) AND NOT isinf(ratio))
SELECT record_id, loaded_at,
       CASE WHEN ratio IS NULL OR isnan(ratio) OR isinf(ratio) THEN g.rm ELSE ratio END AS cost_per_discharge
FROM r, g
"""


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.active_indicators(charge_records(spark, data_dir), CATEGORIES)


ONE_HOT_CATEGORIES_SQL = " UNION ALL ".join(
    f"SELECT record_id, loaded_at, '{c}_' || {c} AS feature FROM charge_records "
    f"WHERE {c} IS NOT NULL AND {c} <> (SELECT min({c}) FROM charge_records)" for c in CATEGORIES)


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir)
    return features.standardize(df, MEASURES).select(*KEEP, *[f"z_{c}" for c in MEASURES])


STANDARDIZE_MEASURES_SQL = (
    "WITH m AS (SELECT " + ", ".join(
        f"avg({_present(c)}) AS {c}_mean, stddev_pop({_present(c)}) AS {c}_sd" for c in MEASURES)
    + " FROM charge_records) SELECT record_id, loaded_at, " + ", ".join(
        f"CASE WHEN {_present('c.' + c)} IS NULL THEN NULL WHEN m.{c}_sd = 0 THEN 0.0 "
        f"ELSE ({_present('c.' + c)} - m.{c}_mean) / m.{c}_sd END AS z_{c}" for c in MEASURES)
    + " FROM charge_records c, m")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preparation on all rows, save it, reload it and apply the saved copy."""
    df = charge_records(spark, data_dir)
    folder = store.publish(spark, data_dir, "features", lambda folder: fit_indicators(df).save(spark, folder))
    return load_indicators(spark, folder).transform(df).select(
        *KEEP, "z_discharges", "z_charges", "z_payments", "z_rate", "z_cost_per_discharge", F.size("active").alias("n_active"))


def group_volume_label(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select(*KEEP, "definition", "discharges")
    return labels.group_volume_label(df, "definition").select(*KEEP, "definition", "is_high_volume")


GROUP_VOLUME_LABEL_SQL = """
WITH t AS (SELECT definition, coalesce(sum(discharges), 0) AS total FROM charge_records GROUP BY definition),
m AS (SELECT quantile_cont(total, 0.5) AS cut FROM t)
SELECT c.record_id, c.loaded_at, c.definition, CAST(CASE WHEN t.total > m.cut THEN 1 ELSE 0 END AS INTEGER) AS is_high_volume
FROM charge_records c JOIN t ON c.definition IS NOT DISTINCT FROM t.definition, m
"""


def balanced_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.balanced_threshold(charge_records(spark, data_dir), "discharges")


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select(*KEEP, "discharges")
    return labels.threshold_label(df, "discharges", 100).select(*KEEP, "discharges", "label", "threshold", "adjusted")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select("discharges")
    return labels.class_distribution(labels.threshold_label(df, "discharges", 100), "label")


def prepare_target(spark: SparkSession, data_dir: str, target: str = "classification",
                   ignored=ID_COLUMNS) -> DataFrame:
    """Encode the target; its predictor columns are saved for the model search."""
    df = charge_records(spark, data_dir)
    encoded, predictors = encode_target(df, target, ignored)
    store.publish(spark, data_dir, f"predictors_{target}",
                  lambda folder: store.write_json(spark, os.path.join(folder, "predictors.json"), predictors))
    return encoded.select(*KEEP, F.col(target).alias("target"), "target_index")


def encode_target(df: DataFrame, target: str, ignored=ID_COLUMNS):
    """Categorical target as 0-based indices in ascending byte order of its distinct values.

    Returns the table with ``target_index`` and the predictor column list: every column
    except the target and the ignored ones, in table order.
    """
    predictors = [c for c in df.columns if c != target and c not in ignored]
    indexer = StringIndexer(inputCol=target, outputCol="_target_idx", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(df.select(target))
    out = indexer.transform(df).withColumn(
        "target_index", F.when(F.col(target).isNotNull(), F.col("_target_idx").cast("int"))).drop("_target_idx")
    return out, predictors


PREPARE_TARGET_SQL = """
WITH l AS (SELECT classification, CAST(row_number() OVER (ORDER BY classification) - 1 AS INTEGER) AS idx
           FROM (SELECT DISTINCT classification FROM charge_records WHERE classification IS NOT NULL))
SELECT c.record_id, c.loaded_at, c.classification AS target, l.idx AS target_index
FROM charge_records c LEFT JOIN l ON c.classification = l.classification
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select(*KEEP)
    return splits.random_split(df, "record_id", 0.2, 42)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select(*KEEP)
    return splits.assign_folds(df, "record_id", 5, 42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select(*KEEP, "definition", "discharges")
    labelled = labels.group_volume_label(df, "definition")
    return splits.stratified_split(labelled, "record_id", "is_high_volume", 0.2, 42).select(
        *KEEP, "is_high_volume", "split")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = charge_records(spark, data_dir).select(*KEEP)
    return splits.ordered_split(df, ("loaded_at", "record_id"), 0.7)


ORDERED_SPLIT_SQL = """
SELECT record_id, loaded_at,
       CASE WHEN row_number() OVER (ORDER BY loaded_at, record_id) <= floor(0.7 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
FROM charge_records
"""
