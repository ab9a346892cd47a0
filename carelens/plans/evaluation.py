"""Evaluation jobs over the out-of-fold prediction tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import metrics
from carelens.sources.tables import read_table

# Ranges of the approximate AUC: a positive and a negative in the same 2048th of a model's
# scores count as a tie, which moves the AUC by less than 0.001.
APPROX_AUC_RANGES = 2048


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_predictions")


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_predictions")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(_values(spark, data_dir))


REGRESSION_METRICS_SQL = """
SELECT model_id, count(*) AS n,
       CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum((actual - estimate) ^ 2) / (var_pop(actual) * count(*)) END AS r2,
       avg(abs(actual - estimate)) AS mae, sqrt(avg((actual - estimate) ^ 2)) AS rmse,
       avg((actual - estimate) ^ 2) AS deviance
FROM value_predictions
WHERE actual IS NOT NULL AND estimate IS NOT NULL AND NOT isnan(actual) AND NOT isnan(estimate)
GROUP BY model_id
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_classes(spark, data_dir))


CONFUSION_MATRIX_SQL = """
WITH r AS (SELECT * FROM class_predictions WHERE label IS NOT NULL AND predicted IS NOT NULL),
g AS (SELECT DISTINCT model_id, a, p FROM r, (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT g.model_id, CAST(g.a AS INTEGER) AS actual, CAST(g.p AS INTEGER) AS predicted,
       CAST(count(r.model_id) AS BIGINT) AS n
FROM g LEFT JOIN r ON r.model_id = g.model_id AND r.label = g.a AND r.predicted = g.p
GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_classes(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(_classes(spark, data_dir))


BINARY_METRICS_SQL = """
WITH c AS (
  SELECT model_id, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
  FROM class_predictions WHERE label IS NOT NULL AND predicted IS NOT NULL GROUP BY model_id)
SELECT model_id, tp, tn, fp, fn,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_classes(spark, data_dir))


ROC_CURVE_SQL = """
WITH r AS (SELECT * FROM class_predictions WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT model_id, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM r GROUP BY model_id HAVING p > 0 AND n > 0),
s AS (SELECT DISTINCT model_id, score FROM r)
SELECT s.model_id, s.score AS threshold,
       (SELECT count(*) FROM r WHERE r.model_id = s.model_id AND r.label = 0 AND r.score >= s.score) / t.n AS fpr,
       (SELECT count(*) FROM r WHERE r.model_id = s.model_id AND r.label = 1 AND r.score >= s.score) / t.p AS tpr
FROM s JOIN t ON s.model_id = t.model_id
"""


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binned_roc_curve(_classes(spark, data_dir))


BINNED_ROC_CURVE_SQL = """
WITH r AS (SELECT * FROM class_predictions WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
t AS (SELECT model_id, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM r GROUP BY model_id HAVING p > 0 AND n > 0),
k AS (SELECT model_id, p, n, CAST(k AS DOUBLE) / 100 AS threshold FROM t, range(0, 101) x(k))
SELECT k.model_id, k.threshold,
       count(r.model_id) FILTER (WHERE r.label = 0) / k.n AS fpr,
       count(r.model_id) FILTER (WHERE r.label = 1) / k.p AS tpr
FROM k LEFT JOIN r ON r.model_id = k.model_id AND r.score >= k.threshold
GROUP BY k.model_id, k.threshold, k.p, k.n
"""


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc_gini(_classes(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc_gini(_classes(spark, data_dir), ranges=APPROX_AUC_RANGES)


AUC_GINI_SQL = """
WITH r AS (SELECT * FROM class_predictions WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT model_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM r GROUP BY model_id, score),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY score
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT model_id, sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc
      FROM w GROUP BY model_id HAVING sum(pos) > 0 AND sum(neg) > 0)
SELECT model_id, auc, 2 * auc - 1 AS gini FROM a
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss(_classes(spark, data_dir))


LOG_LOSS_SQL = """
SELECT model_id, avg(-ln(least(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15), 1 - 1e-15))) AS logloss
FROM class_predictions WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY model_id
"""


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fold_metrics(_classes(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.leaderboard(_classes(spark, data_dir))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form metrics of every scored candidate: binomial for the volume models,
    regression for the payment models; undefined metrics are left out."""
    classes = _classes(spark, data_dir)
    board = metrics.leaderboard(classes).withColumn("gini", 2 * F.col("auc") - 1)
    binomial = board.select("model_id", F.lit("binomial").alias("category"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("auc", "gini", "logloss", "mse", "rmse", "mean_per_class_error")])).alias("_m"))
    regression = metrics.regression_metrics(_values(spark, data_dir)).select(
        "model_id", F.lit("regression").alias("category"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in ("r2", "mae", "rmse", "deviance")])).alias("_m"))
    out = binomial.unionByName(regression).select("model_id", "category", "_m.*")
    out = out.where(F.col("value").isNotNull() & ~F.isnan("value"))
    algo = F.regexp_extract("model_id", r"^(.*)_[^_]*$", 1)
    return out.select("model_id", F.when(algo == "", F.col("model_id")).otherwise(algo).alias("algo"),
                      "category", "metric", "value")
