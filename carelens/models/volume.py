"""High-volume classifiers: a decision tree, L2 logistic regression and a linear SVM on cost
per discharge and the encoded class, state and region, plus the self-balancing variant
trained on an ordered split."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.models.preparation import Preparation, fit_preparation, spread
from carelens.operators import features as feature_ops
from carelens.operators import labels, metrics, splits
from carelens.session import cut_lineage

VOLUME_CATEGORIES = ("classification", "state", "region")
VOLUME_NUMERIC = ("z_cost_per_discharge",)


def estimator(kind: str, n_train: int, depth: int = 5, label: str = "label"):
    """The three model families, with an L2 weight of 1 / n_train for the linear ones
    (an inverse strength of 1 over the mean loss)."""
    reg = 1.0 / max(n_train, 1)
    if kind == "tree":
        return DecisionTreeClassifier(maxDepth=depth, impurity="gini", labelCol=label, seed=42)
    if kind == "logistic":
        return LogisticRegression(maxIter=1000, regParam=reg, elasticNetParam=0.0, standardization=False,
                                  labelCol=label, family="binomial")
    if kind == "svm":
        return LinearSVC(maxIter=2000, regParam=reg, standardization=False, labelCol=label)
    raise ValueError(f"unknown model {kind!r}; choose tree, logistic or svm")


@dataclasses.dataclass
class VolumeModel:
    model: PipelineModel      # preparation stages followed by the classifier
    report: DataFrame         # classification report on the test rows
    n_train: int
    n_test: int


def _prepared(df: DataFrame, test: float, seed: int, threshold: float | None) -> tuple[Preparation, DataFrame]:
    """The fitted preparation and the labelled, split and prepared rows, kept for many passes."""
    labelled = labels.group_volume_label(df, "definition", threshold).withColumn(
        "label", F.col("is_high_volume").cast("double"))
    prep = fit_preparation(df, VOLUME_CATEGORIES, VOLUME_NUMERIC)
    prepared = prep.transform(splits.stratified_split(labelled, "record_id", "label", test, seed))
    prepared = spread(prepared.select("record_id", "features", "label", "split"), wide_rows=df.count())
    return prep, prepared.persist(StorageLevel.MEMORY_AND_DISK)


def share_of_discharges(df: DataFrame, percent: int) -> int:
    """``percent`` % of all discharges, rounded down: a threshold for group totals."""
    return percent * (df.agg(F.sum("discharges")).first()[0] or 0) // 100


def compare_volume_models(df: DataFrame, threshold: int, kinds: Sequence[str] = ("tree", "logistic", "svm"),
                          test: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Fit all ``kinds`` on one split and compare them on its test rows.

    Returns the binary metrics of each model, and its ten strongest features (model, rank, feature,
    weight): importances of the tree, signed coefficients of the linear models.
    """
    prep, prepared = _prepared(df, test, seed, threshold)
    train, held_out = prepared.where("split = 'train'"), prepared.where("split = 'test'")
    n_train, scored, strongest = train.count(), [], []
    for kind in kinds:
        model = estimator(kind, n_train).fit(train)
        weights = (model.featureImportances if kind == "tree" else model.coefficients).toArray()
        order = sorted(range(len(weights)), key=lambda i: (-abs(weights[i]), prep.feature_names[i]))[:10]
        strongest += [(kind, rank, prep.feature_names[i], float(weights[i])) for rank, i in enumerate(order, 1)]
        scored.append(model.transform(held_out).select(
            F.lit(kind).alias("model"), F.col("label").cast("int"), F.col("prediction").cast("int").alias("predicted")))
    summary = metrics.binary_metrics(reduce(DataFrame.unionByName, scored), ["model"])
    # One row per model, worked out before the prepared rows are given up.
    summary = df.sparkSession.createDataFrame(summary.collect(), summary.schema)
    prepared.unpersist()
    return summary, df.sparkSession.createDataFrame(strongest, "model string, rank int, feature string, weight double")


def fit_volume_model(df: DataFrame, kind: str = "tree", depth: int = 5, test: float = 0.2, seed: int = 42,
                     threshold: float | None = None) -> VolumeModel:
    """Label by group volume (above ``threshold`` discharges, by default the median group total),
    stratified split, fit and report."""
    prep, prepared = _prepared(df, test, seed, threshold)
    train = prepared.where(F.col("split") == "train")
    n_train = train.count()
    clf = estimator(kind, n_train, depth).fit(train)
    scored = clf.transform(prepared.where(F.col("split") == "test"))
    report = metrics.classification_report(
        scored.select(F.lit("m").alias("model_id"), F.col("label").cast("int").alias("label"),
                      F.col("prediction").cast("int").alias("predicted")), ["model_id"]).drop("model_id")
    report = report.persist(StorageLevel.MEMORY_AND_DISK)
    n_test = prepared.count() - n_train
    report.count()
    prepared.unpersist()
    return VolumeModel(PipelineModel(stages=list(prep.model.stages) + [clf]), report, n_train, n_test)


def score(model: PipelineModel, df: DataFrame, keep=("record_id", "loaded_at")) -> DataFrame:
    """prediction (0 or 1) and the probabilities p0 and p1 of every row."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                      p[0].alias("p0"), p[1].alias("p1"))


def balanced_classifier(df: DataFrame, features=("charges", "payments", "rate"), threshold: int = 100,
                        kind: str = "tree", depth: int = 4, train_share: float = 0.7):
    """Label by the discharge threshold (switching to the balanced cut when a class is
    under 15%), train on the first 70% of rows in load order and report binary metrics.

    Returns (one-row metrics, class distribution of the label).
    """
    features = list(features)
    if "discharges" in features:
        raise ValueError("the label's source column cannot be a feature")
    labelled = labels.threshold_label(df, "discharges", threshold).where(F.col("label").isNotNull())
    distribution = labels.class_distribution(labelled, "label")
    filled = feature_ops.impute_median(labelled, features)
    # The ordered split runs a few small actions over its input; checkpoint the labelled
    # rows once so those actions do not recompute the thresholds and medians.
    filled = cut_lineage(filled.select("record_id", "loaded_at", "label", "threshold", "adjusted", *features))
    ordered = splits.ordered_split(filled, ("loaded_at", "record_id"), train_share)
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        ordered.withColumn("label", F.col("label").cast("double")))
    vectors = spread(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    train = vectors.where(F.col("split") == "train")
    n_train = train.count()
    clf = estimator(kind, n_train, depth).fit(train)
    scored = clf.transform(vectors.where(F.col("split") == "test")).select(
        F.lit("m").alias("model_id"), F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("predicted"), "threshold", "adjusted")
    summary = metrics.binary_metrics(scored, ["model_id"])
    extra = scored.groupBy("model_id").agg(F.first("threshold").alias("threshold"),
                                           F.first("adjusted").alias("adjusted"),
                                           F.count(F.lit(1)).alias("n_test"))
    out = summary.join(extra, "model_id").select(
        "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1",
        F.col("threshold").cast("bigint"), "adjusted", F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint"))
    return out, distribution
