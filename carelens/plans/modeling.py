"""Model jobs over the ``charge_records`` table of a data folder: payment forest, clusters,
volume classifiers, anomaly scores, scoring with stored models and model export."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.models import anomaly, clustering, pricing, search, store, volume
from carelens.models.preparation import fit_numbers, spread
from carelens.operators import labels, metrics
from carelens.plans.ingest import ingest_uploads
from carelens.schema import ID_COLUMNS
from carelens.session import cut_lineage, run_folder
from carelens.sources.tables import charge_records

KEEP = ("record_id", "loaded_at")
CLUSTER_FEATURES = ("charges", "rate", "discharges")
Z_FEATURES = ("z_discharges", "z_charges", "z_payments", "z_rate", "z_cost_per_discharge")


def price_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of a newly fitted payment forest: r2, mae (z units), mae in money, row
    counts.  The forest becomes the saved one for its importances and export."""
    pf = pricing.refit_price_forest(spark, data_dir, charge_records(spark, data_dir))
    m = pf.metrics
    return spark.createDataFrame([(m["r2"], m["mae"], m["mae_units"], m["n_train"], m["n_test"])],
                                 "r2 double, mae double, mae_units double, n_train bigint, n_test bigint")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pf = pricing.price_forest_for(spark, data_dir, charge_records(spark, data_dir))
    return spark.createDataFrame(pricing.top_features(pf.forest, pf.feature_names, 10),
                                 "rank int, feature string, weight double")


def export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the payment forest with its preparation as one unit, reload it from the path
    and score every row with the reloaded copy."""
    df = charge_records(spark, data_dir)
    pf = pricing.price_forest_for(spark, data_dir, df)
    path = os.path.join(run_folder(spark, "exported-model"), "price_forest")
    pf.model.write().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(df).select(*KEEP, F.col("prediction").cast("double"))


def cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every row; the profile of the clusters is saved beside, in the folder that
    ``store.find`` names for ``cluster_rows``."""
    assigned = _clustered(spark, data_dir)
    profile = clustering.cluster_profile(assigned, CLUSTER_FEATURES)
    store.publish(spark, data_dir, "cluster_rows", lambda folder: profile.write.parquet(os.path.join(folder, "profile")))
    return assigned.select(*KEEP, "cluster")


def _clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(clustering.cluster_rows(charge_records(spark, data_dir), CLUSTER_FEATURES, keep=(*KEEP, *CLUSTER_FEATURES)))


def cluster_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_areas(charge_records(spark, data_dir), "state", "charges")


def _volume_report(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return volume.fit_volume_model(charge_records(spark, data_dir), kind).report


def volume_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volume_report(spark, data_dir, "tree")


def volume_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout report of the logistic volume model; the fitted model (with its preparation)
    becomes the saved one for ``predict_records``."""
    fitted = volume.fit_volume_model(charge_records(spark, data_dir), "logistic")
    store.publish(spark, data_dir, "volume_logistic",
                  lambda folder: fitted.model.write().save(os.path.join(folder, "model")))
    return fitted.report


def volume_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volume_report(spark, data_dir, "svm")


def stored_volume_logistic(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved logistic volume model with its preparation (fitted if absent)."""
    found = store.find(spark, data_dir, "volume_logistic")
    if found:
        return found
    fitted = volume.fit_volume_model(charge_records(spark, data_dir), "logistic")
    return store.publish(spark, data_dir, "volume_logistic",
                         lambda folder: fitted.model.write().save(os.path.join(folder, "model")))


def predict_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row with the stored logistic volume model loaded from its path."""
    model = PipelineModel.load(os.path.join(stored_volume_logistic(spark, data_dir), "model"))
    return volume.score(model, charge_records(spark, data_dir))


def balanced_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary metrics of the balanced classifier; the class distribution of its label is saved
    beside them, in the folder that ``store.find`` names for ``balanced_classifier``."""
    summary, distribution = volume.balanced_classifier(charge_records(spark, data_dir))
    store.publish(spark, data_dir, "balanced_classifier",
                  lambda folder: distribution.write.parquet(os.path.join(folder, "class_distribution")))
    return summary


def fit_anomaly_model(spark: SparkSession, df: DataFrame, contamination: float = 0.05, trees: int = 100,
                      seed: int = 42):
    """Fit preparation and forest, score every row once (kept in the checkpoint folder for
    the quantile pass) and fix the cut at the ``contamination`` quantile."""
    numbers = fit_numbers(df)
    z = spread(numbers.transform(df).select(*KEEP, *Z_FEATURES)).persist(StorageLevel.MEMORY_AND_DISK)
    forest = anomaly.fit_forest(z, Z_FEATURES, trees=trees, seed=seed)
    scored = cut_lineage(anomaly.score_frame(z, forest))
    z.unpersist()
    cut = scored.agg(F.percentile_approx("raw_score", contamination, 10_000).alias("q")).first()["q"]
    return numbers, forest, float(cut), scored


def flag(scored: DataFrame, cut: float, keep=KEEP) -> DataFrame:
    s = F.col("raw_score") - F.lit(cut)
    return scored.select(*keep, s.alias("anomaly_score"),
                         F.when(s < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("is_anomaly"))


def stored_anomaly_model(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved anomaly model (preparation, trees and cut), fitted if absent."""
    found = store.find(spark, data_dir, "anomaly_forest")
    if found:
        return found
    numbers, forest, cut, _ = fit_anomaly_model(spark, charge_records(spark, data_dir))
    return store.publish(spark, data_dir, "anomaly_forest", lambda folder: _save_anomaly(spark, folder, numbers, forest, cut))


def _save_anomaly(spark, folder, numbers, forest, cut):
    numbers.write().save(os.path.join(folder, "preparation"))
    anomaly.save_forest(spark, forest, cut, os.path.join(folder, "forest"))


def load_anomaly_model(spark: SparkSession, folder: str):
    numbers = PipelineModel.load(os.path.join(folder, "preparation"))
    forest, cut = anomaly.load_forest(spark, os.path.join(folder, "forest"))
    return numbers, forest, cut


def score_with_anomaly_model(df: DataFrame, numbers: PipelineModel, forest, cut: float, keep=KEEP) -> DataFrame:
    z = numbers.transform(df).select(*keep, *Z_FEATURES)
    return flag(anomaly.score_frame(z, forest), cut, keep)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores of every row; the most isolated 5% are flagged -1."""
    df = charge_records(spark, data_dir)
    numbers, forest, cut, scored = fit_anomaly_model(spark, df)
    store.publish(spark, data_dir, "anomaly_forest", lambda folder: _save_anomaly(spark, folder, numbers, forest, cut))
    return flag(scored, cut)


def run_search(spark: SparkSession, data_dir: str, df: DataFrame, target: str, kind: str, name: str, **options) -> DataFrame:
    """Search models for ``target`` and return their leaderboard.

    All models on it and their out-of-fold predictions become the saved search ``name``.
    """
    prepared = store.find(spark, data_dir, f"predictors_{target}")
    predictors = store.read_json(spark, os.path.join(prepared, "predictors.json")) if prepared else None
    result = search.auto_train(df, target, kind=kind, **{"predictors": predictors, **options})
    store.publish(spark, data_dir, name, lambda folder: result.save(spark, folder))
    return result.leaderboard


def stored_search(spark: SparkSession, data_dir: str, name: str, run: Callable) -> str:
    """Folder of the saved search ``name``, which ``run`` makes if absent."""
    if not store.find(spark, data_dir, name):
        run(spark, data_dir)
    return store.find(spark, data_dir, name)


def auto_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model search for payments (a number): leaderboard by cross-validated deviance."""
    return run_search(spark, data_dir, charge_records(spark, data_dir), "payments", "number", "auto_train")


def auto_train_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model search for the medical classification (a category): leaderboard by mean
    per-class error."""
    return run_search(spark, data_dir, charge_records(spark, data_dir), "classification", "classes", "auto_train_classes")


def auto_train_volume(spark: SparkSession, data_dir: str, metric: str = "logloss") -> DataFrame:
    """Model search for high-volume definitions, those with over 3 % of all discharges.

    The columns that name the definition would give the label away and are no predictors.
    """
    df = charge_records(spark, data_dir)
    labelled = labels.group_volume_label(df, "definition", volume.share_of_discharges(df, 3))
    return run_search(spark, data_dir, labelled, "is_high_volume", "two classes", "auto_train_volume", metric=metric,
                       ignored=(*ID_COLUMNS, "definition", "drg_code"))


def price_target_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of a price forest for each of payments, charges and rate.

    The ten most important features of each are saved beside it, in the folder that ``store.find``
    names for ``price_target_models``.
    """
    rows, features = [], []
    for target in pricing.FEATURES:
        fitted = pricing.fit_price_forest(charge_records(spark, data_dir), target=target)
        rows.append((target, *[fitted.metrics[m] for m in ("r2", "mae", "mae_units", "n_train", "n_test")]))
        features += [(target, *found) for found in pricing.top_features(fitted.forest, fitted.feature_names, 10)]
    important = spark.createDataFrame(features, "target string, rank int, feature string, weight double")
    store.publish(spark, data_dir, "price_target_models",
                  lambda folder: important.write.parquet(os.path.join(folder, "top_features")))
    return spark.createDataFrame(rows, "target string, r2 double, mae double, mae_units double, n_train bigint, n_test bigint")


def volume_models_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volume models on definitions with over 3 % of all discharges.

    Their strongest features are saved beside, in the folder that ``store.find`` names for
    ``volume_models_at_threshold``.
    """
    df = charge_records(spark, data_dir)
    threshold = volume.share_of_discharges(df, 3)
    compared, strongest = volume.compare_volume_models(df, threshold)
    store.publish(spark, data_dir, "volume_models_at_threshold",
                  lambda folder: strongest.write.parquet(os.path.join(folder, "top_features")))
    return compared.select("model", F.lit(threshold).cast("bigint").alias("threshold"),
                           "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1")


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected payments and anomaly scores of all uploaded rows, by the saved models."""
    rows = ingest_uploads(spark, data_dir)
    price = pricing.price_forest_for(spark, data_dir, charge_records(spark, data_dir))
    numbers, forest, cut = load_anomaly_model(spark, stored_anomaly_model(spark, data_dir))
    keys = ("upload_id", "row_no", "payments")
    estimated = price.model.transform(rows).select(
        *keys, *rows.drop(*keys).columns, (F.col("prediction") * price.target_sd + price.target_mean).alias("estimate"))
    return score_with_anomaly_model(estimated, numbers, forest, cut, keep=(*keys, "estimate"))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved price, volume and classification models on all labelled rows.

    One row per model and metric; classifiers also have a count for each pair of actual and
    predicted class.
    """
    df = charge_records(spark, data_dir)
    price = pricing.price_forest_for(spark, data_dir, df).model.transform(df).select(
        F.lit("price").alias("model"), F.col("z_payments").alias("actual"), F.col("prediction").alias("estimate"))
    parts = [metrics.metric_rows(metrics.regression_metrics(price, ["model"]), "regression", ("r2", "mae", "rmse", "deviance"))]

    logistic = PipelineModel.load(os.path.join(stored_volume_logistic(spark, data_dir), "model"))
    high = cut_lineage(volume.score(logistic, labels.group_volume_label(df, "definition"), keep=["is_high_volume"]).select(
        F.lit("volume").alias("model"), F.col("is_high_volume").alias("label"), F.col("p1").alias("score"),
        F.col("prediction").alias("predicted")))
    board = metrics.leaderboard(high, "model").withColumn("gini", 2 * F.col("auc") - 1)
    parts += [metrics.metric_rows(board, "binomial", ("auc", "gini", "logloss", "mean_per_class_error")),
              metrics.class_counts(high, "volume", "binomial", ["0", "1"])]

    found = search.load_search(spark, stored_search(spark, data_dir, "auto_train_classes", auto_train_classes))
    known, leader = F.array(*[F.lit(c) for c in found.classes]), found.leader
    # A class that the leader never saw has no probability: such rows are all wrong.
    at = F.array_position(known, F.col("classification")).cast("int")
    likeliest = F.array_position(leader, F.array_max(leader)).cast("int")
    sorted_rows = cut_lineage(found.score(df.where(F.col("classification").isNotNull()), [leader]).select(
        F.lit("class").alias("model"), F.col("classification").alias("label"), F.element_at(known, likeliest).alias("predicted"),
        F.when(at > 0, F.element_at(leader, at)).otherwise(0.0).alias("p_true")))
    seen = {r.label for r in sorted_rows.select("label").distinct().collect()}
    classes = found.classes + sorted(seen - set(found.classes))
    parts += [metrics.metric_rows(metrics.multiclass_metrics(sorted_rows, "model"), "multinomial", ("logloss", "mean_per_class_error")),
              metrics.class_counts(sorted_rows, "class", "multinomial", classes)]
    return reduce(DataFrame.unionByName, parts)


def search_model_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain every model of the saved search for high-volume definitions, runners-up included.

    Sections: the leaderboard's metrics with the Gini coefficient, the ROC curve over the
    out-of-fold predictions, the confusion counts at the cut with the best F1, and each predictor's
    share of what the model relies on.
    """
    folder = stored_search(spark, data_dir, "auto_train_volume", auto_train_volume)
    found = search.load_search(spark, folder)
    scores = spark.read.parquet(os.path.join(folder, "out_of_fold")).select(
        "model_id", F.col("label").cast("int"), F.element_at("prob", 2).alias("score"))
    steps = cut_lineage(metrics.score_cuts(scores))
    none = F.lit(None).cast("double")

    def section(rows: DataFrame, title: str, **values) -> DataFrame:
        fields = {"name": F.lit(""), "step": F.lit(0), "threshold": none, "fpr": none, "tpr": none, "value": none, **values}
        return rows.select("model_id", F.lit(title).alias("section"), *[v.alias(k) for k, v in fields.items()])

    def listed(rows: DataFrame, title: str, values: dict, **others) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), v.cast("double").alias("v")) for k, v in values.items()]))
        return section(rows.withColumn("_value", each), title, name=F.col("_value.k"), value=F.col("_value.v"), **others)

    board = found.leaderboard.withColumn("gini", 2 * F.col("auc") - 1)
    measured = listed(board, "metric", {m: F.col(m) for m in ("auc", "gini", "logloss", "mean_per_class_error", "rmse", "mse")})
    curve = section(steps, "roc", step=F.col("step"), threshold=F.col("threshold"), fpr=F.col("fp") / F.col("negatives"), tpr=F.col("tp") / F.col("positives"))
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("positives"))
    best = steps.groupBy("model_id").agg(F.max(F.struct(f1.alias("f1"), "threshold", "tp", "fp", "positives", "negatives")).alias("b")).select("model_id", "b.*")
    counts = listed(best, "confusion", {"tp": F.col("tp"), "fp": F.col("fp"), "tn": F.col("negatives") - F.col("fp"), "fn": F.col("positives") - F.col("tp")},
                    threshold=F.col("threshold"))
    shares = spark.createDataFrame([(m, c, v) for m, found_shares in found.importance.items() for c, v in found_shares.items()],
                                   "model_id string, _name string, _share double")
    relied = section(shares, "importance", name=F.col("_name"), value=F.col("_share"))
    return reduce(DataFrame.unionByName, [measured, curve, counts, relied]).withColumn("step", F.col("step").cast("bigint"))


def score_table(spark: SparkSession, data_dir: str, df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Score all rows of ``df`` with saved models; each is fitted first if it isn't there yet.

    ``wanted`` may hold price (expected payments in money), logistic (the volume classifier), and any
    model of the saved search for high-volume definitions, by its rank ("1" is the leader) or id.
    Returns one row per row and model: model, record_id, loaded_at, estimate for numbers, prediction
    and p1 for classifiers.
    """
    scored, missing = {}, {"estimate": F.lit(None).cast("double"), "prediction": F.lit(None).cast("int"), "p1": F.lit(None).cast("double")}
    others = [name for name in wanted if name not in ("price", "logistic")]
    if others:
        found = search.load_search(spark, stored_search(spark, data_dir, "auto_train_volume", auto_train_volume))
        ranked = {str(r["rank"]): r["model_id"] for r in found.leaderboard.collect()}
        ids = {name: ranked.get(name, name) for name in others}
        # All models of the search score the table in one pass.
        chances = found.score(df, sorted(set(ids.values()))).select(*KEEP, F.explode(F.array(*[
            F.struct(F.lit(name).alias("model"), F.element_at(model, 2).alias("p1")) for name, model in ids.items()])).alias("_s"))
        scored["search"] = chances.select("_s.model", *KEEP, missing["estimate"].alias("estimate"),
                                          (F.col("_s.p1") > 0.5).cast("int").alias("prediction"), "_s.p1")
    if "price" in wanted:
        price = pricing.price_forest_for(spark, data_dir, charge_records(spark, data_dir))
        money = F.col("prediction") * price.target_sd + price.target_mean
        scored["price"] = price.model.transform(df).select(F.lit("price").alias("model"), *KEEP, money.alias("estimate"),
                                                           missing["prediction"].alias("prediction"), missing["p1"].alias("p1"))
    if "logistic" in wanted:
        model = PipelineModel.load(os.path.join(stored_volume_logistic(spark, data_dir), "model"))
        scored["logistic"] = volume.score(model, df).select(F.lit("logistic").alias("model"), *KEEP, missing["estimate"].alias("estimate"), "prediction", "p1")
    return reduce(DataFrame.unionByName, scored.values())


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records scored by the price and volume models and by the two best models of the search."""
    scored = score_table(spark, data_dir, charge_records(spark, data_dir), ["price", "logistic", "1", "2"])
    return scored.replace({"1": "first", "2": "second"}, subset=["model"])


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean unscaled, unimputed charges, rate and discharges of each cluster of
    ``cluster_rows``: what the three row clusters look like in money and volume."""
    return clustering.cluster_profile(_clustered(spark, data_dir), CLUSTER_FEATURES)
