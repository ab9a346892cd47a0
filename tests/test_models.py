import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelens.models import clustering, preparation, store, volume
from carelens.plans import features, modeling
from carelens.sources.tables import charge_records
from sql_check import duckdb_result


def test_cluster_rows_laws(spark, tiny_dir):
    df = charge_records(spark, tiny_dir)
    got = clustering.cluster_rows(df).toPandas()
    raw = duckdb_result(tiny_dir, "SELECT record_id, loaded_at, charges, rate, discharges FROM charge_records")
    assert len(got) == len(raw)
    assert set(got.cluster) == {0, 1, 2}
    cols = ["charges", "rate", "discharges"]
    x = raw[cols].astype(float).where(~raw[cols].astype(float).isna(), np.nan)
    x = x.fillna(x.median())
    z = (x - x.mean()) / x.std(ddof=0)
    merged = got.merge(pd.concat([raw[["record_id", "loaded_at"]], z], axis=1).drop_duplicates(
        ["record_id", "loaded_at"]), on=["record_id", "loaded_at"])
    centers = merged.groupby("cluster")[cols].mean().sort_index().to_numpy()
    d = ((merged[cols].to_numpy()[:, None, :] - centers[None]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == merged.cluster.to_numpy()).mean() >= 0.99
    assert list(centers[:, 0]) == sorted(centers[:, 0])


def test_cluster_areas_laws(spark, tiny_dir):
    got = modeling.cluster_areas(spark, tiny_dir).toPandas().sort_values("metric_mean")
    assert set(got.cluster) == {0, 1, 2}
    assert list(got.cluster) == sorted(got.cluster)
    means = got.groupby("cluster").metric_mean.mean()
    nearest = got.metric_mean.apply(lambda v: (means - v).abs().idxmin())
    assert (nearest == got.cluster).all()


@pytest.mark.parametrize("kind", ["tree", "logistic", "svm"])
def test_volume_models(spark, tiny_dir, kind):
    fitted = volume.fit_volume_model(charge_records(spark, tiny_dir), kind)
    rep = fitted.report.toPandas().set_index("label")
    assert set(rep.index) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rep.loc["0"].support + rep.loc["1"].support == fitted.n_test
    majority = max(rep.loc["0"].support, rep.loc["1"].support) / fitted.n_test
    assert rep.loc["accuracy"].f1 >= majority - 0.01


def test_volume_threshold_is_a_choice(spark, tiny_dir):
    df = charge_records(spark, tiny_dir)
    totals = sorted(r[1] or 0 for r in df.groupBy("definition").agg(F.sum("discharges")).collect())
    cut = totals[len(totals) * 3 // 4]
    fitted = volume.fit_volume_model(df, "tree", threshold=cut)
    high = df.groupBy("definition").agg(F.coalesce(F.sum("discharges"), F.lit(0)).alias("t"), F.count("*").alias("n"))
    share = high.agg(F.sum(F.when(F.col("t") > cut, F.col("n"))) / F.sum("n")).first()[0]
    support = fitted.report.where("label = '1'").first()["support"]
    assert abs(support / fitted.n_test - share) < 0.03


def test_balanced_classifier_laws(spark, tiny_dir):
    out, dist = volume.balanced_classifier(charge_records(spark, tiny_dir))
    r = out.first()
    assert r.tp + r.tn + r.fp + r.fn == r.n_test
    n = charge_records(spark, tiny_dir).where(F.col("discharges").isNotNull()).count()
    assert r.n_train == math.floor(0.7 * n + 1e-9) or r.n_train == (7 * n) // 10
    pos = r.tp + r.fn
    assert r.accuracy >= max(pos, r.n_test - pos) / r.n_test - 0.01
    assert math.isclose(sum(x.pct for x in dist.collect()), 100.0)


def test_predict_records_laws(spark, tiny_dir):
    got = modeling.predict_records(spark, tiny_dir).toPandas()
    assert len(got) == charge_records(spark, tiny_dir).count()
    assert np.allclose(got.p0 + got.p1, 1.0, atol=1e-9)
    assert ((got.p1 > 0.5).astype(int) == got.prediction).all()


def test_detect_anomalies_laws(spark, data_dir):
    got = modeling.detect_anomalies(spark, data_dir).toPandas()
    raw = duckdb_result(data_dir, "SELECT record_id, loaded_at, charges FROM charge_records")
    assert len(got) == len(raw)
    share = (got.is_anomaly == -1).mean()
    assert abs(share - 0.05) <= 0.005
    m = got.merge(raw.drop_duplicates(["record_id", "loaded_at"]), on=["record_id", "loaded_at"])
    cut = m.charges.quantile(0.99)
    high = m[m.charges > cut]
    rest = m[~(m.charges > cut)]
    assert (high.is_anomaly == -1).mean() >= 4 * (rest.is_anomaly == -1).mean()


def test_prepare_target_saves_predictors(spark, tiny_dir):
    features.prepare_target(spark, tiny_dir)
    saved = store.read_json(spark, store.find(spark, tiny_dir, "predictors_classification") + "/predictors.json")
    assert "charges" in saved and not {"classification", "record_id", "loaded_at"} & set(saved)


def test_cluster_profile_matches_assignments(spark, tiny_dir):
    prof = modeling.cluster_profile(spark, tiny_dir).toPandas().set_index("cluster").sort_index()
    assigned = clustering.cluster_rows(charge_records(spark, tiny_dir),
                                       keep=("record_id", "loaded_at", "charges", "rate", "discharges")).toPandas()
    assert prof.n.sum() == charge_records(spark, tiny_dir).count()
    for c, g in assigned.groupby("cluster"):
        assert prof.loc[c, "n"] == len(g)
        for col in ("charges", "rate", "discharges"):
            assert math.isclose(prof.loc[c, f"mean_{col}"], g[col].astype(float).mean(), rel_tol=1e-9)


def test_volume_models_share_a_split(spark, tiny_dir):
    got = modeling.volume_models_at_threshold(spark, tiny_dir).toPandas().set_index("model")
    assert set(got.index) == {"tree", "logistic", "svm"}
    total = charge_records(spark, tiny_dir).agg(F.sum("discharges")).first()[0]
    assert set(got.threshold) == {math.floor(3 * total / 100)}
    positives, negatives = got.tp + got.fn, got.tn + got.fp
    assert positives.nunique() == negatives.nunique() == 1
    assert (got.accuracy >= max(positives.iloc[0], negatives.iloc[0]) / (positives + negatives) - 0.02).all()
    saved = spark.read.parquet(store.find(spark, tiny_dir, "volume_models_at_threshold") + "/top_features")
    assert {r["model"]: r["count"] for r in saved.groupBy("model").count().collect()} == {m: 10 for m in got.index}


def test_saved_models_are_measured(spark, tiny_dir):
    df = charge_records(spark, tiny_dir)
    modeling.run_search(spark, tiny_dir, df, "classification", "classes", "auto_train_classes", max_models=1)
    got = modeling.evaluate_models(spark, tiny_dir).toPandas()
    assert not got.duplicated(["model", "metric", "actual", "predicted"]).any()
    value = got[got.metric != "count"].set_index(["model", "metric"]).value
    assert value["price", "r2"] >= 0.6
    assert value["price", "rmse"] == pytest.approx(math.sqrt(value["price", "deviance"]))
    for model, rows in (("volume", df.count()), ("class", df.where("classification is not null").count())):
        counts = got[(got.model == model) & (got.metric == "count")].pivot(index="actual", columns="predicted", values="value")
        assert counts.to_numpy().sum() == rows
        right = np.diag(counts.loc[:, counts.index]) / counts.sum(axis=1)
        assert value[model, "mean_per_class_error"] == pytest.approx((1 - right).mean())


def test_best_centres_match_a_search_of_all_splits(spark):
    """Made-up points on a line: the best clusters are runs of neighbours."""
    points = np.sort(np.random.default_rng(4).normal(size=40) ** 3)
    cost = {(a, b): sum(((part - part.mean()) ** 2).sum() for part in np.split(points, [a, b]))
            for a in range(1, 39) for b in range(a + 1, 40)}
    best = np.split(points, min(cost, key=cost.get))
    got = clustering.best_centres(spark.createDataFrame([(float(x),) for x in points], "x double").repartition(3), k=3, restarts=20)
    assert np.allclose(got[:, 0], [part.mean() for part in best])


def test_cluster_rows_saves_its_profile(spark, tiny_dir):
    rows = modeling.cluster_rows(spark, tiny_dir)
    saved = spark.read.parquet(store.find(spark, tiny_dir, "cluster_rows") + "/profile")
    assert {r.cluster: r.n for r in saved.collect()} == {r["cluster"]: r["count"] for r in rows.groupBy("cluster").count().collect()}


def test_rows_with_many_indicators_get_more_tasks(spark):
    few = preparation.spread(spark.range(10), wide_rows=10).rdd.getNumPartitions()
    assert preparation.spread(spark.range(10), wide_rows=50_000_000).rdd.getNumPartitions() == 200 > few
