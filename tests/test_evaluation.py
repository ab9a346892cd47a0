import math

import numpy as np
import pandas as pd
import pytest

from carelens.operators import metrics
from carelens.plans import evaluation
from sql_check import assert_same_rows, duckdb_result

CASES = [
    ("regression_metrics", evaluation.REGRESSION_METRICS_SQL),
    ("confusion_matrix", evaluation.CONFUSION_MATRIX_SQL),
    ("binary_metrics", evaluation.BINARY_METRICS_SQL),
    ("roc_curve", evaluation.ROC_CURVE_SQL),
    ("binned_roc_curve", evaluation.BINNED_ROC_CURVE_SQL),
    ("auc_gini", evaluation.AUC_GINI_SQL),
    ("log_loss", evaluation.LOG_LOSS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, sql):
    assert_same_rows(getattr(evaluation, name)(spark, data_dir), data_dir, sql)


def _preds(data_dir):
    return duckdb_result(data_dir, "SELECT * FROM class_predictions")


def _auc(g):
    g = g.dropna(subset=["label", "score"])
    pos, neg = g[g.label == 1].score.to_numpy(), g[g.label == 0].score.to_numpy()
    if len(pos) == 0 or len(neg) == 0:
        return None
    neg = np.sort(neg)
    lt = np.searchsorted(neg, pos, "left")
    le = np.searchsorted(neg, pos, "right")
    return float((lt + 0.5 * (le - lt)).sum() / (len(pos) * len(neg)))


def test_approx_auc_close_to_exact(spark, data_dir):
    exact = evaluation.auc_gini(spark, data_dir).toPandas().set_index("model_id")
    approx = evaluation.approx_auc(spark, data_dir).toPandas().set_index("model_id")
    assert sorted(exact.index) == sorted(approx.index)
    for m in exact.index:
        assert abs(exact.auc[m] - approx.auc[m]) <= 0.001
        assert math.isclose(approx.gini[m], 2 * approx.auc[m] - 1)


def test_approx_auc_of_scores_close_together(spark):
    rng = np.random.default_rng(5)
    n = 20_000
    event = rng.random(n) < 0.3
    rare = rng.random(n) < 0.002
    spread = rng.random(n) + 0.5 * event
    scores = {"tiny": (event, spread * 1e-9), "close": (event, 0.5 + spread * 1e-10), "wide": (event, spread * 1e6 - 3e5),
              # Most rows share one score, and all rare events lie right below it.
              "tied": (rare, np.where(rare, 0.5 - 1e-9, np.where(rng.random(n) < 0.7, 0.5, spread))), "constant": (event, np.full(n, 0.25))}
    rows = pd.concat([pd.DataFrame({"model_id": m, "label": y.astype(int), "score": s}) for m, (y, s) in scores.items()])
    df = spark.createDataFrame(rows)
    got = {r.model_id: r.auc for r in metrics.auc_gini(df, ranges=evaluation.APPROX_AUC_RANGES).collect()}
    assert set(got) == set(scores)
    for m, g in rows.groupby("model_id"):
        assert abs(got[m] - _auc(g)) <= 0.001, m


def test_classification_report_brute_force(spark, data_dir):
    got = evaluation.classification_report(spark, data_dir).toPandas()
    p = _preds(data_dir).dropna(subset=["label", "predicted"])
    for m, g in p.groupby("model_id"):
        rows = got[got.model_id == m].set_index("label")
        assert set(rows.index) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
        stats = {}
        for c in (0, 1):
            correct = ((g.label == c) & (g.predicted == c)).sum()
            pc, ac = (g.predicted == c).sum(), (g.label == c).sum()
            pr = correct / pc if pc else 0.0
            rc = correct / ac if ac else 0.0
            f = 2 * pr * rc / (pr + rc) if pr + rc else 0.0
            stats[c] = (pr, rc, f, ac)
            r = rows.loc[str(c)]
            assert np.allclose([r.precision, r.recall, r.f1], [pr, rc, f]) and r.support == ac
        assert math.isclose(rows.loc["accuracy"].f1, (g.label == g.predicted).mean())
        assert rows.loc["weighted avg"].support == len(g)
        w = sum(stats[c][1] * stats[c][3] for c in (0, 1)) / len(g)
        assert math.isclose(rows.loc["weighted avg"].recall, w)


def test_fold_metrics_and_leaderboard(spark, data_dir):
    p = _preds(data_dir)
    folds = evaluation.fold_metrics(spark, data_dir).toPandas()
    assert len(folds) == len(p.groupby(["model_id", "fold"]))
    for r in folds.itertuples():
        g = p[(p.model_id == r.model_id) & (p.fold == r.fold)]
        a = _auc(g)
        assert (r.auc is None or np.isnan(r.auc)) if a is None else math.isclose(r.auc, a, rel_tol=1e-9)
        s = g.dropna(subset=["label", "score"])
        assert r.n == len(s)
    board = evaluation.leaderboard(spark, data_dir).toPandas().sort_values("rank")
    assert list(board["rank"]) == list(range(1, len(board) + 1))
    for r in board.itertuples():
        g = p[p.model_id == r.model_id].dropna(subset=["label", "score"])
        assert math.isclose(r.mse, ((g.label - g.score) ** 2).mean(), rel_tol=1e-9)
        errs = [(g[g.label == c].predicted != c).mean() for c in (0, 1) if (g.label == c).any()]
        assert math.isclose(r.mean_per_class_error, np.mean(errs), rel_tol=1e-9)
    aucs = board.auc.fillna(-1).to_numpy()
    assert (np.diff(aucs) <= 1e-9).all()


def test_model_report_long_form(spark, data_dir):
    rep = evaluation.model_report(spark, data_dir).toPandas()
    assert set(rep.category) == {"binomial", "regression"}
    assert rep.value.notna().all()
    assert (rep[rep.model_id == "boost_2"].algo == "boost").all()
    reg = evaluation.regression_metrics(spark, data_dir).toPandas().set_index("model_id")
    for r in rep[rep.category == "regression"].itertuples():
        assert math.isclose(r.value, reg.loc[r.model_id, r.metric], rel_tol=1e-12)
