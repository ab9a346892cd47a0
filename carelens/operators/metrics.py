"""Model evaluation from tables of labels, scores and predictions, one group per model.

Every metric is a grouped aggregation over ``(model_id, ...)``.  Curves and areas work on
counts per distinct score (or per score bin); running sums over those counts are split into
ranges of a fixed size (``carelens.functions.running``), so no task holds a whole model's scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.running import running_totals

EPS = 1e-15


def _ratio(num: Column, den: Column) -> Column:
    """num / den with 0/0 (or x/0) as 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _decided(df: DataFrame, label: str, pred: str) -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())


def _scored(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))


def confusion_matrix(df: DataFrame, keys: Sequence[str] = ("model_id",), label: str = "label",
                     pred: str = "predicted", labels: Sequence[int] = (0, 1)) -> DataFrame:
    """Dense counts of (actual, predicted) per model; absent pairs are 0."""
    keys = list(keys)
    rows = _decided(df, label, pred)
    counts = rows.groupBy(*keys, F.col(label).cast("int").alias("actual"),
                          F.col(pred).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in labels for p in labels])
    grid = rows.select(*keys).distinct().select(*keys, F.explode(pairs).alias("_p")).select(*keys, "_p.*")
    return grid.join(counts, keys + ["actual", "predicted"], "left").select(
        *keys, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _binary_counts(df: DataFrame, keys: list[str], label: str, pred: str) -> DataFrame:
    rows = _decided(df, label, pred)
    y, p = F.col(label), F.col(pred)
    return rows.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"), F.count_if((y == 1) & (p == 0)).alias("fn"))


def binary_metrics(df: DataFrame, keys: Sequence[str] = ("model_id",), label: str = "label",
                   pred: str = "predicted") -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 for class 1; 0/0 is 0."""
    keys = list(keys)
    c = _binary_counts(df, keys, label, pred)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    return c.select(*keys, *[F.col(x).cast("bigint").alias(x) for x in ("tp", "tn", "fp", "fn")],
                    _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                    _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def classification_report(df: DataFrame, keys: Sequence[str] = ("model_id",), label: str = "label",
                          pred: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    keys = list(keys)
    c = _binary_counts(df, keys, label, pred)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    total = tp + tn + fp + fn

    def per_class(correct, predicted, actual):
        p = _ratio(correct, predicted)
        r = _ratio(correct, actual)
        return p, r, F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    p0, r0, f0 = per_class(tn, tn + fn, tn + fp)
    p1, r1, f1 = per_class(tp, tp + fp, tp + fn)
    s0, s1 = tn + fp, tp + fn

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, total), _ratio(r0 * s0 + r1 * s1, total),
            _ratio(f0 * s0 + f1 * s1, total), total))
    return c.select(*keys, F.explode(rows).alias("_r")).select(*keys, "_r.*")


def _score_counts(df: DataFrame, keys: list[str], label: str, score: str, score_expr: Column | None = None) -> DataFrame:
    rows = _scored(df, label, score)
    s = score_expr if score_expr is not None else F.col(score)
    return rows.groupBy(*keys, s.alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))


def score_cuts(df: DataFrame, keys: Sequence[str] = ("model_id",), label: str = "label", score: str = "score") -> DataFrame:
    """For every distinct score as a threshold: true and false positives (tp, fp) of the rows scoring at
    least that, all positives and negatives, and its step, from 1 at the highest; models lacking a
    class skip."""
    keys = list(keys)
    counts = running_totals(_score_counts(df, keys, label, score).withColumn("_one", F.lit(1)), keys, "_s", ["_pos", "_neg", "_one"])
    totals = counts.groupBy(*keys).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.count("*").alias("_cuts"))
    cum = counts.join(totals.where((F.col("positives") > 0) & (F.col("negatives") > 0)), keys)
    # Everything minus the rows strictly below the threshold.
    return cum.select(*keys, F.col("_s").alias("threshold"), (F.col("positives") - F.col("_pos_cum") + F.col("_pos")).alias("tp"),
                      (F.col("negatives") - F.col("_neg_cum") + F.col("_neg")).alias("fp"), "positives", "negatives",
                      (F.col("_cuts") - F.col("_one_cum") + 1).alias("step"))


def roc_curve(df: DataFrame, keys: Sequence[str] = ("model_id",), label: str = "label",
              score: str = "score") -> DataFrame:
    """True and false positive rates at every distinct score; models lacking a class skip."""
    return score_cuts(df, keys, label, score).select(*keys, "threshold", (F.col("fp") / F.col("negatives")).alias("fpr"),
                                                     (F.col("tp") / F.col("positives")).alias("tpr"))


def _threshold_index(score: Column, steps: int) -> Column:
    """The largest k with k / steps <= score (comparing as doubles), clamped to [-1, steps]."""
    k0 = F.floor(score * steps)
    k = (F.when((k0 + 1) / F.lit(float(steps)) <= score, k0 + 1)
         .when(k0 / F.lit(float(steps)) > score, k0 - 1).otherwise(k0))
    return F.least(F.greatest(k, F.lit(-1)), F.lit(steps)).cast("int")


def binned_roc_curve(df: DataFrame, keys: Sequence[str] = ("model_id",), label: str = "label",
                     score: str = "score", steps: int = 100) -> DataFrame:
    """ROC points at thresholds k / steps, k = 0..steps: a curve of bounded size."""
    keys = list(keys)
    counts = _score_counts(df, keys, label, score, _threshold_index(F.col(score), steps))
    totals = counts.groupBy(*keys).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    grid = totals.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *keys, "_P", "_N", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_k"))
    bins = grid.join(counts.withColumnRenamed("_s", "_k"), keys + ["_k"], "left").fillna(0, ["_pos", "_neg"])
    down = Window.partitionBy(*keys).orderBy(F.desc("_k")).rowsBetween(Window.unboundedPreceding, 0)
    cum = bins.select(*keys, "_k", "_P", "_N", F.sum("_pos").over(down).alias("_tp"),
                      F.sum("_neg").over(down).alias("_fp"))
    # Rows whose score is at least 1 (index = steps) count for every threshold; handled by
    # the running sum from the top.
    return cum.select(*keys, (F.col("_k") / F.lit(float(steps))).alias("threshold"),
                      (F.col("_fp") / F.col("_N")).alias("fpr"), (F.col("_tp") / F.col("_P")).alias("tpr"))


def auc_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Area under the ROC curve from per-score positive and negative counts: the chance a
    positive outscores a negative, ties counting one half."""
    below = running_totals(counts, keys, "_s", ["_neg"]).withColumn(
        "_neg_below", F.col("_neg_cum") - F.col("_neg"))
    agg = below.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_w"),
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                 F.col("_w") / (F.col("_P").cast("double") * F.col("_N")))
    return agg.select(*keys, auc.alias("auc"))


def _score_ranges(df: DataFrame, keys: list[str], label: str, score: str, ranges: int) -> DataFrame:
    """``df`` with each score replaced by the number of its range, in the order of scores.

    Approximate quantiles of each group's scores cut the ranges.  A score equal to a cut has a
    number of its own, so that frequent scores never tie with their neighbours.
    """
    rows = _scored(df, label, score)
    probs = [i / ranges for i in range(1, ranges)]
    cuts = rows.groupBy(*keys).agg(F.percentile_approx(score, probs, 10_000).alias("_cuts"))
    # Binary search: how many cuts lie below the score.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get("_cuts", at + step - 1) < F.col(score), step).otherwise(0))
    found = rows.join(F.broadcast(cuts), keys).select(*keys, label, score, "_cuts", below.alias("_below"))
    on_cut = F.coalesce(F.get("_cuts", F.col("_below")) == F.col(score), F.lit(False))
    return found.select(*keys, label, (2 * F.col("_below") + on_cut.cast("int")).alias(score))


def auc_gini(df: DataFrame, keys: Sequence[str] = ("model_id",), label: str = "label",
             score: str = "score", ranges: int | None = None, keep_undefined: bool = False) -> DataFrame:
    """Exact AUC (or, with ``ranges``, AUC over that many ranges of equally many scores, off by
    about 1 / ranges at most) and Gini = 2 AUC - 1.  Models lacking a class are skipped unless
    ``keep_undefined``."""
    keys = list(keys)
    if ranges:
        df = _score_ranges(df, keys, label, score, ranges)
    out = auc_from_counts(_score_counts(df, keys, label, score), keys)
    if not keep_undefined:
        out = out.where(F.col("auc").isNotNull())
    return out.select(*keys, "auc", (2 * F.col("auc") - 1).alias("gini"))


def _clipped_loss(label: str, score: str) -> Column:
    p = F.when(F.col(label) == 1, F.col(score)).otherwise(1 - F.col(score))
    p = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -F.ln(p)


def log_loss(df: DataFrame, keys: Sequence[str] = ("model_id",), label: str = "label",
             score: str = "score") -> DataFrame:
    keys = list(keys)
    return _scored(df, label, score).groupBy(*keys).agg(F.avg(_clipped_loss(label, score)).alias("logloss"))


def fold_metrics(df: DataFrame, keys: Sequence[str] = ("model_id", "fold"), label: str = "label",
                 score: str = "score", pred: str = "predicted") -> DataFrame:
    keys = list(keys)
    groups = df.select(*keys).distinct()
    scored = _scored(df, label, score).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(_clipped_loss(label, score)).alias("logloss"))
    auc = auc_from_counts(_score_counts(df, keys, label, score), keys)
    acc = _decided(df, label, pred).groupBy(*keys).agg(
        F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"))
    return (groups.join(scored, keys, "left").join(auc, keys, "left").join(acc, keys, "left")
            .select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "auc", "logloss", "accuracy"))


def leaderboard(df: DataFrame, key: str = "model_id", label: str = "label", score: str = "score",
                pred: str = "predicted") -> DataFrame:
    """Rank models by AUC (descending, nulls last, ties by model id) with log loss, mean
    per-class error and squared errors."""
    rows = _scored(df, label, score)
    err = (~F.col(pred).eqNullSafe(F.col(label))).cast("double")
    stats = rows.groupBy(key).agg(
        F.avg(_clipped_loss(label, score)).alias("logloss"),
        F.avg((F.col(label) - F.col(score)) * (F.col(label) - F.col(score))).alias("mse"),
        F.avg(F.when(F.col(label) == 0, err)).alias("_e0"), F.avg(F.when(F.col(label) == 1, err)).alias("_e1"))
    mpce = F.when(F.col("_e0").isNull(), F.col("_e1")).when(F.col("_e1").isNull(), F.col("_e0")).otherwise(
        (F.col("_e0") + F.col("_e1")) / 2)
    auc = auc_from_counts(_score_counts(df, [key], label, score), [key])
    board = stats.join(auc, key, "left").select(
        key, "auc", "logloss", mpce.alias("mean_per_class_error"), F.sqrt("mse").alias("rmse"), "mse")
    ranked = board.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last(F.round("auc", 9)), F.asc(key))).cast("int"))
    return ranked.select("rank", key, "auc", "logloss", "mean_per_class_error", "rmse", "mse")


def regression_metrics(df: DataFrame, keys: Sequence[str] = ("model_id",), actual: str = "actual",
                       estimate: str = "estimate") -> DataFrame:
    """R squared, MAE, RMSE and mean residual deviance (MSE for a Gaussian target)."""
    keys = list(keys)
    a, e = F.col(actual), F.col(estimate)
    rows = df.where(a.isNotNull() & e.isNotNull() & ~F.isnan(actual) & ~F.isnan(estimate))
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(a - e)).alias("mae"),
        F.avg((a - e) * (a - e)).alias("deviance"), F.sum((a - e) * (a - e)).alias("_sse"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_sst"))
    return stats.where(F.col("n") > 0).select(
        *keys, F.col("n").cast("bigint").alias("n"),
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        "mae", F.sqrt("deviance").alias("rmse"), "deviance")


def multiclass_metrics(df: DataFrame, key: str = "model_id", label: str = "label", pred: str = "predicted",
                       p_true: str = "p_true") -> DataFrame:
    """Log loss from the true class's probability, and the share of wrong rows averaged over classes."""
    loss = -F.ln(F.greatest(F.col(p_true), F.lit(EPS)))
    classes = df.groupBy(key, label).agg(F.sum(loss).alias("_loss"), F.count(F.lit(1)).alias("_n"),
                                         F.avg((F.col(label) != F.col(pred)).cast("double")).alias("_err"))
    return classes.groupBy(key).agg((F.sum("_loss") / F.sum("_n")).alias("logloss"), F.avg("_err").alias("mean_per_class_error"))


def metric_rows(df: DataFrame, category: str, names: Sequence[str], key: str = "model") -> DataFrame:
    """One row per model and metric, in the layout that ``class_counts`` shares."""
    found = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
    return df.select(key, found.alias("_m")).select(
        F.col(key).alias("model"), F.lit(category).alias("category"), "_m.metric", F.lit("").alias("actual"),
        F.lit("").alias("predicted"), "_m.value")


def class_counts(df: DataFrame, model: str, category: str, classes: Sequence[str], label: str = "label",
                 pred: str = "predicted") -> DataFrame:
    """Rows of one model for every pair of actual and predicted class, 0 if there are none."""
    pairs = df.sparkSession.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    counts = df.groupBy(F.col(label).cast("string").alias("actual"), F.col(pred).cast("string").alias("predicted")).agg(
        F.count(F.lit(1)).alias("_n"))
    return pairs.join(counts, ["actual", "predicted"], "left").select(
        F.lit(model).alias("model"), F.lit(category).alias("category"), F.lit("count").alias("metric"), "actual", "predicted",
        F.coalesce("_n", F.lit(0)).cast("double").alias("value"))
