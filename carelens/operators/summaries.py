"""Dashboard summaries: group-by totals, means, rankings, trends and fixed-width histograms.

Every operator is one aggregation with map-side partial aggregation, so a hot key (one DRG
code holding a tenth of the rows) is combined inside each task before the shuffle and
never lands whole in one task.  Null keys are left out of group-bys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import is_present, long_form, no_nan, rank_small, round9, scalar
from carelens.functions.fdist import f_upper_tail
from carelens.schema import FILTER_CATEGORIES
from carelens.session import ship_package


def total_discharges() -> F.Column:
    """Sum of non-null discharges; 0 when all are null."""
    return F.coalesce(F.sum("discharges"), F.lit(0)).cast("bigint")


def filter_options(df: DataFrame, cols: Sequence[str] = FILTER_CATEGORIES) -> DataFrame:
    """Distinct non-null values of each category column, in one scan."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_p")
    return (df.select(*cols).select(pairs).select("_p.*")
            .where(F.col("value").isNotNull()).distinct())


def measure_bounds(df: DataFrame, cols: Sequence[str] = ("rate", "charges", "discharges")) -> DataFrame:
    """Smallest and largest non-null, non-NaN value of each measure, one row per measure."""
    wide = df.agg(*[agg for c in cols for agg in (
        F.min(no_nan(c)).alias(f"{c}__lo"), F.max(no_nan(c)).alias(f"{c}__hi"))])
    return long_form(wide, cols, "column", {"lo": "{c}__lo", "hi": "{c}__hi"})


def volume_by(df: DataFrame, key: str = "definition") -> DataFrame:
    """Total discharges per non-null key value."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(total_discharges().alias("discharges"))
            .select(F.col(key).alias("label"), "discharges"))


# Sort options of the reimbursement summary: the rounded column ranked descending, or
# none (definition ascending).
SUMMARY_SORTS = {"rate": "_r_rate", "charges": "_r_charges", "payments": "_r_payments",
                 "gap": "_r_gap", "definition": None}


def reimbursement_summary(df: DataFrame, definition: str | None = None, sort: str = "rate") -> DataFrame:
    """Mean rate, charges and payments and the charge-payment gap per class and definition.

    Means are plain means of row values (a mean rate is not a ratio of sums).  ``rank``
    follows ``sort``; ties break by definition, then classification.
    """
    if sort not in SUMMARY_SORTS:
        raise ValueError(f"unknown sort {sort!r}; choose one of {sorted(SUMMARY_SORTS)}")
    rows = df.where(F.col("classification").isNotNull() & F.col("definition").isNotNull())
    if definition:
        rows = rows.where(F.col("definition") == F.lit(definition))
    out = (rows.groupBy("classification", "definition")
           .agg(F.avg(no_nan("rate")).alias("avg_rate"),
                F.avg(no_nan("charges")).alias("avg_charges"),
                F.avg(no_nan("payments")).alias("avg_payments"))
           .withColumn("gap", F.col("avg_charges") - F.col("avg_payments")))
    for m in ("rate", "charges", "payments"):
        out = out.withColumn(f"_r_{m}", round9(f"avg_{m}"))
    out = out.withColumn("_r_gap", round9("gap"))
    first = [F.desc_nulls_last(SUMMARY_SORTS[sort])] if SUMMARY_SORTS[sort] else []
    order = first + [F.asc("definition"), F.asc("classification")]
    return rank_small(out, order).select(
        "rank", "classification", "definition", "avg_rate", "avg_charges", "avg_payments", "gap")


def mean_by(df: DataFrame, key: str = "state", measure: str = "charges") -> DataFrame:
    """Plain mean of a measure per non-null key."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.avg(no_nan(measure)).alias("mean"))
            .select(F.col(key).alias("label"), "mean"))


def rows_per_key(df: DataFrame, key: str = "state") -> DataFrame:
    """Number of rows per non-null key (rows, not distinct providers)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def volume_cost_summary(df: DataFrame) -> DataFrame:
    """Mean charges, total discharges and mean rate per definition; groups lacking a mean drop."""
    return (df.where(F.col("definition").isNotNull()).groupBy("definition")
            .agg(F.avg(no_nan("charges")).alias("avg_charges"),
                 total_discharges().alias("discharges"),
                 F.avg(no_nan("rate")).alias("avg_rate"))
            .where(F.col("avg_charges").isNotNull() & F.col("avg_rate").isNotNull()))


def geo_profile(df: DataFrame, key: str = "state", metric: str = "charges") -> DataFrame:
    """Mean of each measure per area, over rows that have both the area and the metric."""
    return (df.where(F.col(key).isNotNull() & is_present(metric)).groupBy(key)
            .agg(F.avg(no_nan("discharges")).alias("avg_discharges"),
                 F.avg(no_nan("charges")).alias("avg_charges"),
                 F.avg(no_nan("payments")).alias("avg_payments"),
                 F.avg(no_nan("rate")).alias("avg_rate")))


def _fit_columns(x: str, y: str):
    """Least-squares aggregates; a constant x gives slope 0 and the mean of y."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.regr_slope(F.col(y), F.col(x)), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept(F.col(y), F.col(x)), F.avg(y)).alias("intercept"),
        F.min(x).alias("x0"),
        F.max(x).alias("x1"),
    ]


def trend_by_group(df: DataFrame, key: str = "classification", x: str = "charges",
                   y: str = "payments") -> DataFrame:
    """One least-squares line of y on x per group with at least two complete rows."""
    rows = df.where(F.col(key).isNotNull() & is_present(x) & is_present(y))
    fits = rows.groupBy(key).agg(*_fit_columns(x, y)).where(F.col("n") >= 2)
    return fits.select(
        key, "slope", "intercept", "x0",
        (F.col("intercept") + F.col("slope") * F.col("x0")).alias("y0"), "x1",
        (F.col("intercept") + F.col("slope") * F.col("x1")).alias("y1"))


def trend_line(df: DataFrame, x: str = "charges", y: str = "payments", points: int = 100) -> DataFrame:
    """One pooled least-squares line, sampled at evenly spaced x from min to max."""
    rows = df.where(is_present(x) & is_present(y))
    fit = rows.agg(*_fit_columns(x, y)).where(F.col("n") >= 2)
    steps = max(points - 1, 1)
    sampled = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    xs = F.col("x0") + F.col("i") * (F.col("x1") - F.col("x0")) / F.lit(float(steps))
    return sampled.select(F.col("i").cast("int").alias("i"), xs.alias("x"),
                          (F.col("intercept") + F.col("slope") * xs).alias("y"))


def rate_histogram(df: DataFrame, col: str = "rate", width: float = 0.1, by: str | None = None) -> DataFrame:
    """Fixed-width bins anchored at zero; ``bin = floor(round(x / width, 9))`` so that values
    lying on an edge (0.3 with width 0.1) land in the upper bin."""
    rows = df.where(is_present(col))
    segment = F.lit("All")
    if by:
        rows = rows.where(F.col(by).isNotNull())
        segment = F.col(by)
    binned = rows.select(segment.alias("segment"),
                         F.floor(F.round(F.col(col) / F.lit(width), 9)).cast("bigint").alias("bin"))
    counts = binned.groupBy("segment", "bin").agg(F.count(F.lit(1)).alias("n"))
    lo = F.col("bin") * F.lit(width)
    return counts.select("segment", "bin", lo.alias("lo"), (lo + F.lit(width)).alias("hi"), "n")


def provider_ranking(df: DataFrame, n: int = 10, state: str | None = None) -> DataFrame:
    """Provider names with the most discharges, grouped by name alone.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject): each task
    keeps only its best ``n`` groups.
    """
    rows = df.where(F.col("provider").isNotNull())
    if state:
        rows = rows.where(F.col("state") == F.lit(state))
    top = (rows.groupBy("provider").agg(total_discharges().alias("discharges"))
           .orderBy(F.desc("discharges"), F.asc("provider")).limit(n))
    return rank_small(top.select(F.col("provider").alias("label"), "discharges"),
                      [F.desc("discharges"), F.asc("label")]).select("rank", "label", "discharges")


RANKING_VALUES = {
    "highest": ("avg_rate", False),
    "alpha": ("avg_rate", None),
    "charges": ("avg_charges", False),
    "payments": ("avg_payments", False),
    "gap": ("gap", False),
}


def definition_ranking(df: DataFrame, sort: str = "highest") -> DataFrame:
    """Means per definition; the sort option also picks the reported value."""
    if sort not in RANKING_VALUES:
        raise ValueError(f"unknown sort {sort!r}; choose one of {sorted(RANKING_VALUES)}")
    value_col, _ = RANKING_VALUES[sort]
    means = (df.where(F.col("definition").isNotNull()).groupBy("definition")
             .agg(F.avg(no_nan("rate")).alias("avg_rate"),
                  F.avg(no_nan("charges")).alias("avg_charges"),
                  F.avg(no_nan("payments")).alias("avg_payments"))
             .withColumn("gap", F.col("avg_charges") - F.col("avg_payments"))
             .select(F.col("definition").alias("label"), F.col(value_col).alias("value")))
    if sort == "alpha":
        order = [F.asc("label")]
    else:
        order = [F.desc_nulls_last(round9("value")), F.asc("label")]
    return rank_small(means, order).select("rank", "label", "value")


def means_by_sort(df: DataFrame) -> DataFrame:
    """The reimbursement summary and the definition ranking in each of their other sort orders.

    Both reports come from one grouping-sets aggregation.  ``report`` is "summary" (pairs of class
    and definition) or "ranking" (definitions); ``value`` is the mean that ``sort`` names: charges,
    payments or their gap, largest first, or the rate for "alpha", which sorts by definition.
    """
    means = (df.where(F.col("definition").isNotNull())
             .groupingSets([["classification", "definition"], ["definition"]], "classification", "definition")
             .agg(F.when(F.grouping("classification") == 1, "ranking").otherwise("summary").alias("report"),
                  *[F.avg(no_nan(c)).alias(c) for c in ("rate", "charges", "payments")])
             .where((F.col("report") == "ranking") | F.col("classification").isNotNull()))
    values = {"charges": F.col("charges"), "payments": F.col("payments"),
              "gap": F.col("charges") - F.col("payments"), "alpha": F.col("rate")}
    rows = means.select("report", "classification", "definition", F.explode(F.array(*[
        F.struct(F.lit(sort).alias("sort"), value.alias("value")) for sort, value in values.items()])).alias("_s"))
    rows = rows.select("report", "_s.*", "classification", "definition")
    order = Window.partitionBy("report", "sort").orderBy(
        F.desc_nulls_last(F.when(F.col("sort") != "alpha", F.round("value", 6))), "definition", "classification")
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "report", "sort", "rank", "classification", "definition", "value")


def anova(df: DataFrame, key: str = "state", metric: str = "charges", alpha: float = 0.05) -> DataFrame:
    """One-way analysis of variance of a metric across groups.

    Two small aggregations: per-group count, mean and sum of squared deviations (partial
    aggregation on executors), then one pass over the group rows.  The p-value is the F
    distribution's upper tail, evaluated on the single result row.
    """
    ship_package(df.sparkSession)
    rows = df.where(F.col(key).isNotNull() & is_present(metric))
    groups = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(metric).alias("mean"),
        (F.var_pop(metric) * F.count(F.lit(1))).alias("ss"))
    grand = scalar(groups, F.sum(F.col("n") * F.col("mean")) / F.sum("n"))
    stats = groups.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"), F.sum("ss").alias("within"),
        F.sum(F.col("n") * (F.col("mean") - grand) * (F.col("mean") - grand)).alias("between"))
    stats = stats.withColumn("k", F.when(F.col("k") < 2, F.raise_error(
        F.lit("anova needs at least two groups"))).otherwise(F.col("k")))
    d1 = (F.col("k") - 1).cast("bigint")
    d2 = (F.col("N") - F.col("k")).cast("bigint")
    defined = (F.col("within") > 0) & (d2 > 0)
    f = F.when(defined, (F.col("between") / d1) / (F.col("within") / d2))
    out = stats.select(f.alias("f"), d1.alias("df_between"), d2.alias("df_within"))
    out = out.withColumn("p_value", F.when(F.col("f").isNotNull(), f_upper_tail(
        F.col("f"), F.col("df_between").cast("double"), F.col("df_within").cast("double"))))
    return out.withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha))
