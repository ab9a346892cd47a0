"""Column profiles: missing values, box summaries, histograms, kernel densities,
correlations, frequencies and contingency tables.

Columns are profiled together: a table is unpivoted once into ``(column, value)`` rows
(an Expand inside the scan's codegen stage) and every statistic is one grouped
aggregation over that long form, instead of one scan per column.  Per-column or per-group
statistics rows (one row per profiled column) are broadcast back where a second pass
needs them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import is_present, long_form, no_nan, scalar
from carelens.functions.joins import small_side
from carelens.functions.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def _unpivot_present(df: DataFrame, cols: Sequence[str], name: str = "column",
                     value: str = "value") -> DataFrame:
    """(column, value) rows for every non-null, non-NaN value of the columns."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), no_nan(c).alias(value)) for c in cols])).alias("_p")
    return df.select(*cols).select(pairs).select("_p.*").where(F.col(value).isNotNull())


def _column_frame(df: DataFrame, cols: Sequence[str], name: str = "column") -> DataFrame:
    """A tiny relation listing the profiled column names, so empty columns still get a row."""
    return df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias(name))


def missing_values(df: DataFrame) -> DataFrame:
    """Nulls (and NaN in floating columns) per column, with the percentage to 2 places."""
    dtypes = dict(df.dtypes)
    checks = []
    for c in df.columns:
        miss = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            miss = miss | F.isnan(c)
        checks.append(F.count_if(miss).alias(f"{c}__miss"))
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *checks)
    out = wide.select(F.col("_n"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__miss").alias("missing_count"))
        for c in df.columns])).alias("_s")).select("_n", "_s.*")
    pct = F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(
        F.bround(F.lit(100.0) * F.col("missing_count") / F.col("_n"), 2))
    return out.select("column", F.col("missing_count").cast("bigint"), pct.alias("missing_pct"))


def box_summary(values: DataFrame, keys: Sequence[str], value: str = "value",
                accuracy: int | None = None, small_keys: bool = False) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per key.

    ``accuracy`` switches to ``percentile_approx`` (rank error about 1 / accuracy), for
    tables too large for an exact sort; the fences, whiskers and counts are then exact
    for the returned quartiles.
    """
    if accuracy:
        q = values.groupBy(*keys).agg(F.percentile_approx(F.col(value), QUARTILES, accuracy).alias("_q"))
        q = q.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"))
    else:
        q = exact_quantiles(values, keys, value, QUARTILES, prefix="_q").select(
            *keys, F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*keys, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lo"),
                      (F.col("q3") + 1.5 * iqr).alias("_hi"))
    # One fence row per profiled column is a proven-small side; grouped fences are left to
    # adaptive execution, which broadcasts them once their real size is known.
    side = F.broadcast(fences) if small_keys else fences
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    tails = values.join(side, list(keys)).groupBy(*keys).agg(
        F.min(F.when(inside, v)).alias("whisker_lo"),
        F.max(F.when(inside, v)).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"))
    return fences.join(tails, list(keys), "left").select(
        *keys, "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"))


def box_stats(df: DataFrame, cols: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """Box summary of every listed numeric column; a column without values gets nulls."""
    values = _unpivot_present(df, cols)
    stats = box_summary(values, ["column"], accuracy=accuracy, small_keys=True)
    return _column_frame(df, cols).join(F.broadcast(stats), "column", "left").select(
        "column", "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"))


def grouped_box_stats(df: DataFrame, key: str = "classification", col: str = "charges",
                      accuracy: int | None = None) -> DataFrame:
    values = df.where(F.col(key).isNotNull() & is_present(col)).select(key, no_nan(col).alias("value"))
    return box_summary(values, [key], accuracy=accuracy)


def _bin_count(n: Column) -> Column:
    """ceil(log2 n) + 1 with integer arithmetic: the bit length of n - 1, plus one."""
    return F.when(n <= 1, F.lit(1)).otherwise(F.length(F.bin(n - 1)) + 1)


def column_histograms(df: DataFrame, cols: Sequence[str], transform=None) -> DataFrame:
    """Equal-width bins from min to max per column, ceil(log2 n) + 1 of them, the last one
    closed; a constant column has a single bin.  Empty bins are listed with n = 0."""
    values = _unpivot_present(df, cols)
    if transform is not None:
        values = transform(values)
    stats = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("_n"), F.min("value").alias("_min"), F.max("value").alias("_max"))
    stats = stats.select(
        "column", "_min", "_max",
        F.when(F.col("_max") == F.col("_min"), F.lit(1)).otherwise(_bin_count(F.col("_n"))).alias("_k"))
    stats = stats.withColumn("_w", (F.col("_max") - F.col("_min")) / F.col("_k"))
    raw_bin = F.floor((F.col("value") - F.col("_min")) / F.col("_w"))
    binned = values.join(F.broadcast(stats), "column").select(
        "column",
        F.when(F.col("_w") > 0, F.least(F.col("_k") - 1, raw_bin)).otherwise(F.lit(0)).cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("column", "_min", "_w",
                        F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("bin"))
    lo = F.col("_min") + F.col("bin") * F.col("_w")
    hi = F.col("_min") + (F.col("bin") + 1) * F.col("_w")
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def log_histograms(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Histograms of ln(1 + x); values at or below -1 are dropped."""
    def to_log(values: DataFrame) -> DataFrame:
        return values.where(F.col("value") > -1).select(
            "column", F.ln(F.lit(1.0) + F.col("value")).alias("value"))
    return column_histograms(df, cols, transform=to_log)


# Kernel density evaluation.  Values are pre-aggregated into bins a tenth of a bandwidth
# wide and each bin contributes at its mean, which keeps the error far below 1% of the
# peak; a bin only reaches grid points within 8 bandwidths (the normal density there is
# below 1e-14).
_BIN_FRACTION = 0.1
_REACH = 8.0


def kernel_density(values: DataFrame, keys: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density per key at ``points`` evenly spaced x from min - 3h to
    max + 3h, with Silverman's bandwidth h = 0.9 min(sd, IQR / 1.34) n^(-1/5).

    ``values`` has the key columns and a ``value`` column of present numbers.  Keys with
    fewer than two distinct values are skipped.
    """
    keys = list(keys)
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    stats = stats.join(exact_quantiles(values, keys, "value", [0.25, 0.75], prefix="_q"), keys)
    iqr = F.col("_q1") - F.col("_q0")
    spread = F.when(iqr > 0, F.least(F.col("_sd"), iqr / 1.34)).otherwise(F.col("_sd"))
    stats = stats.where(F.col("_max") > F.col("_min")).select(
        *keys, "_n", "_min", "_max",
        (F.lit(0.9) * spread * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"))
    stats = stats.withColumn("_start", F.col("_min") - 3 * F.col("_h")).withColumn(
        "_step", (F.col("_max") + 3 * F.col("_h") - F.col("_start")) / F.lit(float(points - 1)))
    # One row per key, brought to the values: those of one key would else all meet in one task.
    stats = small_side(stats)
    bins = values.join(stats, keys).groupBy(
        *keys, F.floor((F.col("value") - F.col("_start")) / (F.col("_h") * _BIN_FRACTION)).alias("_b")
    ).agg(F.count(F.lit(1)).alias("_c"), F.avg("value").alias("_m"))
    reach = bins.join(stats, keys).select(
        *keys, "_c", "_m", "_n", "_h", "_start", "_step",
        F.greatest(F.lit(0), F.ceil((F.col("_m") - _REACH * F.col("_h") - F.col("_start")) / F.col("_step"))
                   ).cast("int").alias("_i0"),
        F.least(F.lit(points - 1), F.floor((F.col("_m") + _REACH * F.col("_h") - F.col("_start"))
                                           / F.col("_step"))).cast("int").alias("_i1"))
    contrib = reach.where(F.col("_i0") <= F.col("_i1")).select(
        *keys, "_c", "_m", "_n", "_h", "_start", "_step",
        F.explode(F.sequence("_i0", "_i1")).alias("i"))
    x = F.col("_start") + F.col("i") * F.col("_step")
    z = (x - F.col("_m")) / F.col("_h")
    dens = contrib.groupBy(*keys, "i").agg(
        F.sum(F.col("_c") * F.exp(-0.5 * z * z) / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)))
        .alias("density"))
    grid = stats.select(*keys, "_start", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    return grid.join(dens, keys + ["i"], "left").select(
        *keys, F.col("i").cast("int").alias("i"),
        (F.col("_start") + F.col("i") * F.col("_step")).alias("x"),
        F.coalesce("density", F.lit(0.0)).alias("density"))


def density_curves(df: DataFrame, cols: Sequence[str], points: int = 100) -> DataFrame:
    return kernel_density(_unpivot_present(df, cols), ["column"], points)


def grouped_density(df: DataFrame, key: str = "state", col: str = "charges", points: int = 100) -> DataFrame:
    values = df.where(F.col(key).isNotNull() & is_present(col)).select(key, no_nan(col).alias("value"))
    return kernel_density(values, [key], points)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of varying columns, over pairwise complete
    rows; undefined correlations are 0.  One aggregation computes every pair."""
    cols = list(cols)
    v = {c: no_nan(c) for c in cols}
    aggs = []
    for c in cols:
        aggs += [F.min(v[c]).alias(f"{c}__min"), F.max(v[c]).alias(f"{c}__max")]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            aggs += [F.regr_count(v[b], v[a]).alias(f"{a}__{b}__n"),
                     F.regr_sxx(v[b], v[a]).alias(f"{a}__{b}__sxx"),
                     F.regr_syy(v[b], v[a]).alias(f"{a}__{b}__syy"),
                     F.regr_sxy(v[b], v[a]).alias(f"{a}__{b}__sxy")]
    wide = df.agg(*aggs)
    kept = {c: F.col(f"{c}__max") > F.col(f"{c}__min") for c in cols}
    n_kept = sum(F.when(kept[c], 1).otherwise(0) for c in cols)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if a == b:
                corr = F.lit(1.0)
            else:
                p, q = (a, b) if i < j else (b, a)
                n, sxx, syy, sxy = (F.col(f"{p}__{q}__{s}") for s in ("n", "sxx", "syy", "sxy"))
                corr = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).otherwise(F.lit(0.0))
            entries.append(F.when(kept[a] & kept[b], F.struct(
                F.lit(a).alias("x"), F.lit(b).alias("y"), corr.alias("corr"))))
    out = wide.where(n_kept >= 2).select(F.explode(F.array(*entries)).alias("_e"))
    return out.where(F.col("_e").isNotNull()).select("_e.*")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct non-null value of each column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in cols]))
    return (df.select(*cols).select(pairs.alias("_p")).select("_p.*")
            .where(F.col("category").isNotNull())
            .groupBy("column", "category").agg(F.count(F.lit(1)).alias("n")))


def _dense_grid(df: DataFrame, row: str, col: str) -> DataFrame:
    """Every pair of a distinct non-null ``row`` value and a distinct non-null ``col`` value.

    The column values (one small array of the distinct keys) come in as a scalar
    subquery and each row value expands against it; the output is the dense table itself.
    """
    col_values = scalar(df.where(F.col(col).isNotNull()).agg(F.array_sort(F.collect_set(col)).alias("v")), "v")
    return (df.where(F.col(row).isNotNull()).select(row).distinct()
            .select(F.col(row).alias("row_value"), F.explode(col_values).alias("col_value")))


def crosstab(df: DataFrame, row: str = "classification", col: str = "state") -> DataFrame:
    """Dense contingency table: rows per (row value, col value), absent pairs 0."""
    counts = (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
              .groupBy(F.col(row).alias("row_value"), F.col(col).alias("col_value"))
              .agg(F.count(F.lit(1)).alias("n")))
    return _dense_grid(df, row, col).join(counts, ["row_value", "col_value"], "left").select(
        "row_value", "col_value", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def category_shares(df: DataFrame, within: str = "state", of: str = "classification") -> DataFrame:
    """Each ``of`` value's share of the rows of a ``within`` value; absent pairs are 0."""
    table = crosstab(df, within, of)
    totals = table.groupBy("row_value").agg(F.sum("n").alias("_total"))
    share = F.when(F.col("_total") > 0, F.col("n") / F.col("_total")).otherwise(F.lit(0.0))
    return table.join(totals, "row_value").select(
        F.col("row_value").alias(within), F.col("col_value").alias(of), share.alias("share"))


def measure_summary_wide(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, min and max of each measure, one row per column."""
    wide = df.agg(*[a for c in cols for a in (
        F.count(no_nan(c)).alias(f"{c}__n"), F.avg(no_nan(c)).alias(f"{c}__mean"),
        F.min(no_nan(c)).alias(f"{c}__min"), F.max(no_nan(c)).alias(f"{c}__max"))])
    return long_form(wide, cols, "column", {"n": "{c}__n", "mean": "{c}__mean",
                                            "min": "{c}__min", "max": "{c}__max"})
