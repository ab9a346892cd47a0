"""Feature steps: median imputation, cost per discharge, z-scores and one-hot indicators.

Statistics are computed by one aggregation and enter the row-level plan as a scalar
subquery (a single struct evaluated once and inlined), so no join with the large side
is needed and every row-level step stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import no_nan, safe_ratio, scalar
from carelens.functions.quantiles import column_medians


def medians(df: DataFrame, cols: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """One row: the interpolated median (or an approximate one) of each column."""
    return column_medians(df, cols, accuracy)


def impute_median(df: DataFrame, cols: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """Replace missing (null or NaN) values with the column median; outputs are double."""
    stats = scalar(medians(df, cols, accuracy), F.struct(*cols))
    return df.withColumns({c: F.coalesce(no_nan(c), stats[c]) for c in cols})


def cost_per_discharge(df: DataFrame, accuracy: int | None = None, out: str = "cost_per_discharge",
                       impute: bool = True) -> DataFrame:
    """charges / discharges after median imputation; undefined or infinite ratios take the
    median of the defined ratios."""
    filled = impute_median(df, ["charges", "discharges"], accuracy) if impute else df
    ratio = safe_ratio("charges", "discharges")
    finite = F.when(~F.isnan(ratio) & (F.abs(ratio) != F.lit(float("inf"))), ratio)
    with_ratio = filled.withColumn("_ratio", finite)
    fill = scalar(column_medians(with_ratio, ["_ratio"], accuracy), "_ratio")
    return with_ratio.withColumn(out, F.coalesce(F.col("_ratio"), fill)).drop("_ratio")


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population standard deviation of each column."""
    return df.agg(*[a for c in cols for a in (
        F.avg(no_nan(c)).alias(f"{c}__mean"), F.stddev_pop(no_nan(c)).alias(f"{c}__sd"))])


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """z-scores with the population deviation; a constant column gives 0, missing stays null."""
    stats = scalar(moments(df, cols), F.struct(*[F.col(f"{c}__{s}") for c in cols for s in ("mean", "sd")]))
    out = {}
    for c in cols:
        mean, sd = stats[f"{c}__mean"], stats[f"{c}__sd"]
        v = no_nan(c)
        out[f"{prefix}{c}"] = F.when(v.isNull(), F.lit(None).cast("double")).when(
            sd == 0, F.lit(0.0)).otherwise((v - mean) / sd)
    return df.withColumns(out)


def first_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the smallest non-null value (in byte order) of each category column."""
    return df.agg(*[F.min(c).alias(c) for c in cols])


def active_indicators(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("record_id", "loaded_at")) -> DataFrame:
    """Long form of the one-hot encoding: one row per row and category whose value is a
    level other than the column's first, named ``column_value``."""
    first = scalar(first_levels(df, cols), F.struct(*cols))
    entries = F.array(*[
        F.when(F.col(c).isNotNull() & (F.col(c) != first[c]), F.concat(F.lit(f"{c}_"), F.col(c)))
        for c in cols])
    return (df.select(*keep, F.explode(entries).alias("feature"))
            .where(F.col("feature").isNotNull()))
