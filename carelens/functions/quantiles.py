"""Exact interpolated quantiles without holding a group's values in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one buffer.  Here
the work is split in two passes that both use partial aggregation:

1. per group, the count and an approximate quantile sketch give, for each wanted
   probability p, a bracket [lo, hi] whose rank range surely contains the order
   statistics at position p (n - 1) (the sketch's rank error is at most n / accuracy);
2. every value is mapped to "below the bracket" (one bucket), its own value (inside) or
   dropped (above), and counted per distinct value.  A running count over those bucket
   rows gives exact ranks, and the two order statistics around the position are
   interpolated linearly.

The running count is a distributed prefix sum (``carelens.functions.running``), so a bracket
with many values is ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.joins import small_side
from carelens.functions.running import running_totals

DEFAULT_ACCURACY = 10_000
SMALL_GROUP = 4


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY, prefix: str = "q", position=None) -> DataFrame:
    """One row per group of ``keys`` with columns ``{prefix}0 .. {prefix}{len(probs) - 1}``:
    the quantiles of the non-null ``value`` by linear interpolation at p (n - 1).

    ``position(n, p)`` may give another 0-based position (a Column) within one rank of
    p (n - 1), e.g. floor(n p) for the order statistic v[floor(n p)].
    """
    keys = list(keys)
    rows = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    if not keys:
        rows = rows.withColumn("_g", F.lit(0))
        group = ["_g"]
    else:
        group = keys
    delta = 2.0 / accuracy
    points = [x for p in probs for x in (max(0.0, p - delta), min(1.0, p + delta))]
    stats = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"),
                                     F.percentile_approx("_v", points, accuracy).alias("_b"))
    # Below SMALL_GROUP * accuracy values the whole group is one bracket (still counted per
    # distinct value); above it the sketch's error of n / accuracy ranks leaves the
    # +/- 2 n / accuracy bracket at least a rank clear of the wanted order statistics.
    small = F.col("_n") < SMALL_GROUP * accuracy
    entries = []
    for j, p in enumerate(probs):
        lo = F.lit(float("-inf")) if p - delta <= 0 else F.when(small, F.lit(float("-inf"))).otherwise(F.col("_b")[2 * j])
        hi = F.lit(float("inf")) if p + delta >= 1 else F.when(small, F.lit(float("inf"))).otherwise(F.col("_b")[2 * j + 1])
        entries.append(F.struct(F.lit(j).alias("_j"), F.lit(float(p)).alias("_p"),
                                lo.cast("double").alias("_lo"), hi.cast("double").alias("_hi")))
    brackets = stats.select(*group, "_n", F.explode(F.array(*entries)).alias("_e")).select(*group, "_n", "_e.*")
    pos = F.col("_p") * (F.col("_n") - 1) if position is None else position(F.col("_n"), F.col("_p"))
    brackets = brackets.withColumn("_r0", F.floor(pos).cast("long")).withColumn("_frac", pos - F.floor(pos))
    # One bracket row per group and probability: a small side, measured and then broadcast.
    brackets = small_side(brackets)
    joined = rows.join(brackets.select(*group, "_j", "_lo", "_hi"), group).where(F.col("_v") <= F.col("_hi"))
    buckets = joined.groupBy(*group, "_j", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_x")).agg(
        F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(buckets, [*group, "_j"], "_x", ["_c"]).withColumn("_last", F.col("_c_cum") - 1).join(
        brackets.select(*group, "_j", "_r0", "_frac"), group + ["_j"])
    picked = ranked.where(F.col("_x").isNotNull()).groupBy(*group, "_j").agg(
        F.min_by("_x", F.when(F.col("_last") >= F.col("_r0"), F.col("_x"))).alias("_v0"),
        F.min_by("_x", F.when(F.col("_last") >= F.col("_r0") + 1, F.col("_x"))).alias("_v1"),
        F.first("_frac").alias("_frac"))
    q = F.when(F.col("_frac") == 0, F.col("_v0")).otherwise(
        F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0")))
    wide = picked.groupBy(*group).agg(*[F.max(F.when(F.col("_j") == j, q)).alias(f"{prefix}{j}")
                                        for j in range(len(probs))])
    return wide.drop("_g") if not keys else wide


def column_medians(df: DataFrame, cols: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """One row: the interpolated median of each column (NaN counted as missing).

    ``accuracy`` switches to a single approximate sketch per column.
    """
    cols = list(cols)
    if accuracy:
        return df.agg(*[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), 0.5,
                                            accuracy).cast("double").alias(c) for c in cols])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"),
                                         F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("_val"))
                                for c in cols])).alias("_p")
    long = df.select(*cols).select(pairs).select("_p.*")
    med = exact_quantiles(long, ["_col"], "_val", [0.5], prefix="m")
    return med.agg(*[F.max(F.when(F.col("_col") == c, F.col("m0"))).alias(c) for c in cols])
