"""Train/test holdouts and cross-validation folds.

Random assignments come from a salted hash of the record key, never from ``rand`` or
``randomSplit``: they depend only on the key and the seed, so every version of a record
shares its split and a rerun or a repartitioned input reproduces it exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import hash_uniform
from carelens.functions.joins import small_side

# Resolution of the stratified cut: the hash is counted in this many buckets per class.
STRATA_BUCKETS = 1 << 16
# Largest set of rows ranked in one task when locating an ordered split point.
MAX_RANKED_BRACKET = 2_000_000


def random_split(df: DataFrame, id_col: str = "record_id", test: float = 0.2, seed: int = 42,
                 out: str = "split") -> DataFrame:
    u = hash_uniform("holdout", seed, id_col)
    return df.withColumn(out, F.when(u < test, F.lit("test")).otherwise(F.lit("train")))


def assign_folds(df: DataFrame, id_col: str = "record_id", k: int = 5, seed: int = 42,
                 out: str = "fold") -> DataFrame:
    """Fold 0..k-1 from the hash of the key; usable as ``CrossValidator(foldCol=...)``."""
    return df.withColumn(out, F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), F.col(id_col)), F.lit(k)).cast("int"))


def stratified_split(df: DataFrame, id_col: str = "record_id", label: str = "label", test: float = 0.2,
                     seed: int = 42, out: str = "split") -> DataFrame:
    """Holdout that keeps class proportions.

    Each row's hash falls in one of 65,536 buckets.  Rows are counted per (class, bucket)
    (a bounded table, however large the input), and the cut bucket of each class is the
    boundary whose running share is closest to ``test``.  The cut table has one row per
    class and is joined back.
    """
    u = hash_uniform("stratify", seed, id_col)
    bucketed = df.withColumn("_bucket", F.floor(u * STRATA_BUCKETS).cast("int"))
    counts = bucketed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(run)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(label)))
    # Candidate cut after each bucket (rows with bucket <= b are test), plus the empty cut.
    scored = cum.select(label, F.col("_bucket").alias("_cut"),
                        F.abs(F.col("_cum") - F.lit(test) * F.col("_n")).alias("_err"))
    cuts = scored.groupBy(label).agg(F.min_by("_cut", F.struct("_err", "_cut")).alias("_cut"),
                                     F.min("_err").alias("_best_err"))
    empty = cum.groupBy(label).agg((F.lit(test) * F.first("_n")).alias("_empty_err"))
    # Rows that share a class would all meet in one task if the cuts weren't brought to them.
    cuts = small_side(cuts.join(empty, label, "inner").select(
        F.col(label).alias("_class"), F.when(F.col("_empty_err") <= F.col("_best_err"), F.lit(-1)).otherwise(F.col("_cut")).alias("_cut")))
    joined = bucketed.join(cuts, F.col(label).eqNullSafe(F.col("_class")), "left").drop("_class")
    return joined.withColumn(out, F.when(F.col("_bucket") <= F.col("_cut"), F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_bucket", "_cut")


def ordered_split(df: DataFrame, order: Sequence[str] = ("loaded_at", "record_id"), train: float = 0.7,
                  out: str = "split", accuracy: int = 10_000) -> DataFrame:
    """The first floor(train * n) rows in ``order`` are "train", the rest "test".

    The boundary is found by distributed selection on the leading (time or numeric) key:
    approximate quantiles bracket the boundary, counts place the bracket, and only the
    bracket's rows are ranked exactly.  Rows outside the bracket are assigned by a plain
    comparison.  If too many rows share the boundary's key to be ranked in one task, the
    search goes on among them with the next key.
    """
    n = df.count()
    # floor(train * n) in exact arithmetic (0.7 * 20640 is 14447.999... in floating point).
    return _mark_first(df, list(order), math.floor(Fraction(str(train)) * n), n, out, accuracy)


def _order_key(df: DataFrame, column: str):
    dtype = dict(df.dtypes)[column]
    key = F.unix_micros(F.col(column)) if dtype.startswith("timestamp") else F.col(column)
    return key if dtype.startswith("timestamp") or dtype == "bigint" else key.cast("double")


def _mark_first(df: DataFrame, order: list[str], k: int, n: int, out: str, accuracy: int) -> DataFrame:
    """Mark the first ``k`` of the ``n`` rows of ``df`` in ``order`` as "train", the rest as "test"."""
    if k <= 0 or k >= n:
        return df.withColumn(out, F.lit("train" if k >= n else "test"))
    keyed = df.withColumn("_key", _order_key(df, order[0]))
    lowest, highest = keyed.agg(F.min("_key"), F.max("_key")).first()
    lo, hi, below, m, bracket = lowest, highest, keyed.where(F.col("_key").isNull()).count(), n, keyed
    if k <= below:
        lo = hi = None
    m -= below
    while lo is not None and m > MAX_RANKED_BRACKET and lo != hi:
        target, eps = (k - below) / m, 2.0 / accuracy
        new_lo, new_hi = bracket.agg(F.percentile_approx("_key", [max(0.0, target - eps), min(1.0, target + eps)],
                                                         accuracy)).first()[0]
        if (new_lo, new_hi) == (lo, hi):
            # Ties fill the bracket: keep either its lowest value or all others.
            new_hi = lo
        before, inside = bracket.agg(F.count_if(F.col("_key") < new_lo), F.count_if(F.col("_key").between(new_lo, new_hi))).first()
        if k <= below + before:
            m, hi = before, new_lo
            bracket = bracket.where(F.col("_key") < hi)
            hi = bracket.agg(F.max("_key")).first()[0]
        elif k <= below + before + inside:
            lo, hi, below, m = new_lo, new_hi, below + before, inside
            bracket = bracket.where(F.col("_key").between(lo, hi))
        else:
            below, m = below + before + inside, m - before - inside
            bracket = bracket.where(F.col("_key") > new_hi)
            lo = bracket.agg(F.min("_key")).first()[0]
    if lo is None:
        below, in_bracket, earlier = 0, F.col("_key").isNull(), F.lit(False)
        m = keyed.where(in_bracket).count()
    else:
        in_bracket, earlier = F.coalesce(F.col("_key").between(lo, hi), F.lit(False)), F.col("_key").isNull() | (F.col("_key") < lo)
    outside = keyed.where(~in_bracket).withColumn(out, F.when(earlier, F.lit("train")).otherwise(F.lit("test")))
    inside = keyed.where(in_bracket)
    if m > MAX_RANKED_BRACKET and len(order) > 1:
        inside = _mark_first(inside.drop("_key"), order[1:], k - below, m, out, accuracy)
        return outside.drop("_key").unionByName(inside)
    rank = F.row_number().over(Window.orderBy(*[F.col(c) for c in ["_key"] + order[1:]]))
    inside = inside.withColumn(out, F.when(F.lit(below) + rank <= F.lit(k), F.lit("train")).otherwise(F.lit("test")))
    return outside.unionByName(inside).drop("_key")
