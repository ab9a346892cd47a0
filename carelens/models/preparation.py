"""The fitted feature preparation shared by the model jobs, as one stock ``PipelineModel``.

Stages: a ``SQLTransformer`` that fills missing measures with fitted medians, derives cost
per discharge and z-scores the five numbers with fitted means and population deviations
(all fitted values are literals in its statement); one multi-column ``StringIndexer``;
a ``SQLTransformer`` that sends null and unseen categories to the dropped first level; a
``OneHotEncoder`` that drops that level; and a ``VectorAssembler``.  Because every stage is
a stock MLlib stage the whole preparation saves and loads with ``PipelineModel``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import no_nan, safe_ratio
from carelens.functions.quantiles import column_medians
from carelens.schema import CATEGORIES

NUMBERS = ("discharges", "charges", "payments", "rate", "cost_per_discharge")


@dataclasses.dataclass
class Preparation:
    model: PipelineModel
    feature_names: list[str]
    indicators: dict[str, int]    # per column of category numbers: how many values, from 0, have an indicator
    features_col: str = "features"

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


# Fewer rows than this are not worth a task of their own in each of a fit's many passes.
LEAST_ROWS_PER_TASK = 10_000
# A task that keeps a value for each indicator of its rows, as trees and linear models do, gets about this many.
MOST_WIDE_ROWS_PER_TASK = 250_000


def spread(df: DataFrame, per_core: int = 2, partition_bytes: int = 64 << 20, rows: int | None = None,
           wide_rows: int = 0) -> DataFrame:
    """Repartition rows evenly before iterative model fitting: over all cores, and into more
    partitions when the tables that the rows come from are large.  Tables known to have few
    ``rows`` get fewer partitions; ``wide_rows`` with many indicators get more, since the stored tables
    say little about their size."""
    wanted, leaves = 0, df._jdf.queryExecution().optimizedPlan().collectLeaves()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        kind = leaf.getClass().getSimpleName()
        if kind == "LogicalRelation":
            wanted += int(leaf.stats().sizeInBytes()) // partition_bytes
        elif kind == "LogicalRDD":
            wanted += leaf.rdd().getNumPartitions()
    wanted = max(df.sparkSession.sparkContext.defaultParallelism * per_core, wanted, wide_rows // MOST_WIDE_ROWS_PER_TASK)
    return df.repartition(wanted if rows is None else min(wanted, 1 + rows // LEAST_ROWS_PER_TASK))


def side_by_side(fit: Callable, inputs: Iterable, at_once: int = 5) -> list:
    """Run ``fit`` for each input in threads of their own, so that their Spark jobs overlap."""
    with ThreadPool(at_once) as pool:
        return pool.map(inheritable_thread_target(SparkSession.getActiveSession())(fit), list(inputs))


def _lit(x: float | None) -> str:
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST({float(x)!r} AS DOUBLE)"


def fitted_statistics(df: DataFrame) -> dict[str, float | None]:
    """Medians, the cost-ratio median, and means and deviations of the filled numbers.

    Three small aggregations; only their single result rows reach the Spark driver.
    """
    med = column_medians(df, ("discharges", "charges", "payments", "rate")).first()
    filled = df.select(*[F.coalesce(no_nan(c), F.lit(med[c])).alias(c)
                         for c in ("discharges", "charges", "payments", "rate")])
    ratio = safe_ratio("charges", "discharges")
    finite = F.when(~F.isnan(ratio) & (F.abs(ratio) != F.lit(float("inf"))), ratio)
    ratio_median = column_medians(filled.select(finite.alias("m")), ["m"]).first()["m"]
    numbers = filled.withColumn("cost_per_discharge", F.coalesce(finite, F.lit(ratio_median)))
    mom = numbers.agg(*[a for c in NUMBERS for a in (
        F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd"))]).first()
    stats = {f"median_{c}": med[c] for c in ("discharges", "charges", "payments", "rate")}
    stats["median_cost_per_discharge"] = ratio_median
    for c in NUMBERS:
        stats[f"mean_{c}"] = mom[f"{c}__mean"]
        stats[f"sd_{c}"] = mom[f"{c}__sd"]
    return stats


def numbers_statement(stats: dict[str, float | None]) -> str:
    """SQL of the numeric stage, with the fitted values as literals."""
    filled = {c: f"coalesce(nanvl(CAST({c} AS DOUBLE), CAST(NULL AS DOUBLE)), {_lit(stats['median_' + c])})"
              for c in ("discharges", "charges", "payments", "rate")}
    ratio = f"try_divide({filled['charges']}, {filled['discharges']})"
    cost = (f"coalesce(CASE WHEN NOT isnan({ratio}) AND abs({ratio}) != double('inf') THEN {ratio} END, "
            f"{_lit(stats['median_cost_per_discharge'])})")
    values = dict(filled, cost_per_discharge=cost)
    parts = []
    for c in NUMBERS:
        sd = stats[f"sd_{c}"]
        if sd is None or sd == 0:
            z = "CAST(0.0 AS DOUBLE)"
        else:
            z = f"({values[c]} - {_lit(stats['mean_' + c])}) / {_lit(sd)}"
        parts.append(f"{values[c]} AS filled_{c}")
        parts.append(f"{z} AS z_{c}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_numbers(df: DataFrame) -> PipelineModel:
    """Only the numeric stage: filled measures, cost per discharge and their z-scores."""
    return PipelineModel(stages=[SQLTransformer(statement=numbers_statement(fitted_statistics(df)))])


def fit_preparation(df: DataFrame, categories: Sequence[str] = CATEGORIES,
                    numeric: Sequence[str] = ("z_discharges", "z_cost_per_discharge", "z_charges"),
                    features_col: str = "features") -> Preparation:
    """Fit the preparation on ``df`` (all rows, repeats included)."""
    stats = fitted_statistics(df)
    numbers = SQLTransformer(statement=numbers_statement(stats))
    categories = list(categories)
    idx_cols = [f"{c}__idx" for c in categories]
    indexer = StringIndexer(inputCols=categories, outputCols=idx_cols, stringOrderType="alphabetDesc",
                            handleInvalid="keep").fit(df.select(*categories))
    sizes = [len(labels) for labels in indexer.labelsArray]
    # alphabetDesc puts the first level (ascending) at the last index, which the encoder
    # drops; null and unseen values (index = size) are sent there too.
    clamp = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST(least({i}, {max(s - 1, 0)}) AS DOUBLE) AS {i}c" for i, s in zip(idx_cols, sizes))
        + " FROM __THIS__")
    onehot_cols = [f"{c}__onehot" for c in categories]
    clamped = PipelineModel(stages=[indexer, clamp]).transform(df.select(*categories))
    encoder = OneHotEncoder(inputCols=[f"{i}c" for i in idx_cols], outputCols=onehot_cols,
                            dropLast=True, handleInvalid="error").fit(clamped)
    assembler = VectorAssembler(inputCols=list(numeric) + onehot_cols, outputCol=features_col)
    model = PipelineModel(stages=[numbers, indexer, clamp, encoder, assembler])
    names = [n[2:] if n.startswith("z_") else n for n in numeric]
    for c, labels in zip(categories, indexer.labelsArray):
        names += [f"{c}_{v}" for v in list(labels)[:-1]]
    return Preparation(model, names, {f"{i}c": max(s - 1, 0) for i, s in zip(idx_cols, sizes)}, features_col)
