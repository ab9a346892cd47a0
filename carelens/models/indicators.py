"""Model features with any number of category values: scaled numbers and positions of indicators.

The values of all categories are numbered in a distributed dictionary, a table that is joined to the
rows.  Only the number of values of each category reaches the Spark driver, so a column of a hundred
million provider names can be encoded too.  (``carelens.models.preparation`` builds MLlib vectors
instead, whose labels the driver holds.)
"""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.joins import small_side
from carelens.functions.running import running_totals
from carelens.models import store
from carelens.models.preparation import fit_numbers
from carelens.schema import CATEGORIES
from carelens.session import cut_lineage


@dataclasses.dataclass
class IndicatorFeatures:
    """A fitted preparation, which encodes new rows as it did those it was fitted on."""

    numbers: PipelineModel
    positions: DataFrame        # category, value, position (from 0, over all categories)
    categories: list[str]
    n_indicators: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the filled and scaled numbers, and ``active``: the positions of the row's indicators.

        A missing value, one never seen before, and each category's first value set no indicator.
        """
        known, found = small_side(self.positions), [f"_position_{c}" for c in self.categories]
        out = self.numbers.transform(df)
        columns = out.columns
        for category, name in zip(self.categories, found):
            side = known.where(F.col("category") == category).select(F.col("value").alias(category), F.col("position").alias(name))
            out = out.join(side, category, "left")
        return out.select(*columns, F.array_compact(F.array(*found)).alias("active"))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.numbers.write().save(os.path.join(folder, "numbers"))
        self.positions.write.parquet(os.path.join(folder, "positions"))
        store.write_json(spark, os.path.join(folder, "indicators.json"), [self.categories, self.n_indicators])


def load_indicators(spark: SparkSession, folder: str) -> IndicatorFeatures:
    return IndicatorFeatures(PipelineModel.load(os.path.join(folder, "numbers")),
                             spark.read.parquet(os.path.join(folder, "positions")),
                             *store.read_json(spark, os.path.join(folder, "indicators.json")))


def fit_indicators(df: DataFrame, categories: Sequence[str] = CATEGORIES, values_per_task: int | None = None) -> IndicatorFeatures:
    """Fit the numbers' statistics and the dictionary of category values on all rows of ``df``.

    Positions follow the order of ``categories``, then that of the values' bytes.
    """
    categories = list(categories)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("value")) for c in categories]))
    values = df.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull()).distinct()
    numbered = cut_lineage(running_totals(values.withColumn("n", F.lit(1)), ["category"], "value", ["n"], values_per_task))
    sizes = dict(numbered.groupBy("category").agg(F.max("n_cum")).collect())
    starts, total = {}, 0
    for c in categories:
        starts[c] = total
        total += max(sizes.get(c, 0) - 1, 0)
    start = F.create_map(*[F.lit(x) for item in starts.items() for x in item])
    positions = numbered.where(F.col("n_cum") > 1).select(
        "category", "value", (F.element_at(start, F.col("category")) + F.col("n_cum") - 2).alias("position"))
    return IndicatorFeatures(fit_numbers(df), positions, categories, total)
