"""Dashboard filters: exact category matches and inclusive numeric ranges."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import is_present
from carelens.schema import FILTER_OFF_WORDS

Bounds = tuple[float | None, float | None] | None


def category_active(value: str | None) -> bool:
    """A category filter is off when absent, empty or one of the "all" words."""
    return value is not None and value != "" and value not in FILTER_OFF_WORDS


@dataclasses.dataclass(frozen=True)
class FilterSet:
    """The global dashboard filters.  ``condition()`` is one Catalyst predicate, so the
    comparisons push down into the Parquet scan.  Override single fields with
    ``dataclasses.replace``; chaining two filter sets ANDs them."""

    classification: str | None = None
    definition: str | None = None
    drg_code: str | None = None
    state: str | None = None
    region: str | None = None
    rate: Bounds = None
    charges: Bounds = None
    discharges: Bounds = None

    def condition(self) -> Column:
        terms: list[Column] = []
        for name in ("classification", "definition", "drg_code", "state", "region"):
            value = getattr(self, name)
            if category_active(value):
                terms.append(F.col(name) == F.lit(value))
        for name in ("rate", "charges", "discharges"):
            bounds = getattr(self, name)
            if not bounds:
                continue
            lo, hi = bounds
            x = F.col(name)
            if lo is not None:
                terms.append(x >= F.lit(lo))
            if hi is not None:
                terms.append(x <= F.lit(hi))
            if name != "discharges":
                # Spark orders NaN above every number; a NaN must fail the bound.
                terms.append(~F.isnan(x))
        if not terms:
            return F.lit(True)
        # A null comparison is null, which filters the row out: missing values fail
        # every active condition on their column.  Plain comparisons reach the scan as
        # pushed filters.
        return reduce(lambda a, b: a & b, terms)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.condition())


def filter_categories(df: DataFrame, classification=None, definition=None, drg_code=None,
                      state=None, region=None) -> DataFrame:
    return FilterSet(classification=classification, definition=definition, drg_code=drg_code,
                     state=state, region=region).apply(df)


def filter_ranges(df: DataFrame, rate: Bounds = None, charges: Bounds = None,
                  discharges: Bounds = None) -> DataFrame:
    return FilterSet(rate=rate, charges=charges, discharges=discharges).apply(df)


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project the columns and keep rows where none is null or NaN."""
    cond = reduce(lambda a, b: a & b, [is_present(c) for c in cols])
    return df.where(cond).select(*cols)


def scatter_points(df: DataFrame, classes: Sequence[str] = ()) -> DataFrame:
    """Charges-against-payments points, one series per chosen class, or one series "All"."""
    points = df.where(is_present("charges") & is_present("payments"))
    if classes:
        points = points.where(F.col("classification").isin(list(classes)))
        series = F.col("classification")
    else:
        series = F.lit("All")
    return points.select(series.alias("series"), "charges", "payments", "provider")
