"""Running totals along an ordered column, per group, as a distributed prefix sum.

Rows are sorted into ranges of a fixed size, across all groups.  The totals of each range give every
range its offset, and a window inside the range adds the rows' own running sum.  More rows give more
tasks, not larger ones, even if one group holds them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import cut_lineage

ROWS_PER_RANGE = 200_000


def running_totals(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                   rows_per_range: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Adds ``{c}{suffix}``: the sum of ``c`` over the group's rows whose ``order`` value is
    at most the row's (rows are expected to be distinct in ``order`` within a group; null comes first)."""
    keys, cols = list(keys), list(cols)
    rows = cut_lineage(df)
    ranges = 1 + rows.count() // (rows_per_range or ROWS_PER_RANGE)
    if ranges == 1:
        placed = rows.withColumn("_range", F.lit(0))
    else:
        placed = cut_lineage(rows.repartitionByRange(ranges, *keys, order).withColumn("_range", F.spark_partition_id()))
    totals = placed.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    inside = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = placed.join(offsets, keys + ["_range"])
    return out.select(*df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"{c}{suffix}")
                                     for c in cols])
