"""Joins whose small side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import cut_lineage

BROADCAST_ROWS = 1_000_000


def small_side(table: DataFrame) -> DataFrame:
    """Work out ``table``, a few narrow columns, and mark it for broadcast if its row count allows.

    The large side of a join is then never shuffled to meet a handful of rows; a table with
    more rows than that is joined by a shuffle.
    """
    known = cut_lineage(table)
    return F.broadcast(known) if known.count() <= BROADCAST_ROWS else known
