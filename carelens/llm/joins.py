"""Joins whose small side is broadcast after a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 32 MB of ids or hashes.
BROADCAST_ROWS = 1_000_000


def small_or_joined(table: DataFrame) -> DataFrame:
    """``table``, a few narrow columns, marked for broadcast if its row count allows; else as it is."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
