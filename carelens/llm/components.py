"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node it can reach.

    Returns (node, component).  Nodes are relinked to the smallest neighbour, first among
    their larger neighbours, then among their smaller ones, until every node points straight
    at the smallest node of its component.  Each step is two aggregated joins, so no task
    ever holds a component, and the number of steps grows with the logarithm of its size.
    Self-links are ignored; an empty table gives an empty result.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        down = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        joined = down.join(lowest, "a")
        links = joined.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        links = cut_lineage(links.where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()
