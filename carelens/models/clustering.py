"""k-means on charge rows and on area means, keeping the best of several seeded restarts."""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.models.preparation import spread
from carelens.operators import features as feature_ops
from carelens.operators import summaries
from carelens.session import ship_package

# Rows that the start centres of all restarts are drawn from.
SEED_ROWS = 10_000


def _seeds(sample: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Start centres far from each other, each drawn by its squared distance from those before it."""
    centres = sample[[random.integers(len(sample))]]
    while len(centres) < k:
        far = ((sample[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, sample[random.choice(len(sample), p=far / far.sum()) if far.any() else 0]])
    return centres


def _moments(centres: np.ndarray):
    """Per restart and cluster: members, their sums and squared distances, from one pass over a partition."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restarts, k, d = centres.shape
        found = np.zeros((restarts, k, d + 2))
        for batch in batches:
            rows = np.ascontiguousarray(batch.to_numpy(float).T)
            for restart, own in enumerate(centres):
                # One coordinate at a time, so that no array has a row for each pair of row and centre and coordinate.
                apart = np.stack([sum((x - c) ** 2 for x, c in zip(rows, centre)) for centre in own])
                nearest_one = apart.argmin(axis=0)
                least = apart.min(axis=0)
                found[restart] += np.column_stack([np.bincount(nearest_one, values, k) for values in (None, least, *rows)])
        table = pd.DataFrame(found.reshape(restarts * k, -1)).add_prefix("m")
        yield table.assign(restart=np.repeat(np.arange(restarts), k), cluster=np.tile(np.arange(k), restarts))

    return partial


def best_centres(rows: DataFrame, k: int = 3, restarts: int = 10, seed: int = 42, steps: int = 100, least: float = 1e-4) -> np.ndarray:
    """Centres of the k-means restart with the lowest within-cluster sum of squares, in the order of their
    first coordinate.

    ``rows`` has one column for each coordinate.  All restarts move on in the same pass over the rows,
    until none moves a centre by ``least`` or more.  They start from a random sample of fixed size.
    """
    ship_package(rows.sparkSession)
    sample = rows.orderBy(F.rand(seed)).limit(SEED_ROWS).toPandas().to_numpy(float)
    centres = np.stack([_seeds(sample, k, np.random.default_rng([seed, restart])) for restart in range(restarts)])
    names = [f"m{i}" for i in range(len(rows.columns) + 2)]
    schema = ", ".join([f"{n} double" for n in names] + ["restart int", "cluster int"])
    for _ in range(steps):
        totals = rows.mapInPandas(_moments(centres), schema).groupBy("restart", "cluster").agg(*[F.sum(n).alias(n) for n in names])
        found = totals.toPandas().sort_values(["restart", "cluster"])[names].to_numpy(float).reshape(restarts, k, -1)
        members, cost = found[:, :, :1], found[:, :, 1].sum(axis=1)
        moved = np.where(members > 0, found[:, :, 2:] / np.maximum(members, 1), centres)
        still, centres = np.abs(moved - centres).max() < least, moved
        if still:
            break
    best = centres[cost.argmin()]
    return best[np.lexsort(best.T[::-1])]


def nearest(columns: Sequence[str], centres: np.ndarray) -> Column:
    """The number of the nearest centre, the lower one of two as near."""
    apart = F.array(*[sum((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(columns, centre)) for centre in centres])
    return (F.array_position(apart, F.array_min(apart)) - 1).cast("int")


def cluster_rows(df: DataFrame, features: Sequence[str] = ("charges", "rate", "discharges"), k: int = 3,
                 restarts: int = 10, seed: int = 42, keep: Sequence[str] = ("record_id", "loaded_at")) -> DataFrame:
    """Cluster rows on median-imputed, population-z-scored features; clusters are numbered
    by ascending centroid of the first feature.  Adds ``cluster``."""
    features = list(features)
    keep = list(keep)
    if len(features) < 2:
        raise ValueError("clustering needs at least two features")
    raw = [c for c in keep if c in features]
    base = df.select(*[c for c in keep if c not in features], *features,
                     *[F.col(c).alias(f"_raw_{c}") for c in raw])
    filled = feature_ops.impute_median(base, features)
    scaled = feature_ops.standardize(filled, features)
    z = [f"z_{c}" for c in features]
    rows = scaled.fillna(0.0, z).select(*[F.col(f"_raw_{c}").alias(c) if c in raw else F.col(c) for c in keep], *z)
    # Every pass re-reads the scaled features: keep them, spread over all cores.
    rows = spread(rows, rows=df.count()).persist(StorageLevel.MEMORY_AND_DISK)
    if rows.limit(k).count() < k:
        raise ValueError(f"k-means with k={k} needs at least {k} rows")
    return rows.select(*keep, nearest(z, best_centres(rows.select(z), k, restarts, seed)).alias("cluster"))


def cluster_profile(assigned: DataFrame, features: Sequence[str] = ("charges", "rate", "discharges")) -> DataFrame:
    """Rows and mean unscaled, unimputed features per cluster, from rows that carry their
    cluster and raw features (``cluster_rows(..., keep=(..., *features))``)."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(feature_ops.no_nan(c)).alias(f"mean_{c}") for c in features])


def cluster_areas(df: DataFrame, key: str = "state", metric: str = "charges", k: int = 3,
                  restarts: int = 10, seed: int = 42) -> DataFrame:
    """Cluster areas by their mean metric (z-scored); clusters numbered by ascending mean.

    Returns ``area, metric_mean, cluster``; with fewer than k areas a warning and no rows.
    """
    areas = summaries.geo_profile(df, key, metric).select(
        F.col(key).alias("area"), F.col(f"avg_{metric}").alias("metric_mean"))
    areas = areas.persist(StorageLevel.MEMORY_AND_DISK)
    if areas.limit(k).count() < k:
        warnings.warn(f"fewer than {k} areas; nothing to cluster")
        return areas.limit(0).withColumn("cluster", F.lit(None).cast("int"))
    scaled = feature_ops.standardize(areas, ["metric_mean"])
    centres = best_centres(scaled.select("z_metric_mean"), k, restarts, seed)
    return scaled.select("area", "metric_mean", nearest(["z_metric_mean"], centres).alias("cluster"))
