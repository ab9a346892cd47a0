"""Upper tail of the F distribution, for analysis-of-variance p-values.

With p and q half the degrees of freedom, the logarithm u of an F value has a smooth density with
a single peak at u = 0.  Both the tail and the whole are integrated over that density, up to where
it has become negligible, so the answer needs no gamma functions, whose differences lose all
digits on tables of a trillion rows.  It runs as a vectorised Pandas UDF on the few result rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)
_PANELS = 24
# Where the density has fallen by exp(-46), what lies beyond is under 1e-19 of what lies before.
_NEGLIGIBLE = 46.0


def _log_density(u, p: float, q: float):
    """Logarithm of the density of u = log F, relative to its peak."""
    small, large, v = (p, q, np.asarray(u)) if p <= q else (q, p, -np.asarray(u))
    share = small / (small + large)
    near = np.log1p(share * np.expm1(np.minimum(v, 30.0)))
    far = np.logaddexp(math.log1p(-share), v + math.log(share))
    return small * v - (small + large) * np.where(v < 30.0, near, far)


def _log_area(start: float, side: int, p: float, q: float) -> float:
    """Logarithm of the area from ``start`` away from the peak, to the right (1) or left (-1)."""
    top, reach = float(_log_density(start, p, q)), 1e-12
    while _log_density(start + side * reach, p, q) > top - _NEGLIGIBLE:
        reach *= 2
    width = reach / _PANELS
    points = (np.arange(_PANELS)[:, None] + (_NODES + 1) / 2) * width
    heights = np.exp(_log_density(start + side * points, p, q) - top)
    return top + math.log(float((heights * _WEIGHTS).sum()) * width / 2)


def f_survival(f: float, d1: float, d2: float) -> float | None:
    """P(F > f) with (d1, d2) degrees of freedom; null for missing or impossible input."""
    if f is None or d1 is None or d2 is None or math.isnan(f) or not (d1 > 0 and d2 > 0):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    p, q = d1 / 2.0, d2 / 2.0
    whole = np.logaddexp(_log_area(0.0, -1, p, q), _log_area(0.0, 1, p, q))
    if f >= 1:
        return math.exp(_log_area(math.log(f), 1, p, q) - whole)
    return -math.expm1(_log_area(math.log(f), -1, p, q) - whole)


@F.pandas_udf(T.DoubleType())
def f_upper_tail(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_survival(a, b, c) for a, b, c in zip(f, d1, d2)], dtype="float64")
