import numpy as np
import pandas as pd
import pytest

from carelens.functions import running
from carelens.functions.quantiles import column_medians, exact_quantiles


@pytest.mark.parametrize("rows_per_range", [running.ROWS_PER_RANGE, 1000])
def test_exact_quantiles_match_numpy(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", rows_per_range)
    rng = np.random.default_rng(1)
    rows = []
    # Group sizes below and above the bracketing threshold, with ties in the large one.
    for g, n in (("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 57), ("f", 50_003), ("g", 120_000)):
        vals = rng.normal(size=n) if g != "g" else rng.integers(0, 50, size=n).astype(float)
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["k", "v"]))
    got = exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], accuracy=1000).toPandas().set_index("k")
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for k, g in pdf.groupby("k"):
        want = np.quantile(g.v.to_numpy(), [0.25, 0.5, 0.75])
        np.testing.assert_allclose(got.loc[k, ["q0", "q1", "q2"]].to_numpy(dtype=float), want, rtol=1e-12)


def test_column_medians_skip_missing(spark):
    df = spark.createDataFrame([(1.0, float("nan"), None), (2.0, None, None), (3.0, 5.0, None), (4.0, 6.0, None)],
                               "a double, b double, c double")
    r = column_medians(df, ["a", "b", "c"]).first()
    assert r.a == 2.5 and r.b == 5.5 and r.c is None
