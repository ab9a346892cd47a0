import numpy as np
import pandas as pd

from carelens.functions.running import running_totals


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(3)
    frames = []
    for g, n in (("a", 1), ("b", 7), ("c", 5000)):
        s = rng.permutation(n).astype(float) / 7.0
        frames.append(pd.DataFrame({"g": g, "s": s, "x": rng.integers(0, 5, n), "y": rng.integers(0, 3, n)}))
    pdf = pd.concat(frames, ignore_index=True)
    got = running_totals(spark.createDataFrame(pdf), ["g"], "s", ["x", "y"], rows_per_range=300).toPandas()
    want = pdf.sort_values(["g", "s"]).copy()
    want["x_cum"] = want.groupby("g").x.cumsum()
    want["y_cum"] = want.groupby("g").y.cumsum()
    merged = got.merge(want, on=["g", "s"], suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged.x_cum == merged.x_cum_want).all() and (merged.y_cum == merged.y_cum_want).all()
