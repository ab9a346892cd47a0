import math

import numpy as np
import pandas as pd
import pytest

from carelens.plans import profiling
from sql_check import assert_same_rows, duckdb_result

CASES = [
    ("missing_values", profiling.MISSING_VALUES_SQL),
    ("box_stats", profiling.BOX_STATS_SQL),
    ("grouped_box_stats", profiling.GROUPED_BOX_STATS_SQL),
    ("column_histograms", profiling.COLUMN_HISTOGRAMS_SQL),
    ("log_histograms", profiling.LOG_HISTOGRAMS_SQL),
    ("value_counts", profiling.VALUE_COUNTS_SQL),
    ("crosstab_class_state", profiling.CROSSTAB_CLASS_STATE_SQL),
    ("category_shares", profiling.CATEGORY_SHARES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, sql):
    assert_same_rows(getattr(profiling, name)(spark, data_dir), data_dir, sql)


def _values(data_dir, col, where=""):
    sql = f"SELECT {col} AS v FROM charge_records WHERE {col} IS NOT NULL AND NOT isnan({col}) {where}"
    return duckdb_result(data_dir, sql)["v"].to_numpy(dtype=float)


def test_approx_box_stats_ranks_within_one_percent(spark, data_dir):
    got = profiling.approx_box_stats(spark, data_dir).toPandas().set_index("column")
    for col in ("discharges", "charges", "payments", "rate", "avg_stay_days"):
        v = np.sort(_values(data_dir, col))
        n = len(v)
        row = got.loc[col]
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo = np.searchsorted(v, row[name], "left")
            hi = np.searchsorted(v, row[name], "right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (col, name)
        iqr = row.q3 - row.q1
        flo, fhi = row.q1 - 1.5 * iqr, row.q3 + 1.5 * iqr
        inside = v[(v >= flo) & (v <= fhi)]
        assert row.whisker_lo == inside.min() and row.whisker_hi == inside.max()
        assert row.n_outliers == n - len(inside)


def _kde(v, points=100):
    n = len(v)
    sd = v.std(ddof=1)
    q1, q3 = np.quantile(v, [0.25, 0.75])
    iqr = q3 - q1
    spread = min(sd, iqr / 1.34) if iqr > 0 else sd
    h = 0.9 * spread * n ** -0.2
    xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, points)
    dens = np.array([np.exp(-0.5 * ((x - v) / h) ** 2).sum() for x in xs]) / (n * h * math.sqrt(2 * math.pi))
    return xs, dens


def test_density_curves_against_brute_force(spark, data_dir):
    got = profiling.density_curves(spark, data_dir).toPandas()
    for col in ("discharges", "charges", "payments", "rate"):
        xs, dens = _kde(_values(data_dir, col))
        g = got[got.column == col].sort_values("i")
        assert len(g) == 100
        np.testing.assert_allclose(g.x.to_numpy(), xs, rtol=1e-9)
        assert np.abs(g.density.to_numpy() - dens).max() <= 0.01 * dens.max()


def test_grouped_density_against_brute_force(spark, data_dir):
    got = profiling.grouped_density(spark, data_dir).toPandas()
    raw = duckdb_result(data_dir, "SELECT state, charges FROM charge_records WHERE state IS NOT NULL "
                                  "AND charges IS NOT NULL AND NOT isnan(charges)")
    states = [s for s, g in raw.groupby("state") if g.charges.nunique() >= 2]
    assert sorted(got.state.unique()) == sorted(states)
    for s in states[:8]:
        xs, dens = _kde(raw[raw.state == s].charges.to_numpy(dtype=float))
        g = got[got.state == s].sort_values("i")
        np.testing.assert_allclose(g.x.to_numpy(), xs, rtol=1e-9)
        assert np.abs(g.density.to_numpy() - dens).max() <= 0.01 * dens.max()


def test_correlation_matrix_against_pandas(spark, data_dir):
    got = profiling.correlation_matrix(spark, data_dir).toPandas()
    cols = ["discharges", "charges", "payments", "rate", "avg_stay_days"]
    raw = duckdb_result(data_dir, "SELECT " + ", ".join(
        f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS {c}" for c in cols)
        + " FROM charge_records")
    kept = [c for c in cols if raw[c].nunique() >= 2]
    assert len(got) == len(kept) ** 2
    want = raw[kept].corr(min_periods=2).fillna(0.0)
    for r in got.itertuples():
        expect = 1.0 if r.x == r.y else want.loc[r.x, r.y]
        assert math.isclose(r.corr, expect, rel_tol=1e-7, abs_tol=1e-9), (r.x, r.y)


def test_profile_report_agrees_with_each_query(spark, tiny_dir):
    out = profiling.profile_report(spark, tiny_dir).toPandas()
    sections = {
        "missing": (profiling.MISSING_VALUES_SQL, "column", None, None, ["missing_count", "missing_pct"]),
        "box": (profiling.BOX_STATS_SQL, "column", None, None, ["q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]),
        "histogram": (profiling.COLUMN_HISTOGRAMS_SQL, "column", "bin", None, ["lo", "hi", "n"]),
        "count": (profiling.VALUE_COUNTS_SQL, "column", "category", None, ["n"]),
        "crosstab": (profiling.CROSSTAB_CLASS_STATE_SQL, None, "row_value", "col_value", ["n"]),
        "share": (profiling.CATEGORY_SHARES_SQL, None, "classification", "state", ["share"]),
    }
    assert set(out.section) == {*sections, "correlation"}
    assert not out.duplicated(["section", "column", "key", "key2", "stat"]).any()
    for section, (sql, column, key, key2, stats) in sections.items():
        got = out[out.section == section].set_index(["column", "key", "key2", "stat"]).value
        want = duckdb_result(tiny_dir, sql)
        assert len(got) == len(want) * len(stats)
        for row in want.to_dict("records"):
            at = (row[column] if column else "classification", str(row[key]) if key else "", row[key2] if key2 else "")
            for stat in stats:
                assert got[(*at, stat)] == pytest.approx(row[stat], rel=1e-7, nan_ok=True)
