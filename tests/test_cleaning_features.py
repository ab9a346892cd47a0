import math
from fractions import Fraction

import numpy as np
import pytest
from carelens.plans import cleaning, features
from sql_check import assert_same_rows, duckdb_result

CASES = [
    (cleaning, "clip_rate", cleaning.CLIP_RATE_SQL),
    (cleaning, "repair_rates", cleaning.REPAIR_RATES_SQL),
    (cleaning, "lookup_classification", cleaning.LOOKUP_CLASSIFICATION_SQL),
    (cleaning, "upsert_charge_records", cleaning.UPSERT_CHARGE_RECORDS_SQL),
    (features, "impute_median", features.IMPUTE_MEDIAN_SQL),
    (features, "cost_per_discharge", features.COST_PER_DISCHARGE_SQL),
    (features, "one_hot_categories", features.ONE_HOT_CATEGORIES_SQL),
    (features, "standardize_measures", features.STANDARDIZE_MEASURES_SQL),
    (features, "group_volume_label", features.GROUP_VOLUME_LABEL_SQL),
    (features, "prepare_target", features.PREPARE_TARGET_SQL),
    (features, "ordered_split", features.ORDERED_SPLIT_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_dir, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, data_dir), data_dir, sql)


def _discharges(data_dir):
    return duckdb_result(data_dir, "SELECT discharges FROM charge_records WHERE discharges IS NOT NULL")[
        "discharges"].to_numpy()


def _balanced(v):
    v = np.sort(v)
    n = len(v)
    best = None
    for i, p in enumerate((0.3, 0.4, 0.5, 0.6, 0.7)):
        cand = v[int(Fraction(str(p)) * n)]
        high = int((v >= cand).sum())
        low = n - high
        if high * 5 >= n and low * 5 >= n:
            if best is None or abs(high - low) < best[0]:
                best = (abs(high - low), cand, high, low)
    if best is None or best[1] == 0:
        cand = v[n // 2]
        return cand, int((v >= cand).sum()), int((v < cand).sum())
    return best[1], best[2], best[3]


def test_balanced_threshold_brute_force(spark, data_dir):
    got = features.balanced_threshold(spark, data_dir).first()
    assert tuple(got) == _balanced(_discharges(data_dir))


def test_threshold_label_and_distribution(spark, data_dir):
    v = _discharges(data_dir)
    high = (v >= 100).sum()
    adjusted = min(high, len(v) - high) * 100 < 15 * len(v)
    t = _balanced(v)[0] if adjusted else 100
    got = features.threshold_label(spark, data_dir).toPandas()
    assert set(got.threshold) == {t} and set(got.adjusted) == {adjusted}
    lab = got.dropna(subset=["discharges"])
    assert ((lab.discharges >= t).astype(int) == lab.label).all()
    assert got[got.discharges.isna()].label.isna().all()
    dist = features.class_distribution(spark, data_dir).toPandas().set_index("label")
    assert dist.n.sum() == len(v)
    assert math.isclose(dist.pct.sum(), 100.0)
    assert dist.loc[1].n == (v >= t).sum()


def test_splits_are_keyed_and_sized(spark, data_dir):
    r = features.random_split(spark, data_dir).toPandas()
    per_id = r.groupby("record_id").split.nunique()
    assert (per_id == 1).all()
    ids = r.drop_duplicates("record_id")
    share = (ids.split == "test").mean()
    assert abs(share - 0.2) <= 4 / math.sqrt(len(ids))
    f = features.assign_folds(spark, data_dir).toPandas()
    assert (f.groupby("record_id").fold.nunique() == 1).all()
    shares = f.drop_duplicates("record_id").fold.value_counts(normalize=True)
    assert set(shares.index) == {0, 1, 2, 3, 4}
    assert (abs(shares - 0.2) <= 4 / math.sqrt(len(ids))).all()
    again = features.random_split(spark, data_dir)
    again = again.repartition(7).toPandas().sort_values(["record_id", "loaded_at"]).reset_index(drop=True)
    assert (again.split == r.sort_values(["record_id", "loaded_at"]).reset_index(drop=True).split).all()


def test_stratified_split_keeps_proportions(spark, data_dir):
    s = features.stratified_split(spark, data_dir).toPandas()
    for label, g in s.groupby("is_high_volume"):
        if len(g) >= 1000:
            assert abs((g.split == "test").mean() - 0.2) <= 0.005


def test_prepare_features_matches_manual(spark, data_dir):
    got = features.prepare_features(spark, data_dir).toPandas()
    z = features.standardize_measures(spark, data_dir).toPandas()
    assert len(got) == len(z)
    # Measures without missing values give the same z-scores as plain standardisation
    # only where nothing was imputed; compare statistics instead.
    for c in ("z_discharges", "z_charges", "z_payments", "z_rate", "z_cost_per_discharge"):
        assert got[c].notna().all()
        assert abs(got[c].mean()) < 1e-6 and abs(got[c].std(ddof=0) - 1) < 1e-6
    n_active = duckdb_result(data_dir, " + ".join(
        f"SELECT (SELECT count(*) FROM charge_records WHERE {c} IS NOT NULL AND {c} <> (SELECT min({c}) FROM charge_records))"
        for c in ("drg_code",)) )
    total_active = sum(
        duckdb_result(data_dir, f"SELECT count(*) AS n FROM charge_records WHERE {c} IS NOT NULL AND "
                                f"{c} <> (SELECT min({c}) FROM charge_records)")["n"][0]
        for c in ("drg_code", "definition", "classification", "provider", "state", "region"))
    assert got.n_active.sum() == total_active
