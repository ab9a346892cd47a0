import pytest

from carelens.plans import dashboard
from sql_check import assert_same_rows

CASES = [
    ("filter_claims", dashboard.FILTER_CLAIMS_SQL),
    ("complete_cost_pairs", dashboard.COMPLETE_COST_PAIRS_SQL),
    ("scatter_points", dashboard.SCATTER_POINTS_SQL),
    ("filter_options", dashboard.FILTER_OPTIONS_SQL),
    ("measure_bounds", dashboard.MEASURE_BOUNDS_SQL),
    ("volume_by_definition", dashboard.VOLUME_BY_DEFINITION_SQL),
    ("volume_by_drg_code", dashboard.VOLUME_BY_DRG_CODE_SQL),
    ("volume_by_classification", dashboard.VOLUME_BY_CLASSIFICATION_SQL),
    ("reimbursement_summary", dashboard.REIMBURSEMENT_SUMMARY_SQL),
    ("mean_charges_by_state", dashboard.MEAN_CHARGES_BY_STATE_SQL),
    ("mean_charges_by_region", dashboard.MEAN_CHARGES_BY_REGION_SQL),
    ("rows_per_state", dashboard.ROWS_PER_STATE_SQL),
    ("volume_cost_summary", dashboard.VOLUME_COST_SUMMARY_SQL),
    ("geo_profile", dashboard.GEO_PROFILE_SQL),
    ("trend_by_class", dashboard.TREND_BY_CLASS_SQL),
    ("trend_line", dashboard.TREND_LINE_SQL),
    ("rate_histogram", dashboard.RATE_HISTOGRAM_SQL),
    ("rate_histogram_by_class", dashboard.RATE_HISTOGRAM_BY_CLASS_SQL),
    ("top_providers", dashboard.TOP_PROVIDERS_SQL),
    ("definition_ranking", dashboard.DEFINITION_RANKING_SQL),
    ("reimbursement_summary_by_sort", dashboard.REIMBURSEMENT_SUMMARY_BY_SORT_SQL),
    ("dashboard_refresh_rows", dashboard.DASHBOARD_REFRESH_ROWS_SQL),
    ("refresh_current_dashboard", dashboard.REFRESH_CURRENT_DASHBOARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, sql):
    assert_same_rows(getattr(dashboard, name)(spark, data_dir), data_dir, sql)


def test_dashboard_refresh_agrees_with_each_chart(spark, data_dir):
    from carelens.operators import filters, summaries
    from carelens.operators.filters import FilterSet
    from carelens.sources.tables import charge_records

    view = FilterSet(state=None, discharges=(10, 500))
    classes = ("Heart and Vessels", "Infections")
    out = dashboard.dashboard_refresh(spark, data_dir, view=view, classes=classes).toPandas()
    rows = view.apply(charge_records(spark, data_dir))
    rs = summaries.reimbursement_summary(rows).toPandas()
    got = out[out.chart == "reimbursement"].sort_values("rank")
    assert list(rs.definition) == list(got.key2) and list(rs.classification) == list(got.key)
    tp = summaries.provider_ranking(rows, 10).toPandas()
    g2 = out[out.chart == "providers"].sort_values("rank")
    assert list(tp.label) == list(g2.key) and list(tp.discharges) == list(g2.value.astype(int))
    vol = summaries.volume_by(rows, "definition").toPandas().set_index("label").discharges
    g3 = out[out.chart == "volume"].set_index("key").value
    assert (vol.sort_index() == g3.sort_index().astype(int)).all()
    hist = summaries.rate_histogram(rows).toPandas()
    assert len(hist) == (out.chart == "histogram").sum()
    assert len(filters.scatter_points(rows, classes).toPandas()) == (out.chart == "scatter").sum()
    assert set(out.chart) == {"volume", "reimbursement", "area", "providers", "histogram", "scatter"}


def test_anova_matches_sql_and_closed_form(spark, data_dir):
    from sql_check import duckdb_result

    got = dashboard.anova_charges_by_state(spark, data_dir).first()
    want = duckdb_result(data_dir, dashboard.ANOVA_CHARGES_BY_STATE_SQL).iloc[0]
    assert got.df_between == want.df_between and got.df_within == want.df_within
    assert abs(got.f - want.f) <= 1e-9 * abs(want.f)
    assert 0.0 <= got.p_value <= 1.0 and got.significant == (got.p_value < 0.05)


def test_anova_three_groups_closed_form(spark):
    from carelens.operators.summaries import anova

    # Made-up rows for the test: three groups of charges.
    rows = [("A", 1.0), ("A", 2.0), ("A", 4.0), ("B", 3.0), ("B", 5.0), ("B", 6.0), ("B", 2.5),
            ("C", 9.0), ("C", 7.5), ("C", 8.0)]
    r = anova(spark.createDataFrame(rows, "state string, charges double")).first()
    d2 = r.df_within
    assert r.df_between == 2
    assert abs(r.p_value - (1 + 2 * r.f / d2) ** (-d2 / 2)) < 1e-12


def test_anova_needs_two_groups(spark):
    import pytest
    from carelens.operators.summaries import anova

    with pytest.raises(Exception, match="two groups"):
        anova(spark.createDataFrame([("A", 1.0), ("A", 2.0)], "state string, charges double")).collect()
