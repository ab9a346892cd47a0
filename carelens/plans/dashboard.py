"""Dashboard jobs over the ``charge_records`` table of a data folder.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The ``*_SQL`` constants
state the same result in portable SQL over a view named ``charge_records``; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import no_nan, rank_small, round9
from carelens.operators import filters, summaries
from carelens.operators.cleaning import latest_versions, repair_ratio
from carelens.operators.filters import FilterSet
from carelens.session import cut_lineage, run_folder
from carelens.sources import versioned
from carelens.sources.tables import charge_records

# The filter set of the sample dashboard view: pneumonia rows with 20 to 200 discharges and
# a rate of at least 0.25.
PNEUMONIA_VIEW = FilterSet(definition="PNEUMONIA", discharges=(20, 200), rate=(0.25, None))
# The same ranges for all definitions.
MEDIUM_VOLUME_VIEW = FilterSet(discharges=(20, 200), rate=(0.25, None))
SCATTER_CLASSES = ("Heart and Vessels", "Infections")


def filter_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return PNEUMONIA_VIEW.apply(charge_records(spark, data_dir))


FILTER_CLAIMS_SQL = """
SELECT * FROM charge_records
WHERE definition = 'PNEUMONIA' AND discharges >= 20 AND discharges <= 200
  AND rate >= 0.25 AND NOT isnan(rate)
"""


def complete_cost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.complete_cases(charge_records(spark, data_dir), ["charges", "payments"])


COMPLETE_COST_PAIRS_SQL = """
SELECT charges, payments FROM charge_records
WHERE charges IS NOT NULL AND NOT isnan(charges) AND payments IS NOT NULL AND NOT isnan(payments)
"""


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.scatter_points(charge_records(spark, data_dir), SCATTER_CLASSES)


SCATTER_POINTS_SQL = """
SELECT classification AS series, charges, payments, provider FROM charge_records
WHERE classification IN ('Heart and Vessels', 'Infections')
  AND charges IS NOT NULL AND NOT isnan(charges) AND payments IS NOT NULL AND NOT isnan(payments)
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.filter_options(charge_records(spark, data_dir))


FILTER_OPTIONS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS \"column\", {c} AS value FROM charge_records WHERE {c} IS NOT NULL"
    for c in ("classification", "definition", "drg_code", "state", "region"))


def measure_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.measure_bounds(charge_records(spark, data_dir))


MEASURE_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(min(CASE WHEN NOT isnan({c}) THEN {c} END) AS DOUBLE) AS lo, "
    f"CAST(max(CASE WHEN NOT isnan({c}) THEN {c} END) AS DOUBLE) AS hi FROM charge_records"
    for c in ("rate", "charges", "discharges"))


def volume_by_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.volume_by(charge_records(spark, data_dir), "definition")


def volume_by_drg_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.volume_by(charge_records(spark, data_dir), "drg_code")


def volume_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.volume_by(charge_records(spark, data_dir), "classification")


def _volume_sql(key: str) -> str:
    return (f"SELECT {key} AS label, CAST(coalesce(sum(discharges), 0) AS BIGINT) AS discharges "
            f"FROM charge_records WHERE {key} IS NOT NULL GROUP BY {key}")


VOLUME_BY_DEFINITION_SQL = _volume_sql("definition")
VOLUME_BY_DRG_CODE_SQL = _volume_sql("drg_code")
VOLUME_BY_CLASSIFICATION_SQL = _volume_sql("classification")


def reimbursement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.reimbursement_summary(charge_records(spark, data_dir), sort="rate")


REIMBURSEMENT_SUMMARY_SQL = """
WITH g AS (
  SELECT classification, definition,
         avg(CASE WHEN NOT isnan(rate) THEN rate END) AS avg_rate,
         avg(CASE WHEN NOT isnan(charges) THEN charges END) AS avg_charges,
         avg(CASE WHEN NOT isnan(payments) THEN payments END) AS avg_payments
  FROM charge_records WHERE classification IS NOT NULL AND definition IS NOT NULL
  GROUP BY classification, definition)
SELECT CAST(row_number() OVER (ORDER BY round(avg_rate, 9) DESC NULLS LAST, definition, classification) AS INTEGER) AS rank,
       classification, definition, avg_rate, avg_charges, avg_payments, avg_charges - avg_payments AS gap
FROM g
"""


def mean_charges_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.mean_by(charge_records(spark, data_dir), "state", "charges")


def mean_charges_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.mean_by(charge_records(spark, data_dir), "region", "charges")


def _mean_sql(key: str) -> str:
    return (f"SELECT {key} AS label, avg(CASE WHEN NOT isnan(charges) THEN charges END) AS mean "
            f"FROM charge_records WHERE {key} IS NOT NULL GROUP BY {key}")


MEAN_CHARGES_BY_STATE_SQL = _mean_sql("state")
MEAN_CHARGES_BY_REGION_SQL = _mean_sql("region")


def rows_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.rows_per_key(charge_records(spark, data_dir), "state")


ROWS_PER_STATE_SQL = """
SELECT state, count(*) AS n FROM charge_records WHERE state IS NOT NULL GROUP BY state
"""


def volume_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.volume_cost_summary(charge_records(spark, data_dir))


VOLUME_COST_SUMMARY_SQL = """
SELECT * FROM (
  SELECT definition, avg(CASE WHEN NOT isnan(charges) THEN charges END) AS avg_charges,
         CAST(coalesce(sum(discharges), 0) AS BIGINT) AS discharges,
         avg(CASE WHEN NOT isnan(rate) THEN rate END) AS avg_rate
  FROM charge_records WHERE definition IS NOT NULL GROUP BY definition)
WHERE avg_charges IS NOT NULL AND avg_rate IS NOT NULL
"""


def geo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.geo_profile(charge_records(spark, data_dir), "state", "charges")


GEO_PROFILE_SQL = """
SELECT state, avg(CAST(discharges AS DOUBLE)) AS avg_discharges,
       avg(CASE WHEN NOT isnan(charges) THEN charges END) AS avg_charges,
       avg(CASE WHEN NOT isnan(payments) THEN payments END) AS avg_payments,
       avg(CASE WHEN NOT isnan(rate) THEN rate END) AS avg_rate
FROM charge_records
WHERE state IS NOT NULL AND charges IS NOT NULL AND NOT isnan(charges)
GROUP BY state
"""


def trend_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.trend_by_group(charge_records(spark, data_dir), "classification")


TREND_BY_CLASS_SQL = """
WITH f AS (
  SELECT classification, count(*) AS n,
         CASE WHEN max(charges) = min(charges) THEN 0.0 ELSE regr_slope(payments, charges) END AS slope,
         CASE WHEN max(charges) = min(charges) THEN avg(payments)
              ELSE regr_intercept(payments, charges) END AS intercept,
         min(charges) AS x0, max(charges) AS x1
  FROM charge_records
  WHERE classification IS NOT NULL AND charges IS NOT NULL AND NOT isnan(charges)
    AND payments IS NOT NULL AND NOT isnan(payments)
  GROUP BY classification)
SELECT classification, slope, intercept, x0, intercept + slope * x0 AS y0, x1, intercept + slope * x1 AS y1
FROM f WHERE n >= 2
"""


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.trend_line(charge_records(spark, data_dir))


TREND_LINE_SQL = """
WITH f AS (
  SELECT count(*) AS n,
         CASE WHEN max(charges) = min(charges) THEN 0.0 ELSE regr_slope(payments, charges) END AS slope,
         CASE WHEN max(charges) = min(charges) THEN avg(payments)
              ELSE regr_intercept(payments, charges) END AS intercept,
         min(charges) AS x0, max(charges) AS x1
  FROM charge_records
  WHERE charges IS NOT NULL AND NOT isnan(charges) AND payments IS NOT NULL AND NOT isnan(payments))
SELECT CAST(i AS INTEGER) AS i, x0 + i * (x1 - x0) / 99.0 AS x,
       intercept + slope * (x0 + i * (x1 - x0) / 99.0) AS y
FROM f, range(0, 100) t(i) WHERE n >= 2
"""


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.rate_histogram(charge_records(spark, data_dir))


def rate_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.rate_histogram(charge_records(spark, data_dir), by="classification")


def _histogram_sql(segment: str, extra: str) -> str:
    return f"""
SELECT segment, bin, bin * 0.1::DOUBLE AS lo, bin * 0.1::DOUBLE + 0.1::DOUBLE AS hi, count(*) AS n FROM (
  SELECT {segment} AS segment, CAST(floor(round(rate / 0.1::DOUBLE, 9)) AS BIGINT) AS bin
  FROM charge_records WHERE rate IS NOT NULL AND NOT isnan(rate) {extra})
GROUP BY segment, bin
"""


RATE_HISTOGRAM_SQL = _histogram_sql("'All'", "")
RATE_HISTOGRAM_BY_CLASS_SQL = _histogram_sql("classification", "AND classification IS NOT NULL")


def anova_charges_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.anova(charge_records(spark, data_dir), "state", "charges")


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.provider_ranking(charge_records(spark, data_dir), n=10)


TOP_PROVIDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY discharges DESC, label) AS INTEGER) AS rank, label, discharges
FROM (SELECT provider AS label, CAST(coalesce(sum(discharges), 0) AS BIGINT) AS discharges
      FROM charge_records WHERE provider IS NOT NULL GROUP BY provider)
ORDER BY discharges DESC, label LIMIT 10
"""


def definition_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.definition_ranking(charge_records(spark, data_dir), sort="highest")


DEFINITION_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY round(value, 9) DESC NULLS LAST, label) AS INTEGER) AS rank, label, value
FROM (SELECT definition AS label, avg(CASE WHEN NOT isnan(rate) THEN rate END) AS value
      FROM charge_records WHERE definition IS NOT NULL GROUP BY definition)
"""


def chart_rows(rows: DataFrame, classes=(), top_n: int = 10) -> DataFrame:
    """The six dashboard charts over ``rows``, as one long-form table.

    The five aggregated charts share a single scan and a single aggregation: one
    grouping-sets aggregate (an Expand feeding one partial/final HashAggregate) computes
    discharges per definition, means per class and definition, mean charges per state,
    discharges per provider and rate-bin counts together, and one projection labels each
    result row with its chart.  These few rows are written once; the provider chart is a
    distributed top-k over them.  The scatter points are row-level and are the only second
    read of the source.

    Columns: chart, key, key2, value (discharges, mean rate, mean charges or count),
    avg_charges, avg_payments, gap, rank (reimbursement and provider charts), charges,
    payments (scatter points).
    """
    rate = no_nan("rate")
    prepared = rows.select(
        "definition", "classification", "state", "provider",
        F.when(rate.isNotNull(), F.floor(F.round(rate / F.lit(0.1), 9)).cast("bigint")).alias("rate_bin"),
        "discharges", rate.alias("rate"), no_nan("charges").alias("charges"),
        no_nan("payments").alias("payments"))
    grouped = prepared.groupingSets(
        [["definition"], ["classification", "definition"], ["state"], ["provider"], ["rate_bin"]],
        "definition", "classification", "state", "provider", "rate_bin",
    ).agg(F.grouping_id().alias("gid"),
          summaries.total_discharges().alias("discharges"),
          F.avg("rate").alias("avg_rate"), F.avg("charges").alias("avg_charges"),
          F.avg("payments").alias("avg_payments"), F.count(F.lit(1)).alias("n"))
    # grouping_id bits follow the grouping column order: definition, classification,
    # state, provider, rate_bin (a set bit means "not grouped").
    gid = F.col("gid")
    is_volume, is_summary = gid == 0b01111, gid == 0b00111
    is_state, is_provider, is_bins = gid == 0b11011, gid == 0b11101, gid == 0b11110
    chart = (F.when(is_volume, "volume").when(is_summary, "reimbursement").when(is_state, "area")
             .when(is_provider, "providers").when(is_bins, "histogram"))
    key = (F.when(is_volume, F.col("definition")).when(is_summary & F.col("definition").isNotNull(), F.col("classification"))
           .when(is_state, F.col("state")).when(is_provider, F.col("provider"))
           .when(is_bins & F.col("rate_bin").isNotNull(), F.lit("All")))
    key2 = (F.when(is_summary, F.col("definition"))
            .when(is_bins, F.col("rate_bin").cast("string")))
    value = (F.when(is_volume | is_provider, F.col("discharges").cast("double"))
             .when(is_summary, F.col("avg_rate")).when(is_state, F.col("avg_charges"))
             .when(is_bins, F.col("n").cast("double")))
    labelled = cut_lineage(grouped.select(
        chart.alias("chart"), key.alias("key"), key2.alias("key2"), value.alias("value"),
        F.when(is_summary, F.col("avg_charges")).alias("avg_charges"),
        F.when(is_summary, F.col("avg_payments")).alias("avg_payments"),
        F.when(is_summary, F.col("avg_charges") - F.col("avg_payments")).alias("gap")).where(F.col("key").isNotNull()))
    summary = rank_small(labelled.where("chart = 'reimbursement'"),
                         [F.desc_nulls_last(round9("value")), F.asc("key2"), F.asc("key")])
    largest = [F.desc("value"), F.asc("key")]
    providers = rank_small(labelled.where("chart = 'providers'").orderBy(*largest).limit(top_n), largest)
    scatter = filters.scatter_points(rows, classes).select(
        F.lit("scatter").alias("chart"), F.col("series").alias("key"), F.col("provider").alias("key2"),
        "charges", "payments")
    out = labelled.where(~F.col("chart").isin("reimbursement", "providers"))
    for part in (summary, providers, scatter):
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select("chart", "key", "key2", "value", "avg_charges", "avg_payments", "gap", "rank",
                      "charges", "payments")


def _charts_sql(rows: str) -> str:
    means = ", ".join(f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS {c}" for c in ("rate", "charges", "payments"))
    blank = "CAST(NULL AS DOUBLE) AS {}"
    rest = ", ".join(blank.format(c) for c in ("avg_charges", "avg_payments", "gap"))
    points = ", ".join(blank.format(c) for c in ("charges", "payments"))
    return f"""
WITH r AS ({rows}),
s AS (SELECT classification, definition, {means} FROM r
      WHERE classification IS NOT NULL AND definition IS NOT NULL GROUP BY classification, definition),
p AS (SELECT provider, coalesce(sum(discharges), 0) AS total FROM r WHERE provider IS NOT NULL GROUP BY provider)
SELECT 'volume' AS chart, definition AS key, CAST(NULL AS VARCHAR) AS key2,
       CAST(coalesce(sum(discharges), 0) AS DOUBLE) AS value, {rest}, CAST(NULL AS INTEGER) AS rank, {points}
FROM r WHERE definition IS NOT NULL GROUP BY definition
UNION ALL
SELECT 'reimbursement', classification, definition, rate, charges, payments, charges - payments,
       row_number() OVER (ORDER BY round(rate, 9) DESC NULLS LAST, definition, classification), NULL, NULL FROM s
UNION ALL
SELECT 'area', state, NULL, avg(CASE WHEN NOT isnan(charges) THEN charges END), NULL, NULL, NULL, NULL, NULL, NULL
FROM r WHERE state IS NOT NULL GROUP BY state
UNION ALL
SELECT 'scatter', 'All', provider, NULL, NULL, NULL, NULL, NULL, charges, payments FROM r
WHERE charges IS NOT NULL AND NOT isnan(charges) AND payments IS NOT NULL AND NOT isnan(payments)
UNION ALL
SELECT 'providers', provider, NULL, total, NULL, NULL, NULL, n, NULL, NULL
FROM (SELECT *, row_number() OVER (ORDER BY total DESC, provider) AS n FROM p) WHERE n <= 10
UNION ALL
SELECT 'histogram', 'All', CAST(bin AS VARCHAR), count(*), NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT CAST(floor(round(rate / 0.1::DOUBLE, 9)) AS BIGINT) AS bin FROM r WHERE rate IS NOT NULL AND NOT isnan(rate))
GROUP BY bin
"""


def dashboard_refresh(spark: SparkSession, data_dir: str, view: FilterSet = PNEUMONIA_VIEW,
                      classes=SCATTER_CLASSES, top_n: int = 10) -> DataFrame:
    """The six dashboard charts for one filter set."""
    return chart_rows(view.apply(charge_records(spark, data_dir)), classes, top_n)


def dashboard_refresh_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six dashboard charts over all definitions of medium volume, every class in one scatter."""
    return dashboard_refresh(spark, data_dir, MEDIUM_VOLUME_VIEW, classes=())


DASHBOARD_REFRESH_ROWS_SQL = _charts_sql("""
SELECT * FROM charge_records WHERE discharges >= 20 AND discharges <= 200 AND rate >= 0.25 AND NOT isnan(rate)""")


def refresh_current_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six dashboard charts over the current version of every record, with repaired rates.

    Corrected records count once.  The current table is written first and the charts read it.
    """
    repaired = repair_ratio(charge_records(spark, data_dir)).drop("rate_derived")
    root = run_folder(spark, "current-repaired-charges")
    versioned.commit_version(spark, root, 0, latest_versions(repaired))
    return chart_rows(versioned.read_latest(spark, root))


REFRESH_CURRENT_DASHBOARD_SQL = _charts_sql("""
SELECT * REPLACE (CASE WHEN NOT derive THEN rate WHEN charges <> 0 AND NOT isnan(charges) AND NOT isnan(payments)
                       THEN payments / charges END AS rate)
FROM (SELECT *, bool_or(rate IS NULL OR isnan(rate)) OVER (PARTITION BY upload_id) AS derive FROM charge_records)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1""")


def reimbursement_summary_by_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.means_by_sort(charge_records(spark, data_dir))


REIMBURSEMENT_SUMMARY_BY_SORT_SQL = """
WITH r AS (SELECT classification, definition, CASE WHEN NOT isnan(rate) THEN rate END AS rate,
                  CASE WHEN NOT isnan(charges) THEN charges END AS charges,
                  CASE WHEN NOT isnan(payments) THEN payments END AS payments
           FROM charge_records WHERE definition IS NOT NULL),
g AS (SELECT 'summary' AS report, classification, definition, avg(rate) AS r, avg(charges) AS c, avg(payments) AS p
      FROM r WHERE classification IS NOT NULL GROUP BY classification, definition
      UNION ALL SELECT 'ranking', NULL, definition, avg(rate), avg(charges), avg(payments) FROM r GROUP BY definition),
v AS (SELECT *, 'charges' AS sort, c AS value FROM g UNION ALL SELECT *, 'payments', p FROM g
      UNION ALL SELECT *, 'gap', c - p FROM g UNION ALL SELECT *, 'alpha', r FROM g)
SELECT report, sort, CAST(row_number() OVER (
         PARTITION BY report, sort ORDER BY CASE WHEN sort <> 'alpha' THEN round(value, 6) END DESC NULLS LAST,
         definition, classification) AS INTEGER) AS rank, classification, definition, value
FROM v
"""


ANOVA_CHARGES_BY_STATE_SQL = """
WITH r AS (SELECT state, charges FROM charge_records
           WHERE state IS NOT NULL AND charges IS NOT NULL AND NOT isnan(charges)),
g AS (SELECT state, count(*) AS n, avg(charges) AS m, var_pop(charges) * count(*) AS ss FROM r GROUP BY state),
t AS (SELECT count(*) AS k, sum(n) AS big_n, sum(n * m) / sum(n) AS grand, sum(ss) AS within FROM g),
b AS (SELECT sum(g.n * (g.m - t.grand) * (g.m - t.grand)) AS between FROM g, t)
SELECT CASE WHEN within > 0 AND big_n - k > 0 THEN (between / (k - 1)) / (within / (big_n - k)) END AS f,
       CAST(k - 1 AS BIGINT) AS df_between, CAST(big_n - k AS BIGINT) AS df_within
FROM t, b
"""
