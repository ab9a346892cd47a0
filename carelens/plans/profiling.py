"""Profiling jobs over the ``charge_records`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import profile
from carelens.schema import MEASURES, PROFILED_MEASURES, VALUE_COUNT_CATEGORIES
from carelens.sources.tables import charge_records

# Rank error of the approximate quantile sketch: 1 / 10000 of the rows, far inside the
# 1% the approximate jobs promise.
APPROX_ACCURACY = 10_000


def _present(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_values(charge_records(spark, data_dir))


def _missing_sql() -> str:
    import_cols = [
        ("record_id", False), ("upload_id", False), ("drg_code", False), ("definition", False),
        ("classification", False), ("provider_id", False), ("provider", False), ("state", False),
        ("region", False), ("discharges", False), ("charges", True), ("payments", True),
        ("rate", True), ("avg_stay_days", True), ("reported_at", False), ("loaded_at", False)]
    parts = []
    for c, floating in import_cols:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if floating else "")
        parts.append(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {cond}) AS m, count(*) AS n "
                     "FROM charge_records")
    return ("SELECT \"column\", CAST(m AS BIGINT) AS missing_count, "
            "CASE WHEN n = 0 THEN 0.0 ELSE round_even(100.0 * m / n, 2) END AS missing_pct FROM ("
            + " UNION ALL ".join(parts) + ")")


MISSING_VALUES_SQL = _missing_sql()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(charge_records(spark, data_dir), PROFILED_MEASURES)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(charge_records(spark, data_dir), PROFILED_MEASURES, accuracy=APPROX_ACCURACY)


def _box_sql(values: str, keys: str) -> str:
    return f"""
WITH v AS ({values}),
q AS (SELECT {keys}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY {keys}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.{keys}, q1, median, q3,
       min(CASE WHEN value >= lo AND value <= hi THEN value END) AS whisker_lo,
       max(CASE WHEN value >= lo AND value <= hi THEN value END) AS whisker_hi,
       CAST(count(*) FILTER (WHERE value < lo OR value > hi) AS BIGINT) AS n_outliers
FROM f JOIN v ON f.{keys} = v.{keys}
GROUP BY f.{keys}, q1, median, q3
"""


BOX_STATS_SQL = _box_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({_present(c)} AS DOUBLE) AS value FROM charge_records "
    f"WHERE {c} IS NOT NULL AND NOT isnan({c})" for c in PROFILED_MEASURES), '"column"')


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.grouped_box_stats(charge_records(spark, data_dir), "classification", "charges")


GROUPED_BOX_STATS_SQL = _box_sql(
    "SELECT classification, charges AS value FROM charge_records "
    "WHERE classification IS NOT NULL AND charges IS NOT NULL AND NOT isnan(charges)", "classification")


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_histograms(charge_records(spark, data_dir), MEASURES)


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.log_histograms(charge_records(spark, data_dir), MEASURES)


def _hist_sql(value_of) -> str:
    values = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {value_of(c)} AS value FROM charge_records "
        f"WHERE {c} IS NOT NULL AND NOT isnan({c})" + (f" AND {c} > -1" if value_of(c) != f"CAST({c} AS DOUBLE)" else "")
        for c in MEASURES)
    return f"""
WITH v AS ({values}),
s AS (SELECT "column", count(*) AS n, min(value) AS mn, max(value) AS mx FROM v GROUP BY "column"),
k AS (SELECT *, CASE WHEN mx = mn THEN 1 ELSE CAST(ceil(log2(n)) AS INTEGER) + 1 END AS k FROM s),
w AS (SELECT *, (mx - mn) / k AS w FROM k),
c AS (SELECT v."column", CAST(CASE WHEN w > 0 THEN least(k - 1, floor((value - mn) / w)) ELSE 0 END AS INTEGER) AS bin,
             count(*) AS n
      FROM v JOIN w ON v."column" = w."column" GROUP BY ALL),
g AS (SELECT "column", mn, w, CAST(b AS INTEGER) AS bin FROM w, range(0, 100000) t(b) WHERE b < k)
SELECT g."column", g.bin, mn + g.bin * w AS lo, mn + (g.bin + 1) * w AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
"""


COLUMN_HISTOGRAMS_SQL = _hist_sql(lambda c: f"CAST({c} AS DOUBLE)")
LOG_HISTOGRAMS_SQL = _hist_sql(lambda c: f"ln(1.0 + {c})")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.density_curves(charge_records(spark, data_dir), MEASURES)


def grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.grouped_density(charge_records(spark, data_dir), "state", "charges")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(charge_records(spark, data_dir), PROFILED_MEASURES)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(charge_records(spark, data_dir), VALUE_COUNT_CATEGORIES)


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS category, count(*) AS n FROM charge_records "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in VALUE_COUNT_CATEGORIES)


def crosstab_class_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.crosstab(charge_records(spark, data_dir), "classification", "state")


CROSSTAB_CLASS_STATE_SQL = """
WITH c AS (SELECT DISTINCT classification FROM charge_records WHERE classification IS NOT NULL),
s AS (SELECT DISTINCT state FROM charge_records WHERE state IS NOT NULL),
n AS (SELECT classification, state, count(*) AS n FROM charge_records
      WHERE classification IS NOT NULL AND state IS NOT NULL GROUP BY ALL)
SELECT c.classification AS row_value, s.state AS col_value, CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM c CROSS JOIN s LEFT JOIN n ON n.classification = c.classification AND n.state = s.state
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_shares(charge_records(spark, data_dir), "state", "classification")


CATEGORY_SHARES_SQL = """
WITH c AS (SELECT DISTINCT classification FROM charge_records WHERE classification IS NOT NULL),
s AS (SELECT DISTINCT state FROM charge_records WHERE state IS NOT NULL),
n AS (SELECT classification, state, count(*) AS n FROM charge_records
      WHERE classification IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
t AS (SELECT state, count(*) AS total FROM charge_records
      WHERE classification IS NOT NULL AND state IS NOT NULL GROUP BY state)
SELECT s.state, c.classification,
       CASE WHEN coalesce(t.total, 0) > 0 THEN coalesce(n.n, 0) / t.total ELSE 0.0 END AS share
FROM s CROSS JOIN c LEFT JOIN n ON n.classification = c.classification AND n.state = s.state
LEFT JOIN t ON t.state = s.state
"""


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile as one long-form table: section, column, key, key2, stat, value.

    ``stat`` names a statistic of the section's own query; keys that a section lacks are empty.
    """
    df = charge_records(spark, data_dir)

    def rows(section: str, frame: DataFrame, stats, column="column", key=None, key2=None) -> DataFrame:
        texts = [(F.col(c).cast("string") if c else F.lit("")).alias(name)
                 for name, c in (("column", column), ("key", key), ("key2", key2))]
        found = F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in stats]))
        return frame.select(F.lit(section).alias("section"), *texts, found.alias("_s")).select(
            "section", "column", "key", "key2", "_s.*")

    crosstab = profile.crosstab(df, "classification", "state").withColumn("column", F.lit("classification"))
    shares = profile.category_shares(df, "state", "classification").withColumn("column", F.lit("classification"))
    parts = [
        rows("missing", profile.missing_values(df), ["missing_count", "missing_pct"]),
        rows("box", profile.box_stats(df, PROFILED_MEASURES), ["q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]),
        rows("histogram", profile.column_histograms(df, MEASURES), ["lo", "hi", "n"], key="bin"),
        rows("correlation", profile.correlation_matrix(df, PROFILED_MEASURES), ["corr"], column="x", key="y"),
        rows("count", profile.value_counts(df, VALUE_COUNT_CATEGORIES), ["n"], key="category"),
        rows("crosstab", crosstab, ["n"], key="row_value", key2="col_value"),
        rows("share", shares, ["share"], key="classification", key2="state"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
