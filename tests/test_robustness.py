"""Ties at a split boundary, damaged uploads, and jobs that run again after their table has grown."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from carelens.functions.quantiles import exact_quantiles
from carelens.models import store
from carelens.operators import profile, splits
from carelens.plans import modeling


def test_ordered_split_with_two_large_ties(spark, monkeypatch):
    monkeypatch.setattr(splits, "MAX_RANKED_BRACKET", 10)
    for low, share in ((700, 0.7), (650, 0.7), (750, 0.7), (10, 0.05), (0, 0.7)):
        rows = spark.range(1000).select(F.col("id").alias("record_id"), F.when(F.col("id") < low, 1).otherwise(2).cast("timestamp").alias("loaded_at"))
        marked = splits.ordered_split(rows, train=share).where("split = 'train'").agg(F.count("*"), F.max("record_id")).first()
        assert tuple(marked) == (int(1000 * share), int(1000 * share) - 1)


def test_quantiles_need_no_cartesian_product(spark):
    rows = spark.range(2000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"))
    for keys in ([], ["g"]):
        plan = exact_quantiles(rows, keys, "v", [0.5])._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan


def test_jobs_follow_a_growing_table(spark, tiny_dir, scratch_dir):
    table = spark.read.parquet(os.path.join(tiny_dir, "charge_records.parquet"))
    path = os.path.join(scratch_dir, "charge_records.parquet")
    for times in (1, 2):
        table.write.mode("append").parquet(path)
        assert modeling.cluster_rows(spark, scratch_dir).count() == times * table.count()
        assert modeling.cluster_profile(spark, scratch_dir).agg(F.sum("n")).first()[0] == times * table.count()


def test_newest_save_is_current(spark, scratch_dir):
    for text in ("first", "second"):
        store.publish(spark, scratch_dir, "note", lambda folder: store.write_json(spark, os.path.join(folder, "note.json"), text))
    assert store.read_json(spark, os.path.join(store.find(spark, scratch_dir, "note"), "note.json")) == "second"
    assert store.find(spark, scratch_dir, "other") is None


@pytest.fixture()
def no_own_broadcasts(spark):
    """Tables too large for Spark to broadcast by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffled_joins(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def test_rows_of_one_class_do_not_meet_in_one_task(spark, no_own_broadcasts):
    rows = spark.range(2000).selectExpr("id as record_id", "if(id % 9 = 0, null, id % 2) as label")
    split = splits.stratified_split(rows, "record_id", "label")
    assert _shuffled_joins(split) == 0
    found = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert sum(found.values()) == 2000 and len(found) == 5 and found[None, "train"] == 223


def test_values_of_one_column_do_not_meet_in_one_task(spark, no_own_broadcasts):
    values = spark.range(2000).selectExpr("id % 2 as key", "cast(id % 97 as double) as value")
    # The density at each point is joined to the points, a table of fixed size.
    density = profile.kernel_density(values, ["key"])
    assert _shuffled_joins(density) <= 1 and density.count() == 200
