import os

import pytest

from carelens.plans import storage
from carelens.sources import snapshots
from carelens.sources.tables import charge_records
from sql_check import assert_same_rows, duckdb_result


def test_publish_round_trip(spark, data_dir, scratch_dir):
    df = charge_records(spark, data_dir)
    out = snapshots.publish_snapshot(df, scratch_dir, "records").first()
    assert out.name == "records" and out.n_cols == 16 and out.n_rows == df.count()
    back = spark.read.parquet(os.path.join(scratch_dir, "records"))
    assert back.schema == df.schema
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    auto = storage.publish_snapshot(spark, data_dir).first()
    assert auto.name.startswith("charge_records_") and len(auto.name) == len("charge_records_20250101_000000")


def test_publish_refuses_empty(spark, data_dir, scratch_dir):
    with pytest.raises(ValueError):
        snapshots.publish_snapshot(charge_records(spark, data_dir).limit(0), scratch_dir, "empty")
    assert not os.path.exists(os.path.join(scratch_dir, "empty"))


def test_list_skips_non_tables(spark, data_dir, scratch_dir):
    snapshots.publish_snapshot(charge_records(spark, data_dir), scratch_dir, "records").collect()
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as fh:
        fh.write("free text, not a table\n")
    rows = {r.name: r for r in storage.list_snapshots(spark, scratch_dir).collect()}
    assert set(rows) == {"records"}
    assert rows["records"].n_cols == 16 and rows["records"].columns[0] == "record_id"


def test_json_round_trip(spark, data_dir):
    assert_same_rows(storage.export_json_records(spark, data_dir), data_dir, storage.EXPORT_JSON_RECORDS_SQL,
                     rel=0.0)


def test_json_keeps_nulls_and_text(spark, scratch_dir):
    # Made-up rows for the test: non-ASCII and long text, a null and a NaN.
    df = spark.createDataFrame([(1, "Zürich – “quoted”, naïve", float("nan"), None), (2, "x" * 5000, 1.5, "b")],
                               "id bigint, t string, v double, n string")
    path = os.path.join(scratch_dir, "j")
    snapshots.write_json_records(df, path)
    lines = [line for f in sorted(os.listdir(path)) if f.endswith(".json")
             for line in open(os.path.join(path, f), encoding="utf-8")]
    assert all('"n":' in line and '"v":' in line for line in lines)
    back = {r.id: r for r in snapshots.read_json_records(spark, path, df.schema).collect()}
    assert back[1].t == "Zürich – “quoted”, naïve" and back[1].v is None and back[2].t == "x" * 5000
