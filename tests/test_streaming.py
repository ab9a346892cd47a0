"""Streaming jobs: the result after draining the source equals the batch job, across
batch boundaries, stops and restarts, and replayed batches."""

import os

from pyspark.sql import functions as F

from carelens.operators import summaries
from carelens.plans import cleaning as cleaning_jobs
from carelens.plans import modeling
from carelens.sources import versioned
from carelens.sources.tables import charge_records
from carelens.streaming import jobs


def _land(df, folder, files, key):
    """Write rows as ``files`` separate Parquet files, in ``key`` ranges."""
    df.repartitionByRange(files, key).sortWithinPartitions(key).write.parquet(folder)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_upsert_stream_survives_restart(spark, tiny_dir, scratch_dir):
    df = charge_records(spark, tiny_dir)
    first, second = df.where(F.col("loaded_at") < "2024-03-01"), df.where(F.col("loaded_at") >= "2024-03-01")
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "table", "ckpt"))
    _land(first, landing + "/a", 3, "loaded_at")
    stream = jobs.file_stream(spark, landing + "/*", df.schema, 1)
    jobs.finish(jobs.upsert_records(stream, table, ckpt))
    # More files arrive; the restarted query resumes from its checkpoint.
    _land(second, landing + "/b", 3, "loaded_at")
    jobs.finish(jobs.upsert_records(jobs.file_stream(spark, landing + "/*", df.schema, 1), table, ckpt))
    assert _same(jobs.latest_table(spark, table), cleaning_jobs.upsert_charge_records(spark, tiny_dir))
    # Re-applying a committed batch changes nothing.
    k, _ = versioned.latest_version(spark, table)
    assert not cleaning_jobs.apply_batch(spark, table, second, k)


def test_running_volume_matches_batch(spark, tiny_dir, scratch_dir):
    df = charge_records(spark, tiny_dir)
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "table", "ckpt"))
    _land(df, landing, 4, "loaded_at")
    jobs.finish(jobs.running_volume(jobs.file_stream(spark, landing, df.schema, 1), table, ckpt))
    jobs.finish(jobs.running_volume(jobs.file_stream(spark, landing, df.schema, 1), table, ckpt))
    assert _same(jobs.latest_table(spark, table), summaries.volume_by(df, "definition"))


def test_score_stream_matches_batch_scoring(spark, tiny_dir, scratch_dir):
    df = charge_records(spark, tiny_dir)
    numbers, forest, cut = modeling.load_anomaly_model(spark, modeling.stored_anomaly_model(spark, tiny_dir))
    landing, table, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "table", "ckpt"))
    _land(df, landing, 4, "loaded_at")

    def scorer(batch):
        return modeling.score_with_anomaly_model(batch, numbers, forest, cut)

    jobs.finish(jobs.score_stream(jobs.file_stream(spark, landing, df.schema, 2), scorer, table, ckpt))
    schema = "record_id bigint, loaded_at timestamp, anomaly_score double, is_anomaly int"
    assert _same(jobs.appended_rows(spark, table, schema), scorer(df))
