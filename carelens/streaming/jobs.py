"""Structured Streaming jobs: current-version upserts, running totals, anomaly scoring and
upload ingestion, each surviving stops and restarts.

Progress lives in the query's checkpoint folder.  Every micro-batch is written with its
batch id as a version of an output table (``carelens.sources.versioned``): a batch that
is replayed after a restart finds its version already committed and changes nothing, so
no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carelens.operators import cleaning, summaries
from carelens.sources import uploads, versioned


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream: files that land in it become new rows."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def upsert_records(stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True,
                   key: str = "record_id", order: str = "loaded_at") -> StreamingQuery:
    """Merge each batch of record versions into the current table: the newest version per
    key wins, whatever order versions arrive in."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        committed = versioned.committed_versions(spark, table_root)
        if batch_id in committed:
            return
        earlier = [k for k in committed if k < batch_id]
        current = versioned.read_version(spark, table_root, max(earlier)) if earlier else None
        versioned.commit_version(spark, table_root, batch_id, cleaning.merge_versions(current, batch, key, order))

    return _start(stream, handle, checkpoint, "upsert_records", available_now)


def running_volume(stream: DataFrame, table_root: str, checkpoint: str, key: str = "definition",
                   available_now: bool = True) -> StreamingQuery:
    """Total discharges per key, kept in the stream's state store; each batch commits the
    complete table as a new version.  There is no watermark: late rows always count."""
    totals = summaries.volume_by(stream, key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versioned.commit_version(batch.sparkSession, table_root, batch_id, batch)

    return _start(totals, handle, checkpoint, "running_volume", available_now, output_mode="complete")


def score_stream(stream: DataFrame, scorer, table_root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append the scores of every arriving row; ``scorer`` maps a batch to its scores."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        versioned.commit_version(batch.sparkSession, table_root, batch_id, scorer(batch))

    return _start(stream, handle, checkpoint, "score_stream", available_now)


def ingest_uploads(stream: DataFrame, upload_files: DataFrame, definition_classes: DataFrame, out_root: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest arriving upload lines with the batch rules.  The source delivers all lines of
    a file together, so whole-file rules (header, rate derivation) see the whole file."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in versioned.committed_versions(spark, f"{out_root}/conformed"):
            return
        result = uploads.ingest_text(upload_files, batch, definition_classes)
        lines = batch.select("upload_id").distinct()
        versioned.commit_version(spark, f"{out_root}/quarantine", batch_id, result.quarantine)
        versioned.commit_version(spark, f"{out_root}/files", batch_id,
                                 result.files.join(lines, "upload_id", "left_semi"))
        versioned.commit_version(spark, f"{out_root}/conformed", batch_id, result.accepted)
        result.release()

    return _start(stream, handle, checkpoint, "ingest_uploads", available_now)


def conformed_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in uploads.TEXT_COLUMNS],
        T.StructField("discharges", T.LongType()), T.StructField("charges", T.DoubleType()),
        T.StructField("payments", T.DoubleType()), T.StructField("rate", T.DoubleType()),
        T.StructField("extras", T.MapType(T.StringType(), T.StringType())),
    ])


def conformed_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return versioned.read_all(spark, f"{out_root}/conformed", conformed_schema()).select(
        "upload_id", "line_no", *uploads.OUTPUT_COLUMNS)


def latest_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    return versioned.read_latest(spark, table_root)


def appended_rows(spark: SparkSession, table_root: str, schema) -> DataFrame:
    return versioned.read_all(spark, table_root, schema)


def finish(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source and surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

