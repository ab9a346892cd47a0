"""Uploaded files read straight from storage: .csv and .txt (comma or tab separated) and
.xlsx workbooks, any number of them at once.

Text files are read by byte range, so many tasks share a large one; line numbers follow from the
number of lines in the ranges before.  Each workbook is read by one task.  Text goes to the
line-table ingest, workbooks to the workbook ingest.  Files with any other extension are reported
as unsupported; files without a single byte are not listed.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.joins import small_side
from carelens.session import run_folder
from carelens.sources import uploads


@dataclasses.dataclass
class UploadTables:
    upload_files: DataFrame   # upload_id, file_name, uploaded_at, size_bytes
    upload_lines: DataFrame   # upload_id, line_no, line
    workbooks: DataFrame      # upload_id, file_name, content


# Patterns of file names, in any case; the first also fits a few other endings.
TEXT_NAMES = "*.[cCtT][sSxX][vVtT]"
WORKBOOK_NAMES = "*.[xX][lL][sS][xX]"


def _upload_id() -> Column:
    return F.xxhash64("_metadata.file_path").alias("upload_id")


def _file_name() -> Column:
    return F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name")


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of all text files among ``paths``: upload_id, line_no (from 1), line.

    They are first written below the shared folder with their byte range and their place in the
    task that read it, as another read could cut the files elsewhere.
    """
    text = spark.read.options(lineSep="\n", recursiveFileLookup="true", pathGlobFilter=TEXT_NAMES).text(paths)
    folder = run_folder(spark, "upload-lines")
    text.select(_upload_id(), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"),
                F.make_valid_utf8("value").alias("line")).write.parquet(folder)
    lines = spark.read.parquet(folder)
    ranges = lines.groupBy("upload_id", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    up_to_here = F.sum("n").over(Window.partitionBy("upload_id").orderBy("start"))
    shifts = small_side(ranges.select("upload_id", "start", (up_to_here - F.col("n") - F.col("first") + 1).alias("shift")))
    return lines.join(shifts, ["upload_id", "start"]).select("upload_id", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_upload_files(spark: SparkSession, paths: str | Sequence[str]) -> UploadTables:
    """The raw upload tables of a set of files (paths may be folders or glob patterns)."""
    paths = paths if isinstance(paths, str) else list(paths)
    whole = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = whole.load(paths).select(_upload_id(), _file_name(), F.col("modificationTime").alias("uploaded_at"),
                                     F.col("length").alias("size_bytes"))
    books = whole.option("pathGlobFilter", WORKBOOK_NAMES).load(paths).select(_upload_id(), _file_name(), "content")
    return UploadTables(files, numbered_lines(spark, paths), books)


def load_files(spark: SparkSession, paths: str | Sequence[str], definition_classes: DataFrame) -> uploads.IngestResult:
    """Typed charge rows of every readable upload among ``paths``.

    Accepted rows of text and workbook uploads are unioned (``row_no`` is the line or sheet
    row); quarantined lines come from text uploads; ``files`` has one status row per file.
    """
    tables = read_upload_files(spark, paths)
    text = uploads.ingest_text(tables.upload_files, tables.upload_lines, definition_classes)
    books = uploads.ingest_workbooks(tables.workbooks, definition_classes)
    accepted = text.accepted.withColumnRenamed("line_no", "row_no").unionByName(books.accepted)
    status = text.files.withColumn("problem", F.lit(None).cast("string")).unionByName(books.files)
    files = tables.upload_files.join(status, "upload_id", "left")
    return uploads.IngestResult(accepted, text.quarantine, files, text.cached + books.cached)
