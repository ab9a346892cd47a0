"""Toxicity scores on held-out documents."""

import os

import pytest
from pyspark.sql import functions as F

from carelens.llm.toxicity import Lexicon, fold, score_documents


def test_folding_undoes_disguises():
    assert fold("Tr4sh, 1D1OT! mоrоn scúm $tupid l​oser") == fold("trash idiot moron scum $tupid loser")
    assert fold(None) == fold(" \n") == "  "


def test_exception_phrases_do_not_count():
    lexicon = Lexicon({" trash ": 6.0}, ("trash can",), (-5.0, 6.0, 0.0))
    assert lexicon.score("such trash") > 0.5 > lexicon.score("the trash can is full") > 0


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = score_documents(docs, labels)
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert scored.count() == docs.count() and sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows) > 0
    # Held-out labels have no influence.
    changed = labels.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert {(r.doc_id, r.score) for r in score_documents(docs, changed).collect()} == {(r.doc_id, r.score) for r in scored.collect()}


def test_rows_of_any_shape(spark):
    """Made-up texts."""
    rows = [(i, "you idiot idiot moron" if i % 3 == 0 else "a fine day outside") for i in range(1, 60)]
    rows += [(100, None), (101, ""), (None, "idiot"), (5, "again"), (102, "idiot moron " * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("toxic", F.lit(9))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1, 60)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        got = score_documents(docs, known).collect()
        assert len(got) == len(rows) and all(r.score == pytest.approx(r.score) and 0 <= r.score <= 1 for r in got)
    assert score_documents(docs.limit(0), labels).count() == 0
