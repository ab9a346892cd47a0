"""Each stage's decisions, and the whole pipeline on documents of any shape."""

import os
import shutil

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_odd_documents(spark, tiny_dir, tmp_path):
    """Made-up documents are added to the table: copies, an address, a benchmark item and missing values."""
    docs, labels, items = (spark.read.parquet(os.path.join(tiny_dir, f"{t}.parquet")) for t in ("documents", "labels", "benchmark"))
    item, words = items.first().text, " ".join(f"w{i}" for i in range(200))
    rows = [(70001, words), (70002, words + " more"), (70003, "ask jo.doe@mail3.example.com soon"), (70004, f"{words[:300]} {item} end"),
            (70005, None), (70006, ""), (None, "no id"), (70007, "same row"), (70007, "same row")]
    extra = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")})
    folder = str(tmp_path)
    docs.unionByName(extra).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), folder)
    kept, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = kept.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, folder).write.parquet(f"{folder}/{i}")
        kept = spark.read.parquet(f"{folder}/{i}")
        seen[name] = kept
        assert kept.columns == columns or name == "packing"
    ids = {name: sorted(r.doc_id for r in table.where("doc_id > 70000").select("doc_id").collect()) for name, table in seen.items()}
    assert ids["toxicity"] == [70001, 70002, 70003, 70004, 70005, 70006, 70007, 70007]
    assert ids["near_copies"] == [70001, 70003, 70004, 70005, 70006, 70007]
    assert ids["decontamination"] == [70001, 70003, 70005, 70006, 70007]
    assert seen["personal_data"].where("text is null").count() == 1 and seen["personal_data"].where("doc_id is null").count() == 1
    text = seen["personal_data"].where("doc_id = 70003").first()
    assert "jo.doe" not in text.text and text.text.startswith("ask ") and text.n_chars == len(text.text)
    assert seen["packing"].select("doc_id").distinct().count() == seen["personal_data"].select("doc_id").distinct().count()
    toxic = seen["toxicity"].join(labels, "doc_id").agg(F.avg("toxic")).first()[0]
    assert toxic < labels.agg(F.avg("toxic")).first()[0]


def test_different_texts_under_one_id_are_judged_apart(spark, tiny_dir):
    """The documents are made up for the test."""
    one, two, three = (" ".join(f"{c}{i}" for i in range(100)) for c in "abc")
    item = spark.read.parquet(os.path.join(tiny_dir, "benchmark.parquet")).first().text
    rows = [(1, one), (2, one), (2, two), (3, two), (4, three), (4, three), (5, "clean words"), (5, f"{item} end"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, tiny_dir)
    texts = sorted(r.text for r in kept.collect())
    assert texts == sorted([one, one, two, three, "clean words", f"{item} end"]) and kept.columns == docs.columns
    clean = corpus_pipeline.drop_contaminated(spark, kept, tiny_dir)
    assert sorted(r.text for r in clean.collect()) == sorted([one, one, two, three, "clean words"])


def test_further_columns_of_any_name_and_no_rows(spark, tiny_dir):
    """The documents are made up for the test."""
    rows = [(1, "one text here", 5, "x"), (1, "another text there", 6, "y"), (2, "one text here", 7, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, own_id int, first_mark string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.drop_contaminated(spark, corpus_pipeline.drop_near_copies(spark, docs, tiny_dir), tiny_dir)
    assert kept.columns == docs.columns and sorted(r.own_id for r in kept.collect()) == [5, 6]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tiny_dir).count() == 0


def test_run_reads_the_given_folder(spark, tiny_dir):
    assert corpus_pipeline.run(spark, tiny_dir).agg(F.sum("length")).first()[0] > 0
