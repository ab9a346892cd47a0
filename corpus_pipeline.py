"""From raw documents to packed training sequences, one written table per stage.

``run`` applies the stages in turn.  Each reads what its predecessor kept; all but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.contamination import find_items
from carelens.llm.curve import pack_along_curve
from carelens.llm.jaccard import jaccard_components
from carelens.llm.joins import small_or_joined
from carelens.llm.surrogates import with_surrogates
from carelens.llm.toxicity import fit_lexicon, may_learn, toxicity_of
from carelens.session import cut_lineage, run_folder
from carelens.sources.tables import read_table


def unused(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_own_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column with the doc_id, or another number for further texts under the same doc_id, and name it.

    Sources that were merged can use one doc_id for different texts; equal rows share their id.
    """
    mark, name, first = F.xxhash64("text"), unused("own_id", docs), unused("first_mark", docs)
    clashes = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(mark).alias(first), F.max(mark).alias("last"))
    clashes = cut_lineage(clashes.where(F.col(first) != F.col("last")).drop("last"))
    if clashes.isEmpty():
        return docs.withColumn(name, F.col("doc_id")), name
    # Numbers from 2**62 on, so that usual ids stay the smallest of their group.
    other = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).bitwiseOR(F.lit(2**62))
    own = F.when(F.col(first) != mark, other).otherwise(F.col("doc_id"))
    return docs.join(small_or_joined(clashes), "doc_id", "left").select(*docs.columns, own.alias(name)), name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more; null texts stay."""
    lexicon = fit_lexicon(docs, read_table(spark, data_dir, "labels").where(may_learn()))
    return docs.where(toxicity_of(F.col("text"), lexicon, spark) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 % of its five-word shingles.

    Rows without a doc_id or without words stay, and so do different texts under one doc_id.
    """
    columns, (docs, own_id) = docs.columns, with_own_ids(docs)
    groups = jaccard_components(docs.select(F.col(own_id).alias("doc_id"), "text"), width=5, percent=80)
    rows = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("times"))
    rows = cut_lineage(rows.where("component_id <> doc_id or times > 1"))
    copies = small_or_joined(rows.where("component_id <> doc_id").select(F.col("doc_id").alias(own_id)))
    kept = docs.join(copies, own_id, "left_anti")
    repeated = small_or_joined(rows.where("component_id = doc_id and times > 1").select(F.col("doc_id").alias(own_id)))
    once = kept.join(repeated, own_id, "left_semi").dropDuplicates([own_id])
    return kept.join(repeated, own_id, "left_anti").select(columns).unionByName(once.select(columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    columns, (docs, own_id) = docs.columns, with_own_ids(docs)
    found = find_items(docs.select(F.col(own_id).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    found = cut_lineage(found.select(F.col("doc_id").alias(own_id)).distinct())
    return docs.join(small_or_joined(found), own_id, "left_anti").select(columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data, by a key drawn for this run, and count the characters anew."""
    texts = docs.withColumn("text", with_surrogates(F.col("text"), None, spark)["text"])
    return texts.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all texts into sequences of 2048 ids; one row per piece of a document."""
    return pack_along_curve(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading each result.

    Null and empty texts, rows without a doc_id and further columns of any name pass through all
    stages but the last, which packs every text as an end mark at least.  Of repeated rows one stays.
    """
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
