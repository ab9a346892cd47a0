"""Search for benchmark items inside documents.

Items are compared by their five-word shingles.  An item found in a document to 80 % shares at
least one of its lowest shingle hashes with it, if enough of them are kept: a fifth of the
item's shingles and one more.  Items are therefore partitioned by size, and each partition keeps
its own number of lowest hashes.  Documents look up only those few; what they find is then
verified by counting all shingles of the item in the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.joins import small_or_joined
from carelens.session import cut_lineage
from carelens.sources.tables import read_table


def shingles(text: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words of a text column, in order.

    Words are runs of letters and digits in lower case.  A text with fewer words is one shingle.
    """
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (width - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.xxhash64(F.slice(found, at, width)))

    # Going through a one-element array names the word list, so that it is made once per text.
    found = F.filter(F.array(F.transform(words, lambda w: F.xxhash64(w))), lambda hashes: F.size(hashes) > 0)
    return F.coalesce(F.get(F.transform(found, runs), F.lit(0)), F.array().cast("array<bigint>"))


def find_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns one row per pair with at least ``percent`` % of the item's distinct shingles in the
    document: doc_id, item_id and containment (0 to 1).  Items with fewer than ``width`` words
    are found only in documents of the same words.  Null and wordless texts contain nothing and
    are in nothing; repeated rows count once; rows without an id are left out.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    known = (items.where("item_id is not null").select("item_id", F.array_distinct(shingles("text", width)).alias("item"))
             .where(F.size("item") > 0))
    known = cut_lineage(known.select("item_id", F.sort_array("item").alias("item"), F.size("item").alias("size")))
    kept = F.floor((100 - percent) * F.col("size") / 100).cast("int") + 1
    lowest = known.select("item_id", F.explode(F.slice("item", 1, kept)).alias("hash")).distinct()
    highest = lowest.agg(F.max("hash")).first()[0]
    if highest is None:
        highest = -(2**63)
    looked_up = texts.select("doc_id", F.explode(F.filter(shingles("text", width), lambda h: h <= highest)).alias("hash"))
    pairs = cut_lineage(looked_up.join(small_or_joined(lowest), "hash").select("doc_id", "item_id").distinct())
    candidates = texts.join(small_or_joined(pairs.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", shingles("text", width).alias("whole"))
    shared = F.size(F.array_intersect("item", "whole"))
    return (candidates.join(pairs, "doc_id").join(known, "item_id").select("doc_id", "item_id", shared.alias("shared"), "size")
            .where(100 * F.col("shared") >= percent * F.col("size"))
            .groupBy("doc_id", "item_id").agg(F.max(F.col("shared") / F.col("size")).alias("containment")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain a benchmark item."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
