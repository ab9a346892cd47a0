"""Exact self-join of texts by the Jaccard similarity of their word shingles.

Almost no text of a large collection has a near copy, so most of the work is proving that
quickly.  Two sets can only be similar enough if nearly all shingles of each also occur
elsewhere; counting the shingles that belong to one set alone, in a fixed quarter of the hash
range, drops nearly every text without a partner.  The rest are indexed by their rarest
shingles.  Lists of that index are blocked by set size, so that a set skips all blocks whose
sizes it cannot match.  Sets that share a list form a family.  Each set of a family is stored
as its difference from one member, and the overlap of any two follows from that member's own
overlaps, corrected for the few shingles in which the two sets differ from it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.joins import small_or_joined
from carelens.llm.shingles import digest, shingle_set
from carelens.llm.workers import free_memory
from carelens.session import cut_lineage, ship_package
from carelens.sources.tables import read_table

# Families are compared in pairs of blocks of this many members, so that no task holds a whole
# family and a large family is not copied too often.
SMALL_BLOCK, LARGE_BLOCK, BLOCKS = 128, 2048, 16


def shingle_table(docs: DataFrame, width: int, share: float) -> DataFrame:
    """One row per document: set size, fingerprint and the shingles of the lowest ``share`` of
    the hash range."""
    limit = np.uint64(min(int(share * 2.0**64), 2**64 - 1))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                sets = [shingle_set(text, width) for text in part["text"]]
                marks = [digest(s) for s in sets]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "n": [len(s) for s in sets],
                    "mark1": [m[0] for m in marks], "mark2": [m[1] for m in marks],
                    "shingles": [s[s <= limit].view(np.int64) for s in sets]})
        free_memory()

    ship_package(docs.sparkSession)
    schema = "doc_id long, n long, mark1 long, mark2 long, shingles array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(rows, schema)


def _possible(table: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The sets of which at most 100 - ``percent`` in a hundred shingles occur in no other set."""
    alone = (table.select("mark1", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.min("mark1").alias("mark1"), F.max("mark1").alias("other"))
             .where("mark1 = other").groupBy("mark1").agg(F.count("*").alias("alone")))
    return sets.join(alone, "mark1", "left").where(
        (F.col("n") > 0) & (100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n"))).drop("alone")


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of sets that share one of their rarest shingles and fit in size."""
    entries = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    ranked = entries.join(shared, "shingle").groupBy("doc_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("ranked"))
    # A partner holds one of the first (100 - percent) % + 1 shingles, rarest first; those
    # that occur nowhere else come before all others and lead to no partner.
    first = F.floor((100 - percent) * F.col("n") / 100) + 1 - (F.col("n") - F.size("ranked"))
    size_class = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) + 1e-9)
    lists = (ranked.where(first > 0)
             .select("doc_id", size_class.alias("block"), F.explode(F.slice("ranked", 1, first.cast("int"))).alias("r"))
             .select("doc_id", F.explode(F.array(F.col("block"), F.col("block") + 1)).alias("block"), "r.shingle"))
    lists = cut_lineage(lists)
    heads = lists.groupBy("shingle", "block").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
    heads = heads.where("b < last").drop("last")
    return connected_components(lists.join(heads, ["shingle", "block"]).select(F.col("doc_id").alias("a"), "b"))


def _links_of(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the members of two blocks, as one tree for each connected part."""
        rows = rows.drop_duplicates("doc_id").reset_index(drop=True)
        n, dropped = rows["n"].to_numpy(), rows["dropped"].to_numpy()
        owner = np.repeat(np.arange(len(rows)), [len(c) for c in rows["changes"]])
        changes = np.concatenate([np.asarray(c, np.int64) for c in rows["changes"]]) if len(owner) else owner
        order = np.argsort(changes, kind="stable")
        common = np.zeros((len(rows), len(rows)), np.int32)
        for users in np.split(owner[order], np.flatnonzero(np.diff(changes[order])) + 1):
            if len(users) > 1:
                common[np.ix_(users, users)] += 1
        overlap = rows["base_n"].iloc[0] - dropped[:, None] - dropped[None, :] + common
        linked = 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
        root = np.full(len(rows), -1)
        for start in range(len(rows)):
            if root[start] < 0:
                front = np.array([start])
                root[start] = start
                while len(front):
                    front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                    root[front] = start
        ids = rows["doc_id"].to_numpy()
        found = pd.DataFrame({"a": ids, "b": ids[root]})
        return found[found["a"] != found["b"]]

    return links


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """(a, b) trees over all sets of each family that are similar enough."""
    members = sets.join(small_or_joined(families.withColumnRenamed("node", "doc_id")), "doc_id")
    bases = members.where("doc_id = component").select(
        "component", F.col("shingles").alias("base"), F.col("n").alias("base_n"))
    counts = families.groupBy("component").agg(F.count("*").alias("members"))
    size = F.least(F.greatest(F.ceil(F.col("members") / BLOCKS), F.lit(SMALL_BLOCK)), F.lit(LARGE_BLOCK))
    # Shingles that the base lacks keep their hash, those it alone has are marked by its complement.
    gone = F.array_except("base", "shingles")
    compared = (members.join(bases, "component").join(counts, "component")
                .select("component", "doc_id", "n", "base_n", F.size(gone).alias("dropped"),
                        F.concat(F.array_except("shingles", "base"), F.transform(gone, F.bitwise_not)).alias("changes"),
                        F.ceil(F.col("members") / size).cast("int").alias("blocks"))
                .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return compared.drop("blocks", "block", "other").groupBy("component", "low", "high").applyInPandas(
        _links_of(percent), "a long, b long")


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_shingles and component_id, the smallest doc_id reachable by links.  Every pair of
    texts that similar is linked, however many copies exist.  Null and blank texts have no
    shingles and stay alone; rows without a doc_id get a null component; repeated rows are
    copies of each other.
    """
    table = cut_lineage(shingle_table(docs, width, 0.25))
    sets = table.where("doc_id is not null").groupBy("mark1", "mark2", "n").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    sets = cut_lineage(sets)
    possible = cut_lineage(_possible(table, sets, percent).select(F.col("first_id").alias("doc_id"), "mark1", "mark2"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        small_or_joined(possible.select("doc_id")), "doc_id", "left_semi")
    whole = cut_lineage(shingle_table(texts, width, 1.0).join(small_or_joined(possible), ["doc_id", "mark1", "mark2"], "left_semi")
                        .dropDuplicates(["doc_id"]))
    links = _links(whole, _families(whole, percent), percent)
    found = connected_components(links).withColumnRenamed("node", "first_id")
    grouped = sets.join(found, "first_id", "left").where(
        "n > 0 and (copies > 1 or component is not null)").select(
        "mark1", "mark2", F.coalesce("component", "first_id").alias("component"))
    return table.select("doc_id", "n", "mark1", "mark2").join(grouped, ["mark1", "mark2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share 85 % of their four-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), width=4, percent=85)
