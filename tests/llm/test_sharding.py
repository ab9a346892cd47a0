"""Shards: equal row counts, gapless slots, and equal texts in as few shards as possible."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from carelens.llm.sharding import balanced_shards

SCHEMA = "doc_id long, text string"


def check(rows, placed, shards):
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in placed) == expected
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    homes = defaultdict(set)
    for r in placed:
        homes[r.text_crc32].add(r.shard)
    return homes


def test_equal_texts_stay_together(spark):
    """A third of the rows share one text; others come in groups of one to four."""
    texts = ["hot é"] * 400 + [f"text {i}" for i in range(300) for _ in range(1 + i % 4)] + [None, "", "x" * 100000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "text 1"), (5, "hot é"), (5, "hot é")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit(1)).withColumn("key", F.lit(1)).repartition(5)
    homes = check(rows, balanced_shards(docs).collect(), 8)
    assert len(homes.pop(zlib.crc32("hot é".encode()))) <= 5
    assert sum(len(found) > 1 for found in homes.values()) < 0.05 * len(homes)


def test_every_document_has_a_twin(spark):
    rows = [(i, f"text {i // 2}") for i in range(2000)]
    homes = check(rows, balanced_shards(spark.createDataFrame(rows, SCHEMA), 4).collect(), 4)
    assert sum(len(found) > 1 for found in homes.values()) < 100


def test_own_keys_few_rows_and_none(spark):
    rows = [(i, f"text {i}") for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = balanced_shards(docs, 5, key=F.when(F.col("doc_id") < 60, F.col("doc_id") % 6)).collect()
    check(rows, placed, 5)
    shards = defaultdict(set)
    for r in placed:
        if r.doc_id < 60:
            shards[r.doc_id % 6].add(r.shard)
    assert sum(map(len, shards.values())) <= 9
    check(rows[:3], balanced_shards(docs.where("doc_id < 3")).collect(), 8)
    assert balanced_shards(docs.limit(0)).count() == 0
