"""The n-gram Jaccard join against a comparison of all pairs."""

import os
import random
import re

from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.jaccard import jaccard_components


def plain_groups(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    ids = sorted(sets)
    low = {i: i for i in ids}
    pairs = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if sets[a] and sets[b]
             and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {i: (len(sets[i]), low[i]) for i in ids}


def found_groups(docs, width, percent):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs, width, percent).collect()}


def test_equals_comparison_of_all_pairs(spark, tiny_dir):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found_groups(docs, 4, 85) == plain_groups(rows, 4, 85)


def test_large_family_of_edited_copies(spark):
    """Made-up texts: copies of one text with a few words changed, some beyond the limit."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    rows = [(i, " ".join(f"x{rng.randrange(9)}" if rng.random() < i % 7 / 100 else w for w in base)) for i in range(400)]
    rows += [(1000 + i, " ".join(f"y{rng.randrange(5000)}" for _ in range(60))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_groups(docs, 4, 85) == plain_groups(rows, 4, 85)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A  B"), (6, "a b c"), (7, "x " * 50000), (7, "x " * 50000),
            (None, "a b"), (8, "X\tx x x x x x"), (9, "Ä b c d e"), (10, "ä b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("mark1", F.lit(0))
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard_components(docs, 4, 85).collect()))
    assert got == [(0, 1, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (7, 1, 7),
                   (8, 1, 7), (9, 2, 9), (10, 2, 10)]
    assert jaccard_components(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = edges.unionByName(spark.createDataFrame([(900, 901), (901, 900), (5, 5)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 201)}, 900: 900, 901: 900}
