"""Hard negatives against a ranking of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from carelens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>"


def plain_negatives(rows, anchors_of, positives=5, wanted=10):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, label, v in {r[0]: r for r in reversed(rows) if anchors_of(r[0])}.values():
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for positive, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [(s, j) for s, j, other in ranked if other != label and 30 * -positive <= 100 * -s <= 90 * -positive][:wanted]
            found |= {(i, p, rank, j, -positive, -s) for rank, (s, j) in enumerate(fits, 1)}
    return found


def test_equals_ranking_of_all_rows(spark, monkeypatch):
    """Made-up vectors around five centres, with many equal ones, two lengths and odd rows."""
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 7)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((5, 70))
    points = [centres[i % 5] + 2 * rng.standard_normal(70) for i in range(400)] + [centres[0] * 1.5] * 60 + list(rng.standard_normal((40, 3)))
    points += [[0.0] * 70, [0.5] * 3, None, [], [None] + [1.0] * 69, [math.nan] * 70, [math.inf] * 3]
    rows = [(i, None if i % 31 == 5 else i % 4, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(points)]
    rows.append((None, 1, [1.0, 1.0, 1.0]))
    table = spark.createDataFrame(rows, SCHEMA).withColumn("cell", F.lit("clash")).withColumn("size", F.lit(1))
    got = {tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 9 == 0).collect()}
    assert got == plain_negatives(rows, lambda i: i % 9 == 0) and len(got) > 1000


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 1.0]), (2, 2, [0.5, 1.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") == 0).collect())
    assert got == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(table, F.col("vec_id") == 9).count() == 0


def test_true_products_lie_in_their_intervals():
    rng = np.random.default_rng(5)
    for size in (1, 3, 64, 100):
        vectors = rng.integers(-300, 300, (200, size)) * rng.integers(0, 3, (200, 1))
        estimate, slack = negatives.Estimator(vectors[:20]).interval(*negatives.encode(vectors))
        true = vectors[:20] @ vectors.T
        assert (np.abs(estimate - true) <= slack + 1e-9).all()
        lengths = np.linalg.norm(vectors, axis=1)
        assert size < 64 or slack.sum() < 0.15 * np.outer(lengths[:20], lengths).sum()
