"""Embedding near-duplicates against all pairwise cosines."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from carelens.llm import embeddings


def plain_groups(rows, least):
    ids = [i for i, _ in rows]
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows]
    links = [[] for _ in rows]
    for a in range(len(rows)):
        for b in range(len(rows)):
            if a != b and usable[a] and usable[b] and len(rows[a][1]) == len(rows[b][1]):
                x, y = np.array(rows[a][1], float), np.array(rows[b][1], float)
                x, y = x / np.abs(x).max(), y / np.abs(y).max()
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[a].append(b)
    low = list(ids)
    for _ in rows:
        low = [min([low[a], *(low[b] for b in links[a])]) for a in range(len(rows))]
    return sorted((i, len(found), group, i == group) for i, found, group in zip(ids, links, low))


def test_equals_all_pairs(spark, monkeypatch):
    """Made-up vectors: clusters, a chain of neighbours, a large group of copies and odd rows."""
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", 40)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 25)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 8))
    points = [c + rng.standard_normal(8) * rng.choice([0.05, 0.2, 0.4]) for c in centres for _ in range(20)]
    points += [[math.cos(t / 5), math.sin(t / 5), 0, 0, 0, 0, 0, 0] for t in range(14)] + [[1, 2, 3, 4, 5, 6, 7, 8]] * 30
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.inf] + [1.0] * 7, [math.nan] * 8, [1.0, 2.0], [2.0, 4.0],
           [1e300] + [0.0] * 7, [1e-300, -0.0] + [0.0] * 6]
    rows = [(int(i), v if v is None else [None if x is None else float(x) for x in v]) for i, v in zip(rng.permutation(len(points) + len(odd)), [*points, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("copies", F.lit("clash")).withColumn("mark1", F.lit(1))
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in embeddings.embedding_groups(table).collect())
    assert got == plain_groups(rows, 0.95)


def test_missing_ids_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in embeddings.embedding_groups(table).collect()))
    assert got == [(0, 0, 0, True), (1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
    assert embeddings.embedding_groups(table.limit(0)).count() == 0


def test_vectors_without_clusters_are_copied_in_small_pieces(monkeypatch):
    """Made-up random vectors, which lie near the borders of most cells."""
    monkeypatch.setattr(embeddings, "PIECE_VALUES", 20_000)
    rng = np.random.default_rng(3)
    vectors, pivots = rng.standard_normal((1000, 32)), embeddings._unit(rng.standard_normal((50, 32)))
    batch = pd.DataFrame({"vec_id": range(1000), "copies": 1, "embedding": list(vectors)})
    pieces = list(embeddings._placed(math.sqrt(0.1), {32: pivots})(iter([batch])))
    assert max(len(piece) * 32 for piece in pieces) <= 20_000
    assert sorted(i for piece in pieces for i in piece.loc[piece["own"], "vec_id"]) == list(range(1000))


def test_close_pairs_of_one_large_family(monkeypatch):
    """Made-up near copies, some of them just at the limit: the same pairs in any number of pieces."""
    rng = np.random.default_rng(4)
    units = embeddings._unit(rng.standard_normal(16) + 0.235 * rng.standard_normal((300, 16)))
    left, right = np.arange(0, 200), np.arange(100, 300)
    wanted = [(i, j) for i in left for j in right if i != j and units[i] @ units[j] >= 0.95]
    for values in (1 << 20, 500):
        monkeypatch.setattr(embeddings, "PIECE_VALUES", values)
        found = [(i, j) for part in embeddings._close_pairs(units, left, right, 0.95) for i, j in zip(*part)]
        assert found == wanted and 1000 < len(wanted) < 39_000
