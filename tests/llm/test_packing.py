"""Both packings give back every token of every document."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelens.llm import tokens
from carelens.llm.curve import hilbert_key, pack_along_curve
from carelens.llm.packing import best_fit, token_matrices

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Don't STOP, it's 42nd… ﬁne éte \x01 ok"), (5, "word " * 5000), (5, "word " * 5000),
       (None, "no id"), (7, "a"), (8, "<|endoftext|> x<|startoftext|>y"), (9, "ÉÀ'll İI ΟΔΟΣ, ½² x_y a-b ᾳ 漢字 👍🏽.")]


def key(doc_id):
    return -1 if doc_id is None else doc_id


def expected(rows):
    encoder = Tokenizer.from_file(tokens.tokenizer_path())
    return sorted((key(doc_id), tuple(encoder.encode(text or "", add_special_tokens=False).ids) + (1,)) for doc_id, text in rows)


@pytest.fixture()
def docs(spark, tiny_dir):
    table = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    odd = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("doc_id", F.col("doc_id") + 10**15)
    return table.select("doc_id", "text").unionByName(odd).withColumn("ids", F.lit("clash")).withColumn("place", F.lit(None))


def test_curve_packing_round_trip(docs):
    pieces = pack_along_curve(docs).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0 and zlib.crc32(p.ids) == p.ids_crc32
        texts[key(p.doc_id)].append((p.start, tuple(ids), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sum(len(i) for _, i in expected(rows)) == sum(p.length for p in pieces)
    whole = dict(expected(rows))
    for doc_id, found in texts.items():
        if doc_id != 10**15 + 5:
            found.sort()
            assert sum((i for _, i, _ in found), ()) == whole[doc_id] and found[0][2] == len(whole[doc_id])
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 2048 or at & (at - 1) == 0
    assert pack_along_curve(docs.limit(0)).count() == 0


def test_matrix_round_trip(docs):
    found = defaultdict(list)
    for row in token_matrices(docs, buffered=50_000).collect():
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == len(positions) == 2048
        for piece, a, b in zip(row.pieces, row.ends, row.ends[1:]):
            found[key(piece.doc_id)].append((piece.start, tuple(ids[a:b])))
            assert (positions[a:b] == np.arange(b - a)).all()
        assert not ids[row.ends[-1]:].any()
    for doc_id, ids in expected([(r.doc_id, r.text) for r in docs.collect()]):
        if doc_id != 10**15 + 5:
            assert sum((p for _, p in sorted(found[doc_id])), ()) == ids
    assert sum(len(p) for _, p in found[10**15 + 5]) == 2 * 5001


def test_best_fit_takes_the_tightest_room():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    assert best_fit([10, 1], 10) == [[0], [1]] and best_fit([], 10) == []


def test_hilbert_neighbours_are_adjacent():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    key = hilbert_key(grid, 3)
    path = grid[np.argsort(key)]
    assert sorted(key) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
