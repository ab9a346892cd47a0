"""Best-fit packing of documents into token id matrices for training.

Each task packs its own documents, a bounded buffer at a time, longest first: a piece goes
into the fullest sequence that still has room for it.  A segment tree over the possible
remaining capacities finds that sequence in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import tokens
from carelens.llm.workers import free_memory
from carelens.session import ship_package
from carelens.sources.tables import read_table

BUFFERED_TOKENS = 4_000_000


class CapacityTree:
    """The open sequences by free room; finds the smallest room that is large enough."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: dict[int, list[int]] = {}

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open.setdefault(room, []).append(sequence)
        self._add(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """(room, sequence) of the best fit for ``needed`` tokens, taken out of the tree."""
        node = needed + self.size
        while not self.count[node]:
            while node & 1:  # a right child: go up until there is a sibling to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Assign pieces of the given sizes to sequences of ``length``; returns each one's pieces."""
    tree, sequences = CapacityTree(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, sequence = tree.take(sizes[piece]) or (length, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        if room > sizes[piece]:
            tree.put(room - sizes[piece], sequence)
    return sequences


def _matrices(path: str, length: int, buffered: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = tokens.load(path), np.array([tokens.END_OF_TEXT], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 32
        pieces, held = [], 0

        def packed():
            nonlocal number
            found = []
            for members in best_fit([len(p[2]) // 4 for p in pieces], length):
                ends = np.cumsum([0] + [len(pieces[m][2]) // 4 for m in members])
                positions = np.arange(length) - np.repeat(np.append(ends[:-1], ends[-1]), np.diff(np.append(ends, length)))
                found.append((number, b"".join(pieces[m][2] for m in members).ljust(4 * length, b"\0"),
                              ends.tolist(), positions.astype("<u2").tobytes(),
                              [{"doc_id": pieces[m][0], "start": pieces[m][1]} for m in members]))
                number += 1
            return pd.DataFrame(found, columns=["sequence_id", "ids", "ends", "positions", "pieces"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start:start + 4 * length]
                    pieces.append((None if pd.isna(doc_id) else int(doc_id), start // 4, piece))
                    held += len(piece) // 4
                    if held >= buffered:
                        yield packed()
                        pieces, held = [], 0
        encoder.forget()
        if pieces:
            yield packed()
        free_memory()

    return rows


def token_matrices(docs: DataFrame, length: int = 2048, tokenizer: str | None = None,
                   buffered: int = BUFFERED_TOKENS) -> DataFrame:
    """Pack all documents into rows of an id matrix of ``length`` columns.

    ``docs`` needs doc_id and text; other columns are ignored.  Each document is the ids of its
    text and one end mark; longer ones are cut without loss.  Returns one row per sequence:
    sequence_id, ids (``length`` little-endian unsigned 32-bit ids, 0 after the last segment),
    ends (cumulative segment lengths, from 0), positions (unsigned 16-bit, counted anew in each
    segment and in the padding) and pieces (doc_id and first token of each segment).  Null and
    empty texts are an end mark alone; repeated rows and rows without a doc_id are packed too.
    """
    ship_package(docs.sparkSession)
    schema = ("sequence_id long, ids binary, ends array<int>, positions binary, "
              "pieces array<struct<doc_id: long, start: long>>")
    return docs.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        _matrices(tokenizer or tokens.tokenizer_path(), length, buffered), schema)


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed sequences of 2048 ids."""
    return token_matrices(read_table(spark, data_dir, "documents"))
