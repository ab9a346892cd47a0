"""Packing of token sequences with similar documents side by side.

Each document becomes a hashed vector of its tokens, projected to three dimensions.  Its place
on a Hilbert curve through that space is its sort key, so neighbours on the curve have similar
content.  Documents are range-sorted by that key and written one after another into sequences
of fixed length, cut wherever a sequence is full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import tokens
from carelens.llm.workers import free_memory
from carelens.session import cut_lineage, ship_package
from carelens.sources.tables import read_table

BUCKETS, DIMENSIONS, BITS = 256, 3, 16


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points (one row each, ``bits`` per coordinate)."""
    x = points.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            upper = (x[i] & q) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0]) ^ swap
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip = np.where(x[-1] & q, flip ^ (q - 1), flip)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def curve_position(ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as token ids; documents with the same ids share a key."""
    counts = np.stack([np.bincount((d.astype(np.int64) * 40503) >> 4 & (BUCKETS - 1), minlength=BUCKETS) for d in ids])
    weights = np.sqrt(counts)
    unit = weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    axes = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    axes -= axes.mean(axis=0)
    scaled = 0.5 + 0.5 * np.tanh(unit @ axes)
    return hilbert_key((scaled * ((1 << BITS) - 1)).astype(np.int64))


def token_table(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, place, ids): each document's ids, closed by the end mark, and its curve key.

    The ids take two bytes each if the vocabulary allows, else four.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = tokens.load(path), np.array([tokens.END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                ids = [np.frombuffer(encoder.encode(text) + end, "<u4") for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "place": curve_position(ids),
                                    "ids": [i.astype(f"<u{width}").tobytes() for i in ids]})
        encoder.forget()
        free_memory()

    width = tokens.id_bytes(path)
    ship_package(docs.sparkSession)
    narrow = docs.select(F.col("doc_id").cast("long").cast("string"), "text")
    return narrow.mapInPandas(rows, "doc_id string, place long, ids binary").withColumn("doc_id", F.col("doc_id").cast("long"))


def _pack(length: int, width: int):
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, filled, held = TaskContext.get().partitionId() << 32, 0, []

        def row(doc_id, start, ids, total, sequence, offset):
            return doc_id, start, len(ids) // 4, ids, total, sequence, offset

        def table(rows):
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            return out.assign(ids_crc32=[zlib.crc32(i) for i in out["ids"]])

        for batch in batches:
            done = []
            for doc_id, stored in zip(batch["doc_id"], batch["ids"]):
                ids = np.frombuffer(stored, f"<u{width}").astype("<u4").tobytes()
                start, total = 0, len(ids) // 4
                while start < total:
                    take = min(length - filled, total - start)
                    held.append(row(doc_id, start, ids[4 * start:4 * (start + take)], total, sequence, filled))
                    start, filled = start + take, filled + take
                    if filled == length:
                        done += held
                        sequence, filled, held = sequence + 1, 0, []
            if done:
                yield table(done)
        # The last, unfilled sequence is cut into lengths that are powers of two.
        rest, left = [], filled
        room = offset = 0
        for doc_id, start, size, ids, total, _, _ in held:
            used = 0
            while used < size:
                if not room:
                    room, offset = 1 << (left.bit_length() - 1), 0
                    left -= room
                    sequence += bool(rest)
                take = min(room, size - used)
                rest.append(row(doc_id, start + used, ids[4 * used:4 * (used + take)], total, sequence, offset))
                used, room, offset = used + take, room - take, offset + take
        if rest:
            yield table(rest)
        free_memory()

    return pieces


def pack_along_curve(docs: DataFrame, length: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens without padding.

    ``docs`` needs doc_id and text; other columns are ignored.  Each document is the ids of its
    text and one end mark, so null and empty texts are the end mark alone.  Returns one row for
    each piece of a document: doc_id, start (ids of the document before it), length, ids (binary,
    little-endian unsigned 32-bit), ids_crc32, doc_tokens, sequence_id and offset there.  What
    is left at the end of a partition goes into shorter sequences, each a power of two long.
    Repeated rows and rows without a doc_id are packed like any other.
    """
    path = tokenizer or tokens.tokenizer_path()
    table = cut_lineage(token_table(docs, path))
    # Copies share a key; doc_id deals them out, and texts of one id follow by their ids' hash.
    ranged = table.withColumn("tie", F.xxhash64("doc_id", F.crc32("ids")))
    ranged = ranged.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie")
    packed = ranged.select(F.col("doc_id").cast("string"), "ids").mapInPandas(
        _pack(length, tokens.id_bytes(path)), "doc_id string, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
                       "sequence_id long, offset long")
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))


def curve_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_along_curve(read_table(spark, data_dir, "documents")).drop("ids")
