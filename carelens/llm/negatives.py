"""Hard negatives for training embeddings: rows that score close to a positive but have another label.

Vectors become integers, so that scores are exact.  Each vector is also stored as a few codes of one
bit per dimension: the signs of the vector in a random rotation, then the signs of what is left of it
in the next rotation, and so on, each with its alignment (the length of the vector along its code).
Counting common bits of an anchor and a code estimates their inner product, and by the Cauchy-Schwarz
inequality the true one differs by no more than the product of the lengths left over.  Only rows whose
interval reaches the scores still wanted are scored.

Anchors are dealt into blocks and rows into stripes.  A task streams one stripe past one block and
keeps only the best rows found for each anchor, so its memory depends on neither table.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import cut_lineage, ship_package

CODES, PLANES = 6, 6
ANCHORS_PER_BLOCK, PAIRS_PER_TASK, ROWS_AT_ONCE = 1024, 4_000_000_000, 512
# Larger components take no part, as their scores would not fit 64 bits.
LARGEST = float(1 << 20)
_STORED = "vec_id long, label string, size int, vector binary, bits binary, lengths binary"


@functools.lru_cache(maxsize=4)
def _rotations(size: int) -> list[np.ndarray]:
    random = np.random.default_rng(size)
    return [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(CODES)]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of unsigned 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the vectors (row, code, word) and lengths: one alignment per code, what is left, the whole."""
    left, codes, lengths = vectors.astype(float), [], []
    for rotation in _rotations(vectors.shape[1]):
        turned = left @ rotation
        signs = turned >= 0
        along = np.abs(turned).mean(axis=1)
        left = left - (np.where(signs, 1.0, -1.0) * along[:, None]) @ rotation.T
        codes.append(_packed(signs))
        lengths.append(along)
    lengths += [np.linalg.norm(left, axis=1), np.linalg.norm(vectors.astype(float), axis=1)]
    return np.stack(codes, axis=1), np.stack(lengths, axis=1)


class Estimator:
    """Anchors as bit planes in every rotation, ready to be compared with codes."""

    def __init__(self, vectors: np.ndarray):
        self.size, self.norm = vectors.shape[1], np.linalg.norm(vectors.astype(float), axis=1)
        self.parts = []
        for rotation in _rotations(self.size):
            turned = vectors @ rotation
            low = turned.min(axis=1)
            step = np.maximum((turned.max(axis=1) - low) / (2 ** PLANES - 1), 1e-300)
            levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
            missed = np.linalg.norm(turned - low[:, None] - levels * step[:, None], axis=1)
            planes = [_packed(levels >> p & 1 == 1) for p in range(PLANES)]
            self.parts.append((low, step, levels.sum(axis=1), missed, planes))

    def interval(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (anchor, row) and how far the true ones can be from them."""
        found = np.zeros((len(self.norm), len(codes)))
        slack = np.outer(self.norm, lengths[:, CODES] + 1e-9 * lengths[:, CODES + 1])
        for k, (low, step, total, missed, planes) in enumerate(self.parts):
            code, common = codes[:, k], np.zeros(found.shape, np.int64)
            for p, plane in enumerate(planes):
                for word in range(code.shape[1]):
                    common += np.bitwise_count(plane[:, word, None] & code[:, word]).astype(np.int64) << p
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
            inner = np.outer(low, 2 * ones - self.size) + step[:, None] * (2 * common - total[:, None])
            found += inner * lengths[:, k]
            slack += np.outer(missed, lengths[:, k] * math.sqrt(self.size))
        return found, slack


def _best(anchor: np.ndarray, score: np.ndarray, vec_id: np.ndarray, wanted: int):
    """The first ``wanted`` rows of each anchor, highest score first, then smallest vec_id."""
    order = np.lexsort((vec_id, -score, anchor))
    anchor, score, vec_id = anchor[order], score[order], vec_id[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    kept = place < wanted
    return anchor[kept], score[kept], vec_id[kept]


class Block:
    """Anchors of one block with the best rows found so far for each of their score windows."""

    def __init__(self, rows: pd.DataFrame, windows: tuple[int, int] | None, wanted: int):
        self.ids, self.wanted = rows["vec_id"].to_numpy(), wanted
        self.labels, names = pd.factorize(rows["label"])
        self.numbers = {name: i for i, name in enumerate(names)}
        self.vectors = np.stack([np.frombuffer(v, np.int64) for v in rows["vector"]])
        self.estimator, self.same = Estimator(self.vectors), windows is None
        if windows is None:
            self.low = np.full((len(rows), 1), np.iinfo(np.int64).min)
            self.high = np.full((len(rows), 1), np.iinfo(np.int64).max)
        else:
            # Unused windows are empty ones.
            self.low = np.ones((len(rows), max(map(len, rows["scores"]))), np.int64)
            self.high = np.zeros_like(self.low)
            for i, scores in enumerate(rows["scores"]):
                positive = np.asarray(scores, np.int64)
                self.low[i, :len(positive)] = -(-windows[0] * positive // 100)
                self.high[i, :len(positive)] = windows[1] * positive // 100
        none = np.empty(0, np.int64)
        self.found = [(none, none, none)] * self.low.shape[1]
        self.least = self.low.copy()

    def meet(self, rows: pd.DataFrame) -> None:
        for start in range(0, len(rows), ROWS_AT_ONCE):
            self._meet(rows.iloc[start:start + ROWS_AT_ONCE])

    def _meet(self, rows: pd.DataFrame) -> None:
        ids, labels = rows["vec_id"].to_numpy(), np.array([self.numbers.get(name, -1) for name in rows["label"]])
        vectors = np.stack([np.frombuffer(v, np.int64) for v in rows["vector"]])
        codes = np.stack([np.frombuffer(b, np.uint64) for b in rows["bits"]]).reshape(len(rows), CODES, -1)
        value, slack = self.estimator.interval(codes, np.stack([np.frombuffer(v, float) for v in rows["lengths"]]))
        open_ = self.low <= self.high
        least = np.where(open_, self.least, np.iinfo(np.int64).max).min(axis=1)
        most = np.where(open_, self.high, np.iinfo(np.int64).min).max(axis=1)
        possible = (value + slack >= least[:, None]) & (value - slack <= most[:, None])
        possible &= (self.labels[:, None] == labels) == self.same
        possible &= self.ids[:, None] != ids
        anchor, row = np.nonzero(possible)
        step = max(1, (1 << 21) // vectors.shape[1])
        score = np.concatenate([np.empty(0, np.int64)] + [
            np.einsum("ij,ij->i", self.vectors[anchor[i:i + step]], vectors[row[i:i + step]]) for i in range(0, len(anchor), step)])
        for window, (known, scores, vec_ids) in enumerate(self.found):
            fits = (score >= self.least[anchor, window]) & (score <= self.high[anchor, window])
            if fits.any():
                best = _best(np.append(known, anchor[fits]), np.append(scores, score[fits]), np.append(vec_ids, ids[row[fits]]), self.wanted)
                self.found[window] = best
                # Where enough rows are known, later ones must reach the last of them.
                last = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == self.wanted - 1)
                self.least[best[0][last], window] = best[1][last]

    def result(self) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"anchor_id": self.ids[anchor], "window": window, "vec_id": vec_id, "score": score})
                          for window, (anchor, score, vec_id) in enumerate(self.found)])


def _streamed(windows: tuple[int, int] | None, wanted: int):
    def results(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, anchors, block = None, [], None
        for batch in batches:
            for (now, is_row), rows in batch.groupby(["cell", "is_row"], sort=True):
                if now != cell:
                    if block:
                        yield block.result()
                    cell, anchors, block = now, [], None
                if not is_row:
                    anchors.append(rows)
                elif anchors:
                    block = block or Block(pd.concat(anchors), windows, wanted)
                    block.meet(rows)
        if block:
            yield block.result()

    return results


def _search(anchors: DataFrame, rows: DataFrame, counts: list, windows: tuple[int, int] | None, wanted: int) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the ``wanted`` best rows in each window of every anchor.

    ``counts`` holds (size, anchors, rows) for each length of vectors; anchors meet rows of their own length.
    """
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    plan, cells = [], 0
    for size, some, all_rows in counts:
        blocks = math.ceil(some / ANCHORS_PER_BLOCK)
        stripes = math.ceil(max(4 * cores, some * all_rows / PAIRS_PER_TASK) / blocks)
        plan.append((size, blocks, stripes, cells))
        cells += blocks * stripes
    sizes = F.broadcast(anchors.sparkSession.createDataFrame(plan, "size int, blocks long, stripes long, first long"))
    number = F.xxhash64("vec_id")
    block, stripe = F.pmod(number, F.col("blocks")), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("stripes"))
    columns = ["cell", "is_row", "vec_id", "label", "vector", "bits", "lengths", "scores"]
    dealt = anchors.join(sizes, "size").withColumn("is_row", F.lit(False)).withColumn(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1))).withColumn(
        "cell", F.col("first") + block * F.col("stripes") + F.col("cell")).select(columns).unionByName(
        rows.join(sizes, "size").withColumn("is_row", F.lit(True)).withColumn("scores", F.lit(None).cast("array<long>")).withColumn(
            "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
            "cell", F.col("first") + F.col("cell") * F.col("stripes") + stripe).select(columns))
    met = dealt.repartitionByRange(max(cells, 1), "cell").sortWithinPartitions("cell", "is_row").mapInPandas(
        _streamed(windows, wanted), "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _stored(vectors: DataFrame, scale: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                whole = np.floor(scale * np.stack(part["embedding"].to_list()).astype(float)).astype(np.int64)
                codes, lengths = encode(whole)
                yield pd.DataFrame({"vec_id": part["vec_id"], "label": part["label"], "size": size,
                                    "vector": [v.tobytes() for v in whole], "bits": [c.tobytes() for c in codes],
                                    "lengths": [v.tobytes() for v in lengths]})

    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & (F.size("embedding") > 0)
    ship_package(vectors.sparkSession)
    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and label is not null").where(usable).mapInPandas(rows, _STORED)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score clearly lower.

    ``vectors`` needs vec_id, label and embedding; other columns are ignored.  ``is_anchor`` is a
    condition on vec_id.  A component x counts as floor(``scale`` * x), and a row's score is its inner
    product with the anchor; higher scores come first, then smaller ids.  An anchor's positives are its
    first ``positives`` other rows of the same label.  Negatives score between the two ``percent`` of
    the positive's score.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.

    Rows without an id or label and vectors that are null, empty or hold null, non-finite or very
    large components (2**20 or more) take no part, and vectors meet only others of their length.
    Repeated rows are ranked one by one, but an id is an anchor only once and never its own partner.
    """
    stored = cut_lineage(_stored(vectors, scale))
    fields = ["label", "size", "vector", "bits", "lengths"]
    anchors = stored.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct(*fields)).alias("row")).select("vec_id", "row.*")
    anchors = cut_lineage(anchors)
    rows = {r["size"]: r["count"] for r in stored.groupBy("size").count().collect()}
    counts = [(r["size"], r["count"], rows[r["size"]]) for r in anchors.groupBy("size").count().collect()]
    near = cut_lineage(_search(anchors.withColumn("scores", F.lit(None).cast("array<long>")), stored, counts, None, positives))
    scores = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))
    aimed = anchors.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("scores", F.col("near.score")).drop("near")
    found = _search(aimed, stored, counts, percent, negatives)
    return near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score")).join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
