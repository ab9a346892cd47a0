"""Exact near-duplicate search among embedding vectors.

Vectors of length one with a cosine of at least c lie within sqrt(2 - 2 c) of each other.  A few
vectors serve as pivots, and every vector belongs to the cell of its nearest pivot.  A pair that
close can only be split between two cells if each vector lies near the border of both; by the
triangle inequality such vectors are copied into the neighbouring cell with the lower number.
Each cell then finds its pairs on its own.  Equal vectors are compared once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.session import cut_lineage, ship_package
from carelens.sources.tables import read_table

# Vectors without any clusters lie near most borders and are copied into most cells.  The number of
# cells therefore grows with the square root of that of the vectors: twice as many for four times
# the vectors, and two for this many.
VECTORS_PER_CELL = 4096
# Two blocks meet in one task: so many vectors, fewer if they are long.
BLOCK_ROWS, BLOCK_VALUES = 32768, 1 << 21
# Numbers that a task works on at once.
PIECE_VALUES = 1 << 21


def _unit(vectors) -> np.ndarray:
    rows = np.array([np.asarray(v, float) for v in vectors])
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _marked(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, mark1, mark2): a fingerprint of each vector; null marks if it links with nothing."""
    def marks(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for vector in batch:
                values = np.array([], float) if vector is None else np.array([np.nan if v is None else v for v in vector], float)
                if len(values) and np.isfinite(values).all() and values.any():
                    digest = hashlib.blake2b((values + 0.0).tobytes(), digest_size=16).digest()
                    found.append(np.frombuffer(digest, np.int64).tolist())
                else:
                    found.append((None, None))
            yield pd.DataFrame(found, columns=["mark1", "mark2"], dtype="Int64")

    ship_package(vectors.sparkSession)
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("embedding")).withColumn(
        "mark", F.pandas_udf(marks, "mark1 long, mark2 long")("embedding")).select("vec_id", "embedding", "mark.*")


def _placed(reach: float, pivots: dict[int, np.ndarray]):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apart = {size: np.sqrt(np.maximum(2.0 - 2.0 * points @ points.T, 0.0)) for size, points in pivots.items()}
        for batch in batches:
            for size, alike in batch.groupby(batch["embedding"].map(len)):
                points = pivots[size]
                # Each vector may be copied into every cell.
                step = max(1, PIECE_VALUES // (len(points) * size))
                for part in (alike.iloc[start:start + step] for start in range(0, len(alike), step)):
                    near = 2.0 - 2.0 * _unit(part["embedding"]) @ points.T
                    home = near.argmin(axis=1)
                    # Twice the distance to the border between two cells, times that between their pivots.
                    border = near - near[np.arange(len(part)), home][:, None]
                    row, cell = np.nonzero((border <= 2 * reach * apart[size][home] + 1e-9) & (np.arange(len(points)) < home[:, None]))
                    row, cell = np.append(row, np.arange(len(part))), np.append(cell, home)
                    out = part.iloc[row].assign(size=size, cell=cell, own=np.arange(len(row)) >= len(row) - len(part))
                    yield out[["vec_id", "copies", "embedding", "size", "cell", "own"]]

    return rows


def _close_pairs(units: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all pairs of ``left`` and ``right`` with a cosine of ``least`` or more, by i."""
    rough = units.astype(np.float32)
    other, step = rough[right].T, max(1, PIECE_VALUES // len(right))
    for start in range(0, len(left), step):
        cosines = rough[left[start:start + step]] @ other
        i, j = np.nonzero(cosines >= least - 1e-4)
        close = cosines[i, j] >= least + 1e-4
        i, j = left[start + i], right[j]
        # Only pairs at the very limit need more digits.
        doubtful = np.flatnonzero(~close)
        for part in np.array_split(doubtful, 1 + len(doubtful) * units.shape[1] // PIECE_VALUES):
            close[part] = np.einsum("ij,ij->i", units[i[part]], units[j[part]]) >= least
        # Within one block each vector meets itself.
        close &= i != j
        yield i[close], j[close]


def _pairs_of(least: float):
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a cell: their number for each vector, and one tree over each linked part."""
        left, right = np.flatnonzero(rows["side"] != 1), np.flatnonzero(rows["side"] != 0)
        if not len(left) or not len(right):
            return pd.DataFrame({"vec_id": [], "links": [], "linked_to": []})
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        links, root, members = np.zeros(len(rows), np.int64), np.arange(len(rows)), {}
        for i, j in _close_pairs(_unit(rows["embedding"]), left, right, least):
            np.add.at(links, i, copies[j])
            # Within one block each pair turns up from both sides.
            if len(left) < len(rows):
                np.add.at(links, j, copies[i])
            starts = np.flatnonzero(np.diff(i, prepend=-1))
            for one, near in zip(i[starts], np.split(j, starts[1:])):
                if (root[near] == root[one]).all():
                    continue
                # The smaller parts join the largest one.
                *smaller, whole = sorted((members.pop(p, [p]) for p in np.unique(root[np.append(near, one)]).tolist()), key=len)
                name = int(root[whole[0]])
                for part in smaller:
                    root[part] = name
                    whole.extend(part)
                members[name] = whole
        return pd.DataFrame({"vec_id": ids, "links": links, "linked_to": ids[root]})[links > 0]

    return pairs


def embedding_groups(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link all vectors with a cosine of ``least`` or more and group them.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  Returns one row per input
    row: vec_id, n_links (other rows linked directly), component_id (the smallest vec_id reachable
    by links) and kept (whether that is its own).  Vectors that are null, empty, zero or hold null
    or non-finite components link with nothing, nor do vectors of different lengths or rows
    without a vec_id.  Repeated rows are linked with each other.
    """
    spark = vectors.sparkSession
    marked = cut_lineage(_marked(vectors))
    groups = marked.where("vec_id is not null and mark1 is not null").groupBy("mark1", "mark2").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    groups = cut_lineage(groups)
    distinct = marked.join(groups.withColumnRenamed("first_id", "vec_id"), ["mark1", "mark2", "vec_id"]).dropDuplicates(
        ["mark1", "mark2"]).select("vec_id", "copies", "embedding")
    distinct = cut_lineage(distinct)
    order, pivots = F.xxhash64("vec_id"), {}
    for size, count in distinct.groupBy(F.size("embedding")).count().collect():
        wanted = math.ceil(2 * math.sqrt(count / VECTORS_PER_CELL))
        chosen = distinct.where(F.size("embedding") == size).orderBy(order, "vec_id").limit(wanted).select("embedding")
        pivots[size] = _unit([r[0] for r in chosen.collect()])
    reach = math.sqrt(max(0.0, 2.0 - 2.0 * least))
    cells = cut_lineage(distinct.mapInPandas(
        _placed(reach, pivots), f"vec_id long, copies long, embedding {dict(distinct.dtypes)['embedding']}, size int, cell int, own boolean"))
    block_rows = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), F.floor(F.lit(BLOCK_VALUES) / F.col("size"))))
    sizes = cells.groupBy("size", "cell").agg(F.count_if("own").alias("homes"), F.count_if(~F.col("own")).alias("guests")).select(
        "size", "cell", *[F.ceil(F.col(c) / block_rows).cast("int").alias(c) for c in ("homes", "guests")])
    # Own blocks meet each other once and all blocks of guests; guests never meet each other.
    block = F.when(F.col("own"), F.pmod(order, F.col("homes"))).otherwise(F.col("homes") + F.pmod(order, F.greatest("guests", F.lit(1)))).cast("int")
    meets = F.when(F.col("own"), F.sequence(F.lit(0), F.col("homes") + F.col("guests") - 1)).otherwise(F.sequence(F.lit(0), F.col("homes") - 1))
    dealt = (cells.join(F.broadcast(sizes), ["size", "cell"]).where("homes > 0").withColumn("block", block).withColumn("other", F.explode(meets))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("side", F.when(F.col("low") == F.col("high"), 2).when(F.col("block") == F.col("low"), 0).otherwise(1)))
    found = cut_lineage(dealt.select("size", "cell", "low", "high", "side", "vec_id", "copies", "embedding").groupBy(
        "size", "cell", "low", "high").applyInPandas(_pairs_of(least), "vec_id long, links long, linked_to long"))
    linked = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    known = groups.withColumnRenamed("first_id", "vec_id").join(linked, "vec_id", "left").join(
        parts.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "mark1", "mark2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "vec_id").alias("component")).where("links > 0")
    usable = F.col("vec_id").isNotNull()
    return marked.select("vec_id", "mark1", "mark2").join(known, ["mark1", "mark2"], "left").select(
        "vec_id", F.when(usable, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(usable, F.coalesce("component", "vec_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))
