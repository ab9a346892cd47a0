"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents are linked when they share a key, such as their text.  They start in shards drawn at random.
In each step the documents that a key has in one shard ask to join the shard that holds most of the
key's documents.  How many may move from one shard to another depends on how many come back in
exchange and on the room left there, so no shard outgrows its quota.  Documents without links fill the
shards up afterwards, to within one row of each other.

Steps work on counts per key and part, so a key with a third of all documents is a few rows there, and
no task ever gathers its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.joins import small_or_joined
from carelens.session import cut_lineage
from carelens.sources.tables import read_table

# Requests are granted in so many lots for each pair of shards.
LOTS = 1024
# The documents of one key in one shard move in up to so many parts.
PARTS = 16
# A key with more than this part of a shard's rows is large.
LARGE = 32


def _quotas(rows: int, shards: int) -> list[int]:
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def _choice(by: Column, values: list[int]) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), by + 1)


def _filled(number: Column, room: list[int]) -> Column:
    """The shard of row ``number`` when rows fill the ``room`` of one shard after the other."""
    return sum(((number >= sum(room[:shard])).cast("int") for shard in range(1, len(room))), F.lit(0))


def _granted(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """Rows that may move between each pair of shards: even exchanges, then what there is room for."""
    granted = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    for shard, free in enumerate(room):
        more = {pair: n - granted[pair] for pair, n in wanted.items() if pair[1] == shard}
        total = sum(more.values())
        for pair, n in more.items():
            granted[pair] += min(n, n * max(free, 0) // max(total, 1))
    return granted


def propagate(units: DataFrame, quotas: list[int]) -> DataFrame:
    """Move ``units`` (key, home, shard, rows) between shards until no request can be granted.

    Every move joins a larger part of its key's rows, so the number of links cut falls with each step
    and the steps come to an end.  A shard that can take little of what is asked is closed, and the
    next largest part of a key then attracts the others.
    """
    step, closed = 0, set()
    while True:
        # At most one part for each shard; equal ones are told apart by a new hash in
        # each step, so that as many rows are drawn one way as the other and can be exchanged.
        held = units.groupBy("key", "shard").agg(F.sum("rows").alias("held"))
        parts = held.groupBy("key").agg(F.collect_list(F.struct("held", F.xxhash64("key", "shard", F.lit(step)).alias("tie"), "shard")).alias("parts"))
        best = F.array_max(F.filter("parts", lambda part: (part["shard"] == F.col("shard")) | ~part["shard"].isin(*closed)))
        asked = cut_lineage(units.join(parts, "key").select("key", "home", "shard", "rows", best["shard"].alias("goal"), F.pmod(
            F.xxhash64("key", "home", F.lit(step)), F.lit(LOTS)).alias("lot")))
        lots = asked.where("shard <> goal").groupBy("shard", "goal", "lot").agg(F.sum("rows").alias("rows"))
        lots = cut_lineage(lots.withColumn("up_to", F.sum("rows").over(Window.partitionBy("shard", "goal").orderBy("lot"))))
        wanted = {(r.shard, r.goal): r.up_to for r in lots.groupBy("shard", "goal").agg(F.max("up_to").alias("up_to")).collect()}
        granted = _granted(wanted, [quota - load for quota, load in zip(quotas, _load(asked, len(quotas)))])
        full = {goal for _, goal in wanted if 16 * _sum_to(granted, goal) < _sum_to(wanted, goal)}
        limits = asked.sparkSession.createDataFrame([(*pair, n) for pair, n in granted.items()], "shard int, goal int, granted long")
        moving = cut_lineage(lots.join(F.broadcast(limits), ["shard", "goal"]).where("up_to <= granted").select(
            "shard", "goal", "lot", F.lit(True).alias("moves")))
        if moving.isEmpty() and full <= closed:
            return asked.select("key", "home", "shard", "rows")
        units = asked.join(F.broadcast(moving), ["shard", "goal", "lot"], "left").select(
            "key", "home", F.when(F.col("moves"), F.col("goal")).otherwise(F.col("shard")).alias("shard"), "rows")
        step, closed = step + 1, closed | full


def _load(units: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r.rows for r in units.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def _sum_to(rows: dict[tuple[int, int], int], goal: int) -> int:
    return sum(n for (_, to), n in rows.items() if to == goal)


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``position``: 0, 1, 2, ... in the order of the partitions and of the rows in them."""
    rows = cut_lineage(rows.withColumn("_at", F.monotonically_increasing_id()))
    part, own = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    # One row for each partition.
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("position", F.col("_start") + own).drop("_at", "_part", "_start")


def balanced_shards(docs: DataFrame, shards: int = 8, key: Column | None = None) -> DataFrame:
    """Deal ``docs`` into ``shards`` whose row counts differ by one at most.

    ``docs`` needs doc_id and text; other columns are ignored.  Documents with an equal ``key``, by
    default their text, stay together as far as the quotas allow; those with a null key have no links.
    Returns one row per document: doc_id, size (UTF-8 bytes of the text and one more), text_crc32,
    shard (from 0) and slot, its place there, gapless from 0.  Null texts count as empty; repeated
    rows and rows without a doc_id are dealt like any other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("key") if key is None else F.when(key.isNotNull(), F.xxhash64(key)).alias("key"))
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("home", F.pmod(F.xxhash64("row"), F.lit(shards * PARTS)).cast("int"))
    units = rows.where("key is not null").groupBy("key", "home").agg(F.count("*").alias("rows"))
    linked = units.groupBy("key").agg(F.sum("rows").alias("all_rows")).where("all_rows > 1")
    units, count = cut_lineage(units.join(linked, "key")), rows.count()
    # The largest keys choose first; the others start where these leave room.
    large, quotas, settled = F.col("all_rows") > count // (shards * LARGE), _quotas(count, shards), []
    room = quotas
    for some in (units.where(large), units.where(~large)):
        drawn = F.pmod(F.xxhash64("key", "home"), F.lit(max(sum(room), 1)))
        settled.append(propagate(some.withColumn("shard", _filled(drawn, room)), room))
        room = [max(free - own, 0) for free, own in zip(room, _load(settled[-1], shards))]
    units = settled[0].unionByName(settled[1])
    load = _load(units, shards)

    # Linked rows first, by shard; those beyond a quota and all others then fill the room that is left.
    placed = rows.join(small_or_joined(units.select("key", "home", "shard")), ["key", "home"], "left")
    placed = placed.withColumn("shard", F.coalesce("shard", F.lit(shards)))
    placed = _numbered(placed.repartitionByRange("shard", "key", "row").sortWithinPartitions("shard", "key", "row"))
    starts = [sum(load[:shard]) for shard in range(shards + 1)]
    beyond = [max(0, own - quota) for own, quota in zip(load, quotas)]
    room = [max(0, quota - own) for own, quota in zip(load, quotas)]
    place = F.col("position") - _choice(F.col("shard"), starts)
    stays = (F.col("shard") < shards) & (place < _choice(F.col("shard"), [*quotas, 0]))
    # Numbers of the rows that fill room: first those beyond each shard's quota, then the unlinked ones.
    spare = place - _choice(F.col("shard"), [*quotas, 0]) + _choice(F.col("shard"), [sum(beyond[:shard]) for shard in range(shards + 1)])
    target = _filled(spare, room)
    taken = [min(own, quota) - sum(room[:shard]) for shard, (own, quota) in enumerate(zip(load, quotas))]
    return placed.select("doc_id", "size", "text_crc32", F.when(stays, F.col("shard")).otherwise(target).alias("shard"),
                         F.when(stays, place).otherwise(spare + _choice(target, taken)).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shards with equal numbers of rows."""
    return balanced_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
