"""Allow and block decisions for page addresses.

Explicit rules come first, the longest that fits.  All other addresses are judged by whether
their host is on a block list.  The list is held as a cascade of Bloom filters: the first holds
the listed hosts, the second those other hosts of the corpus that the first takes for listed,
the third the listed hosts that the second takes for others, and so on until no error is left.
As the cascade is built over all hosts that occur, its answers are exact, and pages are judged
by looking at a few bits instead of a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import scalar
from carelens.session import cut_lineage
from carelens.sources.tables import read_table

# (verdict, host, path): a rule fits the host and its subdomains if the path starts with its own.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
# Words of a host's labels that put it on the block list.
BLOCKED_WORDS = ("adult", "ads", "bet", "bets", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "slots",
                 "spam", "viagra", "warez", "xxx")
# The cascade travels with the plan; beyond this many bits in one filter (32 MB) hosts are joined.
MOST_BITS = 1 << 28


def host_of(url: str | Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str | Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_for(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, both null if none does."""
    rule = verdict = F.when(F.lit(False), "")
    for decision, site, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        rule, verdict = rule.when(fits, site + start), verdict.when(fits, decision)
    return rule, verdict


def _bit(key: Column, level: int, turn: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), F.lit(turn), key), F.lit(bits))


def _passes(stored: Column, key: Column, level: int, turns: int, bits: int) -> Column:
    """Whether all bits of ``key`` are set in the filter ``stored``, an array of 64-bit words."""
    passed = F.lit(True)
    for turn in range(turns):
        at = _bit(key, level, turn, bits)
        word = F.get(stored, F.shiftright(at, 6).cast("int"))
        passed = passed & (F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return passed


def _filter_words(keys: DataFrame, level: int, turns: int, bits: int) -> DataFrame:
    """One row with the filter over ``keys`` as an array of 64-bit words."""
    at = F.explode(F.array(*[_bit(F.col("key"), level, turn, bits) for turn in range(turns)]))
    one = F.expr("shiftleft(1L, cast(at & 63 as int))")
    filled = keys.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("place")).agg(F.bit_or(one).alias("word"))
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("word"))
    whole = filled.unionByName(empty).groupBy("place").agg(F.bit_or("word").alias("word"))
    return whole.agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda e: e["word"]).alias("words"))


def listed_by_cascade(universe: DataFrame, key: Column) -> Column | None:
    """Whether ``key`` is listed, exact for every key of ``universe`` (key, listed: boolean).

    Returns null instead of a column if a filter would be larger than MOST_BITS.
    """
    wanted, others = universe.where("listed"), universe.where("not listed")
    n_wanted, n_others = wanted.count(), others.count()
    levels = []
    while n_wanted:
        # The first filter errs for about as many others as there are keys; later ones for half.
        turns = 1 if levels else max(1, round(math.log2(max(2.0, n_others / n_wanted))))
        bits = 64 * math.ceil(n_wanted * turns / math.log(2) / 64)
        if bits > MOST_BITS:
            return None
        level = len(levels)
        stored = scalar(cut_lineage(_filter_words(wanted, level, turns, bits)), "words")
        levels.append(_passes(stored, key, level, turns, bits))
        errors = cut_lineage(others.where(_passes(stored, F.col("key"), level, turns, bits)))
        wanted, others, n_wanted, n_others = errors, wanted, errors.count(), n_wanted
    # A key is listed if the first filter that turns it away is one of those over other hosts.
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(levels[level], answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, blocked: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Decide for each page whether its address is allowed.

    ``pages`` needs page_id and url; other columns are ignored.  ``blocked`` says of a column
    ``key``, a host, whether it is on the block list.  Returns one row per input row: page_id,
    host, path, rule (host and path of the rule that fits best, or null) and verdict (allow or
    block).  Addresses that are null or lack :// have an empty host and path and are allowed.
    """
    split = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    universe = cut_lineage(split.select(F.col("host").alias("key")).distinct().withColumn("listed", F.coalesce(blocked, F.lit(False))))
    listed = listed_by_cascade(universe, F.col("host"))
    if listed is None:
        split = split.join(universe.withColumnRenamed("key", "host"), "host")
        listed = F.col("listed")
    rule, verdict = rule_for(rules, F.col("host"), F.col("path"))
    return split.select("page_id", "host", "path", rule.alias("rule"),
                        F.coalesce(verdict, F.when(listed, "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages; hosts with a blocked word in their name are on the block list."""
    blocked = F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, BLOCKED_WORDS)))
    return judge_urls(read_table(spark, data_dir, "pages"), blocked)
