"""Fill-in-the-middle examples: each text cut into prefix, middle and suffix, which change places.

Texts are cut at code points but held as UTF-8 bytes.  ``CharacterIndex`` records only the multibyte
characters of a text, so a cut in plain ASCII is arithmetic and any other one a binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import ship_package
from carelens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class CharacterIndex:
    """Where the characters of a UTF-8 text start, stored as exceptions from one byte each."""

    def __init__(self, text: bytes):
        starts = np.empty(0, np.int64)
        excess = starts
        if not text.isascii():
            codes = np.frombuffer(text, np.uint8)
            starts = np.flatnonzero(codes >= 0xC0)
            # Bytes beyond the first: one from 0xC0 on, two from 0xE0 on, three from 0xF0 on.
            excess = np.searchsorted([0xE0, 0xF0], codes[starts], side="right") + 1
        self.before = np.append(0, np.cumsum(excess))
        self.bytes, self.chars = starts, starts - self.before[:-1]
        self.length = len(text) - int(self.before[-1])

    def byte_at(self, char: int) -> int:
        """The byte where character number ``char`` starts."""
        return char + int(self.before[np.searchsorted(self.chars, char)])

    def char_at(self, byte: int) -> int:
        """The character that holds byte number ``byte``."""
        earlier = np.searchsorted(self.bytes, byte)
        inside = byte - int(self.before[earlier])
        # Within a multibyte character the plain difference runs ahead of it.
        return inside if not earlier else max(inside, int(self.chars[earlier - 1]) + (byte >= self._end(earlier - 1)))

    def _end(self, exception: int) -> int:
        return int(self.bytes[exception] + 1 + self.before[exception + 1] - self.before[exception])


def arranged(text: bytes, form: str, first: int, second: int, by_bytes: bool = False) -> tuple[int, int | None, int | None, bytes]:
    """(characters, those of the prefix, those of the middle, output) of one text.

    The cuts fall after ``first`` and ``second`` modulo one more than the number of characters; or of
    bytes, and are then moved back to the start of a character.
    """
    index = CharacterIndex(text)
    if form == "plain":
        return index.length, None, None, text
    units = (len(text) if by_bytes else index.length) + 1
    low, high = sorted((first % units, second % units))
    if by_bytes:
        low, high = index.char_at(low), index.char_at(high)
    start, end = index.byte_at(low), index.byte_at(high)
    prefix, middle, suffix = PREFIX.encode() + text[:start], MIDDLE.encode() + text[start:end], SUFFIX.encode() + text[end:]
    return index.length, low, high - low, b"".join((suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, moved: int = 90, suffix_first: int = 20, by_bytes: bool = False) -> DataFrame:
    """Turn texts into fill-in-the-middle examples: doc_id, n, form, prefix_chars, middle_chars, output.

    ``docs`` needs doc_id and text; other columns are ignored.  ``moved`` percent of the texts are cut
    at two points drawn from a hash of ``seed`` and doc_id, uniformly over characters, or over bytes if
    ``by_bytes``.  Of these, ``suffix_first`` percent have form spm (suffix, prefix, middle) and the
    others psm; each part follows its mark.  The rest keep their text, as do empty texts and those
    that hold a mark themselves: form plain, with null for prefix_chars and middle_chars.

    ``n`` counts the text's characters (code points).  Null texts count as empty, and bytes that are
    no valid UTF-8 become replacement characters.  Repeated rows give equal results; rows without a
    doc_id are all cut by the same hash.
    """
    @F.pandas_udf("n long, prefix_chars long, middle_chars long, output binary")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, forms, first, second in batches:
            rows = [arranged(*row, by_bytes) for row in zip(texts, forms, first, second)]
            yield pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars", "output"]).astype(
                {"prefix_chars": "Int64", "middle_chars": "Int64"})

    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    whole = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draws[2] % 100 >= moved)
    form = F.when(whole, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.cast("binary").alias("text"), form.alias("form"), draws[0].alias("first"), draws[1].alias("second"))
    return rows.select("doc_id", "form", cut("text", "form", "first", "second").alias("cut")).select(
        "doc_id", "cut.n", "form", "cut.prefix_chars", "cut.middle_chars", F.col("cut.output").cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an example."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was cut, with digests of the example and of the text restored from it."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
