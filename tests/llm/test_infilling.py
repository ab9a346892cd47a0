"""Fill-in-the-middle examples against cutting plain strings."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelens.llm import infilling


def plain_example(doc_id, text):
    text, h = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    form = "spm" if h4 % 100 < 20 else "psm"
    return len(text), form, low, high - low, suffix + prefix + middle if form == "spm" else prefix + suffix + middle


def test_equals_cutting_strings(spark):
    texts = ["plain ascii", "é", "naïve café 漢字 😀 end", "😀" * 50, "a<P>b", "<S", "x<", None, "", "<<S<M", "word é " * 100000, " \n\t\0"]
    rows = [(i, texts[i % len(texts)]) for i in range(240)] + [(None, "no id"), (3, "é"), (3, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash")).withColumn("n", F.lit(-1))
    found = infilling.fill_in_middle(docs).withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found] == [(i, *plain_example(i, t)) for i, t in rows]
    assert [r.restored for r in found] == [t or "" for _, t in rows]
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_by_bytes_keep_characters_whole(spark):
    rows = [(i, "ab漢é😀" * (i % 7)) for i in range(100)]
    found = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), by_bytes=True)
    found = found.withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert [r.restored for r in found] == [t for _, t in rows]
    assert len({r.prefix_chars for r in found}) > 10


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=30))
def test_index_equals_encoding_each_prefix(text):
    index = infilling.CharacterIndex(text.encode())
    ends = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert index.length == len(text) and [index.byte_at(i) for i in range(len(text) + 1)] == ends
    assert [index.char_at(b) for b in range(ends[-1] + 1)] == [max(i for i, e in enumerate(ends) if e <= b) for b in range(ends[-1] + 1)]
