"""Licences, benchmark items and page addresses against plain Python versions."""

import os
import re
import textwrap

from pyspark.sql import functions as F

from carelens.llm import licenses, urls
from carelens.llm.contamination import find_items


def test_licenses_in_any_spelling(spark):
    mit = licenses.TEXTS["MIT"]
    rows = [(1, "MIT Licence\n\nCopyright (c) 2020 Someone\n\n" + mit.replace("sublicense", "sub-licence").upper()),
            (2, "Text.\nReleased under the MIT Licence!\n(c) 2021 me\nThis work is licensed under the GNU General Public License, version 3."),
            (3, None), (4, ""), (5, "The MIT license is short."), (None, "SPDX-License-Identifier: Apache-2.0"), (7, "word under " * 100000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit(1)).withColumn("part", F.lit(1))
    got = sorted((r.doc_id or 0, r.scope, r.part, r.license) for r in licenses.find_licenses(docs).collect())
    assert got == [(0, "text", 0, "Apache-2.0"), (1, "text", 0, "MIT"), (2, "line", 1, "MIT"), (2, "line", 3, "GPL-3.0")]
    for texts in (*licenses.NAMES.values(), licenses.TEXTS.values()):
        assert all(any(mark in f"licensed under {t}".lower() for mark in licenses.MARKS) for t in texts)
    assert all(any(mark in t.lower() for mark in licenses.MARKS) for t in licenses.TEXTS.values())


def test_licence_line_that_begins_with_copyright(spark):
    # The holder is made up for the test.
    isc = "ISC License\n\nCopyright Example Ltd\n\n" + licenses.TEXTS["ISC"].replace("above copyright notice", "above\ncopyright notice")
    found = licenses.find_licenses(spark.createDataFrame([(1, isc)], "doc_id long, text string")).collect()
    assert ("text", "ISC") in {(r.scope, r.license) for r in found}


def test_full_licence_texts_wrapped_at_any_width(spark):
    texts = [*licenses.TEXTS.items(), *licenses.full_texts()]
    assert {name for name, _ in texts} == set(licenses.NAMES) - {"AGPL-3.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0"}

    def wrapped(text, width):
        # Statements such as "Copyright (c) 2020 Someone" stay on their own line.
        parts = [p if re.search(r"copyright [(\[]", p, re.I) else textwrap.fill(p, width, initial_indent="  ", break_long_words=False) for p in text.split("\n\n")]
        return "\n\n".join(parts)

    rows = [(i * 1000 + width % 1000, wrapped(text, width)) for i, (_, text) in enumerate(texts) for width in (*range(40, 100, 3), 10**6)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("scope = 'text'").collect()
    assert {i for i, _ in rows} - {r.doc_id for r in found} == set()
    assert all(texts[r.doc_id // 1000][0] == r.license for r in found)


def test_licences_as_they_are_usually_copied(spark):
    isc, texts = licenses.TEXTS["ISC"], dict(licenses.full_texts())
    isc = isc.replace("above copyright notice", "above\ncopyright notice")
    bsd = texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Ltd nor").replace("3. Neither", "* Neither")
    # The holders are made up for the test.
    rows = [(1, "ISC License\n\nCopyright Example Ltd\n\n" + isc), (2, "Copyright (c) 2020, Example Ltd\nAll rights reserved.\n\n" + bsd),
            (3, texts["Apache-2.0"].partition("   APPENDIX")[0]), (4, texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                                                                                             "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("scope = 'text'").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "ISC"), (2, "BSD-3-Clause"), (3, "Apache-2.0"), (4, "GPL-2.0")]


def plain_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_items_equal_comparison_of_all_pairs(spark, tiny_dir):
    docs, items = (spark.read.parquet(os.path.join(tiny_dir, f"{t}.parquet")).select(k, "text")
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    some = [r.text for r in items.limit(3).collect()]
    words = some[0].split()
    docs = docs.unionByName(spark.createDataFrame(
        [(9001, "x " * 20000 + some[1].upper()), (9002, " ".join(words[:len(words) * 9 // 10])), (9003, " ".join(words[:len(words) // 2])),
         (9004, None), (9005, ""), (9006, "Short item!"), (9007, "a short item here"), (9001, some[2]), (None, some[0])], "doc_id long, text string"))
    items = items.unionByName(spark.createDataFrame([(901, None), (902, " "), (903, "short ITEM"), (None, some[0])], "item_id long, text string"))
    known = {r.item_id: plain_shingles(r.text) for r in items.collect() if r.item_id is not None}
    expected = set()
    for r in docs.where("doc_id is not null").collect():
        found = plain_shingles(r.text)
        expected |= {(r.doc_id, i) for i, s in known.items() if s and 100 * len(s & found) >= 80 * len(s)}
    clashing = docs.withColumn("item_id", F.lit(1)).withColumn("whole", F.lit(1))
    assert {(r.doc_id, r.item_id) for r in find_items(clashing, items).collect()} == expected and len(expected) > 3
    assert find_items(docs, items.limit(0)).count() == find_items(docs.limit(0), items).count() == 0


def plain_verdict(url, listed):
    at = url.find("://") if url else -1
    rest = url[at + 3:] if at >= 0 else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "block" if listed(host) else "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_rules_and_list(spark, tiny_dir):
    """The address list is extended with made-up hosts, a third of them listed."""
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/en/1?x", "a://b://c/d", "x://com/fr/", "x://notcom/fr/", "x://É.COM/de/a#b",
           "x://example.org/es", "x://h?q=/de/", "x://h#/", "x://a.org"] + [f"http://bad{i % 3}x{i}.net/p" for i in range(3000)]
    pages = spark.read.parquet(os.path.join(tiny_dir, "pages.parquet")).select("page_id", "url").unionByName(
        spark.createDataFrame([(10000 + i, u) for i, u in enumerate(odd)], "page_id long, url string"))
    found = urls.judge_urls(pages.withColumn("key", F.lit(1)).withColumn("listed", F.lit(1)), F.col("key").contains("bad0"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {r.page_id: plain_verdict(r.url, lambda host: "bad0" in host) for r in pages.collect()}
    assert urls.judge_urls(pages.limit(0), F.lit(True)).count() == 0
