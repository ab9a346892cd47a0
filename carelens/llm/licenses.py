"""Licence texts and notices, found by digests of their canonical form.

Case, punctuation, copyright lines and spelling variants are removed before a text is hashed, so
one digest stands for all ways in which a licence is usually copied.  Whole documents and their
single lines are looked up in the table of known digests.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.tables import read_table

# Names under which licences are mentioned in notices such as "Released under the ... ."
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPLv3"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
}

# Short licences and notices; the full texts of longer ones are files in license_texts.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
}

# Where a text's preface ends and where what follows its terms begins; many copies lack either.
PREFACE_ENDS = ("\nCreative Commons Attribution", "\nStatement of Purpose")
TERMS_END = ("END OF TERMS AND CONDITIONS", "Exhibit A - Source Code Form License Notice", "\n=====")

# Ways to open a notice; all count as the last one.
OPENINGS = ("this work is licensed under", "this project is licensed under", "this software is licensed under", "this file is part of and licensed under",
            "released under", "distributed under", "available under", "published under", "spdx license identifier", "license", "licensed under")
# Spelling variants and what they become.
SPELLINGS = (("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"),
             ("merchantibility", "merchantability"), ("favour", "favor"), ("and or", "or"), ("noncommercial", "non commercial"),
             ("v2 0", "version 2 0"), ("v3 0", "version 3 0"), (" http ", " "), (" https ", " "), (" www ", " "))
# Parts that differ between copies of one licence, and what they become: numbers of conditions, names of holders, addresses.
FILLED_IN = (
    (" (?:[0-9a-c]|i{1,3}) (redistributions (?:of source|in binary)|neither the name of) ", " $1 "),
    (" neither the name of .{1,200}? nor the names of (?:its )?contributors ", " neither the name of the holder nor the names of contributors "),
    (" software is provided by .{1,200}? as is and any express ", " software is provided by the holder as is and any express "),
    (" in no event shall .{1,200}? be liable for any direct ", " in no event shall the holder be liable for any direct "),
    (" (?:51 franklin|59 temple|675 mass) .{1,60}? usa ", " "),
    (" if not (?:write to the free software foundation inc|see gnu org licenses) ", " if not "))
# What follows the word copyright within licence texts; anything else after it at the start of a line is a holder or year.
NO_HOLDER = ("also", "and", "are", "disclaimer", "doctrines", "for", "holders?", "if", "including", "interest", "laws?", "license", "licence", "like",
             "line", "more", "notices?", "on", "or", "owners?", "ownership", "patent", "permission", "resulting", "statement", "the software", "then",
             "those", "treaty")


# Every known text holds one of these, so passages without them need no digest.
MARKS = ("licen", "permission", "under", "redistributions of source")


def _marked(text: Column) -> Column:
    return F.greatest(*[F.contains(text, F.lit(mark)) for mark in MARKS])


def _words(line: Column) -> Column:
    """The words of one lower-case line; nothing for a statement of who holds the copyright."""
    plain = F.regexp_replace(line, r"[^\p{L}\p{N}©&]+", " ")
    holder = "(?:c )?copyright (?!(?:" + "|".join(NO_HOLDER) + ")(?: |$)|$)"
    plain = F.regexp_replace(plain, f"^ ?(?:{holder}|c [0-9]{{4}}|©|all rights reserved).*$", "")
    return F.replace(plain, F.lit("&"), F.lit(" and "))


def _digest(words: Column) -> Column:
    """The digest of canonical words, with one spelling each and one way to open a notice."""
    plain = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), " {2,}", " ")
    for variant, usual in SPELLINGS:
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    for variant, usual in FILLED_IN:
        plain = F.regexp_replace(plain, variant, usual)
    opening = "^ *(?:" + "|".join(sorted(OPENINGS, key=len, reverse=True)) + ") (?:the |a )?"
    plain = F.regexp_replace(F.trim(F.regexp_replace(plain, opening, "licensed under ")), " +", " ")
    # Never null, so that joins on it need no filter that would work it out twice.
    return F.coalesce(F.sha2(plain, 256), F.lit(""))


def _passages(docs: DataFrame, *kept: str) -> DataFrame:
    """One row per text and, where it has several, per line: scope, part and digest."""
    texts = docs.select(*kept, F.lower(F.trim("text")).alias("text")).where(_marked(F.col("text")))
    lines = texts.select(*kept, F.split("text", "\n").alias("lines"))
    whole = F.struct(F.lit(-1).alias("part"), F.array_join(F.transform("lines", _words), " ").alias("words"))
    single = F.filter(F.transform("lines", lambda line, i: F.struct(i.alias("part"), line.alias("words"))),
                      lambda found: (F.size("lines") > 1) & _marked(found["words"]))
    single = F.transform(single, lambda found: F.struct(found["part"].alias("part"), _words(found["words"]).alias("words")))
    found = lines.select(*kept, F.explode(F.concat(F.array(whole), single)).alias("p"))
    return found.select(*kept, F.when(F.col("p.part") < 0, "text").otherwise("line").alias("scope"),
                        F.greatest("p.part", F.lit(0)).alias("part"), _digest(F.col("p.words")).alias("digest"))


def full_texts() -> list[tuple[str, str]]:
    """(license, text) of all licences whose full text is known."""
    folder = files("carelens.llm") / "license_texts"
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in sorted(folder.iterdir(), key=lambda f: f.name)]


def _copies(text: str) -> set[str]:
    """The text with and without its preface and what follows its terms."""
    starts = {0, *[text.index(mark) for mark in PREFACE_ENDS if mark in text]}
    ends = {len(text), *[text.rindex(mark) + len(mark) * drop for mark in TERMS_END if mark in text for drop in (0, 1)]}
    return {text[start:end] for start in starts for end in ends}


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license) of all texts, their titles included, and of all notices."""
    texts = [*TEXTS.items(), *full_texts()]
    rows = [(copy, name) for name, text in texts for copy in _copies(text)]
    # Long texts carry their titles themselves.
    rows += [(f"{title}\n\n{text}", name) for name, text in texts if len(text) < 3000 for title in NAMES[name]]
    rows += [(f"licensed under {phrase}", name) for name, phrases in NAMES.items() for phrase in phrases]
    table = spark.createDataFrame(rows, "text string, license string")
    return _passages(table, "license").where("scope = 'text'").select("digest", "license").distinct()


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences that documents consist of or carry as a line.

    ``docs`` needs doc_id and text; other columns are ignored.  ``known`` (digest, license)
    defaults to the licences of this module.  Returns one row per find: doc_id, scope (text or
    line), part (the line's number, from 0) and license.  Null and empty texts have none; repeated rows are found as often as they occur.
    """
    known = known if known is not None else known_digests(docs.sparkSession)
    return _passages(docs, "doc_id").join(known, "digest").select("doc_id", "scope", "part", "license")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
