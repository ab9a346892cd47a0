"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a sequence of text blocks.  What surrounds a block, how much of it is links and
how long it is say how likely it is content; these costs tie it to one of two terminals.  Blocks
next to each other and blocks close in the page's tree are tied together, less so across the
edge of a menu, advert or the like.  The cheapest cut separates the article from the rest.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import ship_package
from carelens.sources.tables import read_table

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button",
          "option", "canvas", "audio", "video", "datalist"}
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                "th": {"td", "th"}}
# Elements within which an unclosed one is looked for; others end at the next block around them.
_IN_LIST, _IN_TABLE = {"ul", "ol", "dl", "menu", "table", "section", "article"}, {"table"}
SCOPES = {"li": _IN_LIST, "dt": _IN_LIST, "dd": _IN_LIST, "tr": _IN_TABLE, "td": {"tr", "table"}, "th": {"tr", "table"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements, roles and words of class names or ids that mark boilerplate or content.
BOILERPLATE_TAGS = {"nav", "aside", "footer", "header", "form", "dialog", "menu"}
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer header masthead topbar toolbar cookie cookies consent notice alert popup "
    "modal overlay newsletter subscribe subscription signup login share sharing social related recommended teaser widget "
    "comment comments reply replies discussion disqus respond pagination pager copyright legal disclaimer search skip "
    "contentinfo complementary".split())
CONTENT_WORDS = set("article content post entry story main body text".split())
# Words that only say where or how a part is shown: "comment-list" is about comments.
LAYOUT_WORDS = set("left right top bottom inner outer wrapper wrap container box block area list section item items row column col "
                   "fixed sticky mobile desktop bar panel links buttons icons form".split())
# "related-posts" are teasers, "related-work" is not.
TEASER_WORDS = set("related recommended sponsored promoted popular trending".split())
TEASED_WORDS = set("post posts story stories article articles news content reads videos products".split())
# The mark of a header: boilerplate on a page, but part of an article that it stands in.
HEADER = -2
_WORDS = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+")


def _subject(name: str) -> str:
    """The word that says what a class name or id stands for: the last one, as in "article-comments"."""
    words = [w.lower() for w in _WORDS.findall(name)]
    while len(words) > 1 and words[-1] in LAYOUT_WORDS:
        words.pop()
    if len(words) > 1 and words[0] in TEASER_WORDS and words[-1] in TEASED_WORDS:
        return words[0]
    return words[-1] if words else ""


class _Blocks(HTMLParser):
    """Text blocks with their place in the tree, costs and share of link text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [("", 0, 0)]  # tag, number, mark: -1 boilerplate, 1 content, 0 none
        self.seen = self.hidden = self.links = 0
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, list, float]] = []

    @staticmethod
    def _mark(tag: str, attrs: list) -> int:
        if tag in ("html", "body"):
            return 0
        words = {_subject(w) for k, v in attrs if k in ("class", "id", "role") and v for w in v.split()}
        if words & BOILERPLATE_WORDS:
            return -1
        if tag in BOILERPLATE_TAGS:
            return -1 if tag != "header" else HEADER
        return 1 if tag in ("article", "main") or words & CONTENT_WORDS else 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, list(self.open), min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            ends = SELF_CLOSING.get(tag, {"p"} if tag in HEADINGS or tag in ("div", "ul", "ol", "table", "section") else ())
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in ends:
                    self._close(i)
                    break
                if self.open[i][0] in SCOPES[tag] if tag in SCOPES else self.open[i][0] not in INLINE:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.seen += 1
        self.open.append((tag, self.seen, self._mark(tag, attrs)))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _close(self, at: int) -> None:
        for tag, _, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._close(i)
                break

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data.strip()) * (self.links > 0)


def minimum_cut(n: int, gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which of ``n`` nodes fall on the source's side of the cheapest cut.

    A positive gain ties a node to the source, a negative one to the sink; ``ties`` join nodes.
    """
    source, sink = n, n + 1
    heads, room, around = [], [], [[] for _ in range(n + 2)]

    def join(a: int, b: int, forth: float, back: float) -> None:
        around[a].append(len(heads))
        around[b].append(len(heads) + 1)
        heads.extend((b, a))
        room.extend((forth, back))

    for i, gain in enumerate(gains):
        join(source, i, max(gain, 0.0), 0.0)
        join(i, sink, max(-gain, 0.0), 0.0)
    for a, b, weight in ties:
        join(a, b, weight, weight)
    while True:
        # Steps from the source along edges with room; flow then only moves one step on at a time,
        # so each round settles all paths of one length.
        level, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for edge in around[node]:
                if room[edge] > 1e-9 and heads[edge] not in level:
                    level[heads[edge]] = level[node] + 1
                    queue.append(heads[edge])
        if sink not in level:
            return [i in level for i in range(n)]
        untried, path, node = [0] * (n + 2), [], source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                full = next(i for i, edge in enumerate(path) if room[edge] <= 1e-9)
                node = heads[path[full] ^ 1]
                del path[full:]
            while untried[node] < len(around[node]):
                edge = around[node][untried[node]]
                if room[edge] > 1e-9 and level.get(heads[edge]) == level[node] + 1:
                    path.append(edge)
                    node = heads[edge]
                    break
                untried[node] += 1
            else:
                if not path:
                    break
                node = heads[path.pop() ^ 1]
                untried[node] += 1


def _place(path: list, trusted: set[int] = frozenset()) -> int:
    """Where a block stands: -1 in boilerplate, 1 in content, 0 unknown.

    Boilerplate stays so for all it holds, except in elements of ``trusted``: a mark of
    boilerplate on these is ignored, and an article or main element among them is content.
    """
    place = 0
    for tag, number, mark in path:
        if mark < 0 and number not in trusted:
            if mark != HEADER or place <= 0:
                place = -1
        elif mark > 0:
            place = 1 if number in trusted else place or 1
    return place


def _trusted(blocks: list) -> set[int]:
    """Elements marked as or inside boilerplate that nevertheless hold the page's own text.

    These are wrappers with most of the text and next to none outside of boilerplate, such as
    one form around the whole page, and articles longer than all text outside of boilerplate.
    """
    inside, wrappers, articles, total, outside = {}, set(), set(), 0.0, 0.0
    for text, path, linked in blocks:
        size = len(text) * (1 - linked)
        total += size
        if _place(path) >= 0:
            outside += size
            continue
        within = False
        for tag, number, mark in path:
            if mark < 0:
                within = True
                wrappers.add(number)
            elif within and tag in ("article", "main") and mark > 0:
                articles.add(number)
            if within:
                inside[number] = inside.get(number, 0.0) + size
    return ({n for n in wrappers if inside[n] > total / 2 and outside < inside[n] / 10}
            | {n for n in articles if inside[n] > outside})


def _gain(text: str, tag: str, place: int, linked: float, has_article: bool) -> float:
    """How much a block looks like content; below 0 it looks like boilerplate."""
    gain = math.log1p(text.count(" ")) - 1.5 - 5.0 * linked + 1.0 * text.endswith((".", "!", "?", "…", "\"", "。"))
    gain += 1.5 * (tag in HEADINGS)
    return gain + 8.0 * place if place else gain - 6.0 * has_article


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = parser.blocks
    trusted = _trusted(blocks)
    places = [_place(path, trusted) for _, path, _ in blocks]
    has_article = max(places, default=0) > 0
    gains = [_gain(text, path[-1][0], place, linked, has_article) for (text, path, linked), place in zip(blocks, places)]
    ties, last_child = [], {}
    for i, (_, path, _) in enumerate(blocks):
        if i:
            other = blocks[i - 1][1]
            shared = sum(a == b for a, b in zip(path, other))
            apart = len(path) + len(other) - 2 * shared
            ties.append((i - 1, i, (1.5 if places[i] == places[i - 1] else 0.2) / (1 + apart / 4)))
        parent = path[-2][1] if len(path) > 1 else 0
        if last_child.get(parent, i - 1) != i - 1:
            ties.append((last_child[parent], i, 0.5))
        last_child[parent] = i
    kept = minimum_cut(len(blocks), gains, ties)
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page of ``pages`` (page_id, url, html; other columns are ignored).

    Returns one row per input row: page_id, url, text and n_chars, its code points.  Null,
    empty and text-free pages give an empty text.
    """
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    ship_package(pages.sparkSession)
    found = pages.select("page_id", "url", F.pandas_udf(texts, "string")("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
