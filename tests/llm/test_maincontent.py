"""Main text of pages, and the minimum cut against all possible labellings."""

import itertools
import random
import time

from pyspark.sql import functions as F

from carelens.llm.maincontent import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<main><article><h1>Title &amp; more</h1><p><b>First<br>line</b>  &lt;x&gt;<p>Be.<script>var t="</p>";</script>
<div class="ad">Buy this now, it is very good.</div><blockquote>Quoted</blockquote>Loose text<form><label>Mail</label></form></article>
<section id="comments"><article class="comment"><p>I liked this article a lot, thank you.</p></article></section></main>
<aside><p>Related story about something else.</p></aside><footer>&copy; someone</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Title & more\nFirst line <x>\nBe.\nQuoted\nLoose text"


def test_page_without_marks():
    text = "A long paragraph of text that has no hints around it and is the content of this page."
    page = f"<div><a>Home</a> <a>News</a></div><div><p>{text}</p><p>Short.</p><p>{text}</p></div><div><a>Back</a></div>"
    assert main_text(page) == f"{text}\nShort.\n{text}"


def test_article_in_a_wrapper_marked_as_boilerplate():
    article = "Title & more\nFirst line <x>\nBe.\nQuoted\nLoose text"
    body = PAGE[PAGE.index("<header>"):]
    for opened, closed in (("<form id='aspnetForm'>", "</form>"), ("<div class='sidebar-left'>", "</div>"), ("<form><div class='header-fixed'>", "</div></form>")):
        assert main_text(f"<body>{opened}{body}{closed}</body>") == article
    text = "A long paragraph of text that has no hints around it and is the content of this page."
    assert main_text(f"<form><div><a>Home</a> <a>News</a></div><div><p>{text}</p><p>{text}</p></div><footer>Contact us.</footer></form>") == f"{text}\n{text}"
    # A short article beside it stays a teaser.
    assert main_text(f"<div><p>{text}</p><p>{text}</p></div><aside><article><p>Read this story too.</p></article></aside>") == f"{text}\n{text}"


def test_names_are_judged_by_what_they_stand_for():
    text = "A long paragraph of text that is the content of this page, and more of it."
    other = "I liked this page a lot, thank you for writing it."
    for name in ("article-comments", "post-comments", "entry-footer", "main-nav", "content-ad", "user-comments", "reader-comments", "left-sidebar",
                 "page-sidebar", "site-footer", "comment-list", "sidebar-left", "related-posts", "articleComments", "ad_container"):
        part = f"<div class='{name}'><p>{other}</p></div>"
        assert main_text(f"<article><p>{text}</p></article>{part}") == text, name
        assert main_text(f"<article><p>{text}</p>{part}<p>{text}</p></article>") == f"{text}\n{text}", name
    for name in ("related-work", "search-results", "notice-of-meeting"):
        assert main_text(f"<article><p>{text}</p><div class='{name}'><p>{other}</p></div></article>") == f"{text}\n{other}", name


def test_long_pages_take_time_in_proportion():
    """A made-up table of mixed rows; each row is a block."""
    page = "<article><table>" + "".join(f"<tr><td>{'word ' * (i % 9)}end<td><a>{i}</a>" for i in range(50_000)) + "</table></article>"
    start = time.monotonic()
    assert main_text(page).count("\n") > 50_000
    assert time.monotonic() - start < 60


def test_cut_is_the_cheapest():
    rng = random.Random(3)
    for _ in range(40):
        n = rng.randrange(1, 8)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            return (sum(g for g, s in zip(gains, side) if g > 0 and not s) - sum(g for g, s in zip(gains, side) if g < 0 and s)
                    + sum(w for a, b, w in ties if side[a] != side[b]))

        best = min(cost(side) for side in itertools.product((False, True), repeat=n))
        assert abs(cost(minimum_cut(n, gains, ties)) - best) < 1e-6


def test_rows_of_any_shape(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (None, "u", "<article><p>a é</article>"), (5, "u", "<article>" + "<p>x y" * 3000),
            (6, "u", "<article>" + "<b>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = extract_main_text(pages).collect()
    assert [(r.page_id, r.url, r.text[:9], r.n_chars) for r in got] == [
        (1, "u", "", 0), (2, None, "", 0), (3, "u", "", 0), (None, "u", "a é", 3), (5, "u", "x y\nx y\nx", 11999), (6, "u", "deep", 4)]
    assert extract_main_text(pages.limit(0)).count() == 0
