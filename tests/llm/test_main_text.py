"""Main text of pages with known articles. All pages are made up for the tests."""

import html
import os
import re
import time

import pytest

from meterframe.llm.main_text import main_text, with_main_text
from meterframe.llm.tables import load

LONG = "The ferry left the harbour at dawn, with forty people on board. Nobody spoke, for the sea was rough. "


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>x="<p>no</p>";</script></head><body class="has-sidebar">
    <header><a href=/>Home</a></header><nav><ul><li><a href="/a">Sea</a><li><a href="/b">Land</a></ul></nav>
    <div class="cookie-banner">We use cookies, as you may know, to make this page better for you and for us. {LONG}</div>
    <article><header><h1>A &amp; B</h1></header><p>{LONG}<b>Then<br>night</b>   came.<p>Short.</p>
    <ul><li>One<li>Two</ul><table><tr><td>x<td>y</table><aside>See also. {LONG}</aside><form>Your name: <input></form><!-- <p>no</p> --></article>
    <div id=comments><p>{LONG}</p><p>{LONG}</p></div><footer>&copy; me</footer>"""
    assert main_text(page).split("\n") == ["A & B", f"{LONG}Then night came.", "Short.", "One", "Two", "x", "y"]


def test_pages_without_an_article_element():
    links = "".join(f"<li><a href='/{i}'>Story number {i}</a></li>" for i in range(30))
    page = f"<body><div class=top><ul>{links}</ul></div><div class=text><h2>News</h2><p>{LONG}</p><p>End.</p></div><div class=end><p>Call us</p></div>"
    assert main_text(page) == f"News\n{LONG.strip()}\nEnd."


@pytest.mark.parametrize("page", [None, "", "  ", "<nav>Menu</nav>", "<script>var a = 1;", "<", "</p></div>"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<")


def test_broken_and_deep_pages_take_time_in_proportion():
    began = time.process_time()
    assert main_text("<div>" * 50_000 + "deep" + "</b></i></div>" * 50_000) == "deep"
    assert main_text("<p>word " * 50_000).count("\n") == 49_999
    assert time.process_time() - began < 20


def test_given_pages(spark):
    pages = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages")
    rows = with_main_text(pages).collect()
    assert len(rows) == pages.count() and rows[0].url
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?p>|</?h1>", article)]
        assert row.text == "\n".join(b for b in blocks if b)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, f"<p>{LONG}</p>", "b"), (3, f"<p>{LONG}</p>", "b")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = with_main_text(pages).orderBy("page_id").collect()
    assert [r.text for r in got] == ["", "", LONG.strip(), LONG.strip()]
    assert with_main_text(pages.limit(0)).count() == 0
